"""Report queries over a directory of Parquet tables, with amounts returned as doubles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brickledger.analyses.monthly import client_monthly_report
from brickledger.analyses.results import ANALYSES
from brickledger.operators.frames import cast_decimals_to_double
from brickledger.reporting import kpis, narrative, watchlists
from brickledger.reporting.dashboards import (
    DASHBOARDS,
    build_dashboard_table,
    format_for_display,
)
from brickledger.reporting.status_changes import detect_status_changes
from brickledger.session import run_concurrently
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.csv_files import write_csv
from brickledger.sources.parquet import ParquetFolder


def _run_analysis(
    name: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return ANALYSES[name].compute(ParquetFolder(spark, data_dir), settings.thresholds)


def _compute_monthly_report(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return _run_analysis("monthly_management_report", spark, data_dir, settings)


def _export_dashboard(
    name: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Write a dashboard table as CSV to the shared temp directory and return its rows."""
    input_names = DASHBOARDS[name].inputs
    actions = {
        dep: partial(_run_analysis, dep, spark, data_dir, settings)
        for dep in input_names
    }
    with storage.job_scope(spark):
        results = run_concurrently(spark, actions)
        table = storage.checkpoint(
            build_dashboard_table(name, results, settings.thresholds)
        )
    write_csv(format_for_display(table), storage.new_temp_path(spark, name))
    return cast_decimals_to_double(table)


def executive_monthly_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of portfolio KPIs by month."""
    return _export_dashboard("executive_monthly_kpis", spark, data_dir, settings)


def property_budget_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of budget performance and trend by property."""
    return _export_dashboard("property_budget_variance", spark, data_dir, settings)


def ar_risk_by_tenant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of collection risk by tenant, largest balances first."""
    return _export_dashboard("ar_risk_by_tenant", spark, data_dir, settings)


def invoice_exception_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of invoice exceptions by vendor."""
    return _export_dashboard("invoice_exception_summary", spark, data_dir, settings)


def work_order_backlog_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of the maintenance backlog by property."""
    return _export_dashboard("work_order_backlog_summary", spark, data_dir, settings)


def compliance_findings_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of open findings, most severe and most recent first."""
    return _export_dashboard("compliance_findings_summary", spark, data_dir, settings)


def property_manager_workload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the dashboard table of exception workload by manager, with a score, rank and tier."""
    return _export_dashboard("property_manager_workload", spark, data_dir, settings)


def budget_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first ten properties of the budget variance report."""
    result = _run_analysis("budget_variance", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.budget_watchlist(result))


def ar_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the twelve tenant accounts most in need of collection follow-up."""
    result = _run_analysis("ar_aging", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.ar_watchlist(result))


def vendor_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten vendors with the most invoice exceptions."""
    result = _run_analysis("invoice_exceptions", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.vendor_watchlist(result))


def backlog_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the twelve properties with the most overdue active work orders."""
    result = _run_analysis("work_order_backlog", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.backlog_watchlist(result))


def manager_compliance_top(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten managers with the most open high-severity findings."""
    result = _run_analysis("open_findings", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.manager_compliance_top(result))


def findings_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top twelve open findings, ranked by their manager's open finding counts."""
    result = _run_analysis("open_findings", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.findings_watchlist(result))


def top_expense_overruns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return chart data for the ten properties furthest over their expense budget."""
    result = _run_analysis("budget_variance", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.top_expense_overruns(result))


def top_ar_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return chart data for the ten largest tenant balances in the latest month."""
    result = _run_analysis("ar_aging", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.top_ar_balances(result))


def vendor_exception_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stacked bar data for the top ten vendors by exception count, by exception type."""
    result = _run_analysis("invoice_exceptions", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.vendor_exception_mix(result))


def top_backlogs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return chart data for the ten largest active backlogs, with their overdue counts."""
    result = _run_analysis("work_order_backlog", spark, data_dir, settings)
    return cast_decimals_to_double(watchlists.top_backlogs(result))


def executive_kpi_card(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ten headline KPIs for the latest month, formatted for display."""
    return kpis.executive_kpi_card(_compute_monthly_report(spark, data_dir, settings))


def summary_kpi_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the headline card and snapshot table for the written summary."""
    return kpis.summary_kpi_cards(_compute_monthly_report(spark, data_dir, settings))


def monthly_kpi_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a compact table of monthly KPIs for the management meeting."""
    return cast_decimals_to_double(
        kpis.monthly_kpi_table(_compute_monthly_report(spark, data_dir, settings))
    )


def monthly_trend_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data points for the three monthly trend charts."""
    return cast_decimals_to_double(
        kpis.monthly_trend_series(_compute_monthly_report(spark, data_dir, settings))
    )


def month_over_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return month-over-month changes in six portfolio measures and the top operating risk."""
    report = _compute_monthly_report(spark, data_dir, settings)
    return cast_decimals_to_double(kpis.month_over_month(report, settings.thresholds))


def financial_and_ar_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly commentary on budget results and collections."""
    return narrative.monthly_notes(
        _compute_monthly_report(spark, data_dir, settings), ["financial", "ar"]
    )


def vendor_and_operations_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly commentary on invoices, work orders and findings."""
    return narrative.monthly_notes(
        _compute_monthly_report(spark, data_dir, settings), ["vendor", "operations"]
    )


def follow_up_questions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return follow-up questions for managers in each monthly review."""
    return narrative.follow_up_questions(
        _compute_monthly_report(spark, data_dir, settings)
    )


def client_monthly_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a draft Markdown summary of each client's latest month, scoped to its properties."""
    report = client_monthly_report(ParquetFolder(spark, data_dir), settings.thresholds)
    group_keys = ["client_account_id"]
    return narrative.monthly_summaries(
        report, settings.thresholds, group_keys, latest_only=True
    )


def status_changes_since_last_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return properties, tenants, vendors and managers whose status changed in the latest month."""
    return detect_status_changes(ParquetFolder(spark, data_dir), settings.thresholds)
