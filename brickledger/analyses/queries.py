"""Entry points that run each analysis on a Parquet directory and return amounts as doubles."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.analyses import (
    budget,
    compliance,
    duplicates,
    estimates,
    invoices,
    leasing,
    maintenance,
    market,
    monthly,
    operations,
    receivables,
    roll_rates,
)
from brickledger.analyses.results import compute_sorted_result
from brickledger.operators.frames import cast_decimals_to_double
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources.parquet import ParquetFolder


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual vs. budget totals, the latest trend and review priority per property."""
    return cast_decimals_to_double(
        compute_sorted_result("budget_variance", ParquetFolder(spark, data_dir))
    )


def ar_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return latest and cumulative unpaid rent and collection risk per property and tenant."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        compute_sorted_result("ar_aging", tables, settings.thresholds)
    )


def invoice_exceptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoice exceptions by type, the exception rate and resulting workload per vendor."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        compute_sorted_result("invoice_exceptions", tables, settings.thresholds)
    )


def work_order_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the maintenance backlog, overdue work orders and backlog status per property."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        compute_sorted_result("work_order_backlog", tables, settings.thresholds)
    )


def open_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved findings with a priority and open counts for their manager and property."""
    return cast_decimals_to_double(
        compute_sorted_result("open_findings", ParquetFolder(spark, data_dir))
    )


def monthly_management_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly portfolio KPIs from all six fact tables, with the management focus."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        compute_sorted_result("monthly_management_report", tables, settings.thresholds)
    )


def client_monthly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly management report for each client."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        monthly.client_monthly_report(tables, settings.thresholds)
    )


def property_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's change in NOI and EBITDA across its full monthly history."""
    return cast_decimals_to_double(
        budget.property_trends(ParquetFolder(spark, data_dir))
    )


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten properties behind each month's income shortfall and expense overrun."""
    return cast_decimals_to_double(
        budget.variance_drivers(ParquetFolder(spark, data_dir))
    )


def tenant_worst_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's worst historical aging bucket and collection priority."""
    return cast_decimals_to_double(
        receivables.tenant_worst_aging(ParquetFolder(spark, data_dir))
    )


def property_aging_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's balances by aging bucket and the largest debtor per property."""
    return cast_decimals_to_double(
        receivables.property_aging_matrix(ParquetFolder(spark, data_dir))
    )


def ar_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month tenant transition rates between aging buckets."""
    return cast_decimals_to_double(
        roll_rates.ar_roll_rates(ParquetFolder(spark, data_dir))
    )


def aging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each property's tenant count per aging bucket over the next six months."""
    return cast_decimals_to_double(
        roll_rates.aging_projection(ParquetFolder(spark, data_dir))
    )


def invoice_exception_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice with an exception, its reasons and the manager to route it to."""
    return cast_decimals_to_double(
        invoices.invoice_exception_queue(ParquetFolder(spark, data_dir))
    )


def invoice_category_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice exceptions by spending category and month, with subtotals."""
    return cast_decimals_to_double(
        invoices.invoice_category_exceptions(ParquetFolder(spark, data_dir))
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing quality and maintenance performance metrics per vendor."""
    return cast_decimals_to_double(
        invoices.vendor_scorecard(ParquetFolder(spark, data_dir))
    )


def duplicate_invoice_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """True repeats of an invoice beside those merely flagged as potential duplicates."""
    return cast_decimals_to_double(
        duplicates.duplicate_invoice_review(ParquetFolder(spark, data_dir))
    )


def duplicate_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively linked duplicate invoices into review cases."""
    return cast_decimals_to_double(
        duplicates.duplicate_invoice_clusters(ParquetFolder(spark, data_dir))
    )


def overdue_work_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active, overdue work order with its tenant, vendor and manager."""
    return cast_decimals_to_double(
        maintenance.overdue_work_order_detail(ParquetFolder(spark, data_dir))
    )


def month_end_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return month-end snapshots of each property's maintenance backlog."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        maintenance.month_end_backlog(tables, settings.reporting_year)
    )


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open findings per manager and issue, broken down by severity."""
    return cast_decimals_to_double(
        compliance.findings_by_severity(ParquetFolder(spark, data_dir))
    )


def lease_expiry_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare rent on leases expiring next year with new leasing and collection risk."""
    tables = ParquetFolder(spark, data_dir)
    year = settings.reporting_year + 1
    return cast_decimals_to_double(
        leasing.lease_expiry_exposure(tables, year, settings.thresholds)
    )


def comparable_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each property's income per square foot against comparable buildings."""
    return cast_decimals_to_double(
        market.comparable_benchmark(ParquetFolder(spark, data_dir))
    )


def property_month_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense variance with invoice, work order, AR and finding metrics per property-month."""
    return cast_decimals_to_double(
        operations.property_month_operations(ParquetFolder(spark, data_dir))
    )


def approx_close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate work order close time and cost percentiles per category and priority."""
    return estimates.approx_close_time_percentiles(ParquetFolder(spark, data_dir))


def approx_tenants_owing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct counts of tenants owing rent per borough."""
    return estimates.approx_tenants_owing(ParquetFolder(spark, data_dir))


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA attainment for closed work orders per manager and priority."""
    return cast_decimals_to_double(
        maintenance.sla_attainment(ParquetFolder(spark, data_dir))
    )


def rent_billing_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return lease months that were unbilled, double-billed or billed at a different rent."""
    tables = ParquetFolder(spark, data_dir)
    return cast_decimals_to_double(
        leasing.rent_billing_gaps(tables, settings.reporting_year)
    )


def leasing_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and won leasing opportunities and the win rate per manager and lead source."""
    return cast_decimals_to_double(
        leasing.leasing_win_rates(ParquetFolder(spark, data_dir))
    )
