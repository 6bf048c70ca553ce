"""KPI cards, tables and trend series derived from the monthly management report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    inline,
    lag,
    lead,
    lit,
)

from brickledger.functions.expressions import records
from brickledger.functions.labels import direction, first_match
from brickledger.functions.text import (
    MISSING_PLACEHOLDER,
    count_text,
    money_text,
    month_label,
    percent_text,
)
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds

# Maps each metric tracked month over month to its trend chart.
TREND_CHARTS = {
    "portfolio_noi": "financial",
    "portfolio_ebitda": "financial",
    "ar_outstanding_balance": "ar",
    "invoice_exception_count": "operating_risk",
    "overdue_work_order_count": "operating_risk",
    "open_compliance_finding_count": "operating_risk",
}


def drop_null_months(report: DataFrame) -> DataFrame:
    return report.filter(col("month").isNotNull())


def latest(report: DataFrame) -> DataFrame:
    return drop_null_months(report).orderBy(desc("month")).limit(1)


def _build_kpi_card(kpis: Mapping[str, Column], **labels: str) -> Column:
    return records(
        {**labels, "place": position, "kpi": kpi, "kpi_value": value}
        for position, (kpi, value) in enumerate(kpis.items(), 1)
    )


def _management_focus() -> Column:
    return coalesce("primary_management_focus", lit(MISSING_PLACEHOLDER))


def executive_kpi_card(report: DataFrame) -> DataFrame:
    """Return ten headline KPIs for the latest month, formatted for display."""
    kpis = {
        "Latest reporting month": month_label("month", "short"),
        "Portfolio NOI": money_text("portfolio_noi", minus="$-"),
        "Portfolio EBITDA": money_text("portfolio_ebitda", minus="$-"),
        "Average occupancy": percent_text("average_occupancy_rate"),
        "AR outstanding": money_text("ar_outstanding_balance", minus="$-"),
        "Critical AR count": count_text("critical_ar_count"),
        "Invoice exception count": count_text("invoice_exception_count"),
        "Overdue work order count": count_text("overdue_work_order_count"),
        "Open compliance findings": count_text("open_compliance_finding_count"),
        "Primary management focus": _management_focus(),
    }
    return latest(report).select(inline(_build_kpi_card(kpis)))


def headline_kpis() -> dict[str, Column]:
    ar_priority_counts = [count_text("critical_ar_count"), count_text("high_ar_count")]
    return {
        "Reporting Month": month_label("month", "long"),
        "Portfolio NOI": money_text("portfolio_noi"),
        "Portfolio EBITDA": money_text("portfolio_ebitda"),
        "Average Occupancy": percent_text("average_occupancy_rate"),
        "Income Variance": money_text("portfolio_income_variance"),
        "Expense Variance": money_text("portfolio_expense_variance"),
        "AR Outstanding": money_text("ar_outstanding_balance"),
        "Critical / High AR Count": concat_ws(" / ", *ar_priority_counts),
        "Invoice Exceptions": count_text("invoice_exception_count"),
        "Overdue Work Orders": count_text("overdue_work_order_count"),
        "Open Compliance Findings": count_text("open_compliance_finding_count"),
        "Primary Management Focus": _management_focus(),
    }


def snapshot_kpis() -> dict[str, Column]:
    return {
        "Portfolio budget income": money_text("portfolio_budget_income"),
        "Portfolio actual income": money_text("portfolio_actual_income"),
        "Income variance": money_text("portfolio_income_variance"),
        "Portfolio budget expenses": money_text("portfolio_budget_expenses"),
        "Portfolio actual expenses": money_text("portfolio_actual_expenses"),
        "Expense variance": money_text("portfolio_expense_variance"),
        "AR outstanding": money_text("ar_outstanding_balance"),
        "Invoice exceptions": count_text("invoice_exception_count"),
        "Overdue work orders": count_text("overdue_work_order_count"),
        "Open compliance findings": count_text("open_compliance_finding_count"),
    }


def summary_kpi_cards(report: DataFrame) -> DataFrame:
    """Return the narrative summary's headline card and snapshot table for the latest month."""
    headline = _build_kpi_card(headline_kpis(), card="headline")
    snapshot = _build_kpi_card(snapshot_kpis(), card="snapshot")
    return latest(report).select(inline(concat(headline, snapshot)))


def monthly_kpi_table(report: DataFrame) -> DataFrame:
    """Return a compact table of monthly KPIs for the management meeting."""
    return report.select(
        month_label("month", "iso").alias("month_label"),
        "portfolio_noi",
        "portfolio_ebitda",
        "average_occupancy_rate",
        "ar_outstanding_balance",
        "critical_ar_count",
        "high_ar_count",
        "invoice_exception_count",
        "late_invoice_count",
        "potential_duplicate_review_count",
        "overdue_work_order_count",
        "open_compliance_finding_count",
        "weighted_monthly_rent",
        "primary_management_focus",
    ).orderBy(asc_nulls_last("month_label"))


def monthly_trend_series(report: DataFrame) -> DataFrame:
    """Return one labelled data point per month and metric for the three trend charts."""

    def format_label(metric: str) -> Column:
        if metric.endswith("_count"):
            return count_text(metric)
        return money_text(metric, "millions", minus="$-")

    points = records(
        {
            "chart": chart,
            "month": col("month"),
            "metric": metric,
            "metric_value": col(metric).cast("decimal(28,2)"),
            "value_label": format_label(metric),
        }
        for metric, chart in TREND_CHARTS.items()
    )
    return drop_null_months(report).orderBy("month").select(inline(points))


def with_monthly_changes(
    report: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``prior_<metric>``, ``<metric>_change``, ``has_prior_month`` and ``is_latest_month``.

    The prior month is the previous reported month, even if there is a gap. The report has one
    row per month and ``partition_columns``, so window size is bounded by the number of months.
    """
    window = Window.partitionBy(*partition_columns).orderBy("month")
    window_columns = {
        **{f"prior_{metric}": lag(metric).over(window) for metric in TREND_CHARTS},
        "has_prior_month": lag("month").over(window).isNotNull(),
        "is_latest_month": lead("month").over(window).isNull(),
    }
    changes = {
        f"{metric}_change": expr(f"{metric} - prior_{metric}")
        for metric in TREND_CHARTS
    }
    return drop_null_months(report).withColumns(window_columns).withColumns(changes)


def change_direction(metric: str) -> Column:
    return direction(
        f"{metric}_change", higher_is_better=TREND_CHARTS[metric] == "financial"
    )


def risk_level(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return a label for the highest-priority operating risk.

    Unlike in the management focus, overdue work orders take precedence over invoice exceptions.
    """
    has_high_findings = col("open_high_severity_finding_count") > 0
    overdue_threshold_met = (
        col("overdue_work_order_count") >= thresholds.monthly_overdue_work
    )
    exception_threshold_met = (
        col("invoice_exception_count") >= thresholds.monthly_invoice_exceptions
    )
    rules = {
        "elevated due to open high-severity compliance findings": has_high_findings,
        "elevated due to critical AR exposure": col("critical_ar_count") > 0,
        "elevated due to work order SLA pressure": overdue_threshold_met,
        "elevated due to vendor invoice exception volume": exception_threshold_met,
    }
    return first_match(rules, "within routine monitoring thresholds")


def month_over_month(
    report: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the change and direction of each trend metric, with the month's risk level."""
    metric_changes = records(
        {
            "metric": metric,
            "metric_value": col(metric).cast("decimal(30,2)"),
            "prior_value": col(f"prior_{metric}").cast("decimal(30,2)"),
            "value_change": col(f"{metric}_change").cast("decimal(30,2)"),
            "direction": change_direction(metric),
        }
        for metric in TREND_CHARTS
    )
    return with_monthly_changes(report).select(
        "month", inline(metric_changes), risk_level(thresholds).alias("risk_level")
    )
