"""Top-k watchlists and bar chart data for the monthly meeting.

Each list stores its row number in ``place``. Nulls sort last, and remaining ties are broken by
the output columns, so results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
)

from brickledger.analyses.compliance import is_high_severity
from brickledger.analyses.receivables import HIGH_RISK_STATUSES
from brickledger.functions.expressions import alias_columns, records
from brickledger.functions.text import compact_money_text, short_label
from brickledger.operators.ordering import with_row_number, top_k

# Maps each segment of a vendor's stacked bar to its count column, ordered bottom to top.
EXCEPTION_COUNT_COLUMNS = {
    "Late payment": "late_payment_count",
    "Potential duplicate review": "potential_duplicate_review_count",
    "Missing GL code": "missing_gl_code_count",
    "Pending approval": "pending_approval_count",
    "Rejected": "rejected_invoice_count",
}


def budget_watchlist(
    variance: DataFrame, k: int = 10, review_first: bool = False
) -> DataFrame:
    """Return the first ``k`` properties in the sort order of the budget variance report.

    The report sorts the priority label lexicographically, descending, which puts properties
    within range first. Set ``review_first`` to put those recommended for review first instead.
    """
    priority_sort = asc_nulls_last if review_first else desc
    order = [
        priority_sort("budget_variance_priority"),
        desc("total_expense_variance"),
        asc_nulls_last("total_income_variance"),
    ]
    columns = [
        "property_id",
        "property_address",
        "borough",
        "property_manager_name",
        "total_income_variance",
        "income_budget_status",
        "total_expense_variance",
        "expense_budget_status",
        "latest_noi_change",
        "noi_trend_status",
        "latest_ebitda_change",
        "ebitda_trend_status",
        "budget_variance_priority",
    ]
    return top_k(variance, k, order, columns)


def ar_watchlist(aging: DataFrame, k: int = 12) -> DataFrame:
    """Return the ``k`` tenant accounts most in need of collection follow-up."""
    sort_keys = [
        "latest_outstanding_balance",
        "high_or_critical_months",
        "total_outstanding_balance",
    ]
    columns = [
        "property_id",
        "property_address",
        "property_manager_name",
        "tenant_id",
        "tenant_name",
        "tenant_category",
        "tenant_status",
        "latest_outstanding_balance",
        "latest_aging_bucket",
        "latest_collection_priority",
        "months_with_balance",
        "high_or_critical_months",
        "ar_risk_status",
    ]
    return top_k(aging, k, [desc(name) for name in sort_keys], columns)


def vendor_watchlist(exceptions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` vendors with the most invoice exceptions."""
    sort_keys = [
        "exception_invoice_count",
        "exception_rate_pct",
        "total_invoice_amount",
    ]
    columns = [
        "vendor_id",
        "vendor_name",
        "default_invoice_category",
        "invoice_count",
        "total_invoice_amount",
        "exception_invoice_count",
        "exception_rate_pct",
        *EXCEPTION_COUNT_COLUMNS.values(),
        "vendor_exception_status",
    ]
    return top_k(exceptions, k, [desc(name) for name in sort_keys], columns)


def backlog_watchlist(backlog: DataFrame, k: int = 12) -> DataFrame:
    """Return the ``k`` properties with the most overdue active work orders."""
    sort_keys = [
        "overdue_active_backlog_count",
        "active_backlog_count",
        "critical_priority_count",
    ]
    columns = [
        "property_id",
        "property_address",
        "borough",
        "property_manager_name",
        "active_backlog_count",
        "open_work_orders",
        "in_progress_work_orders",
        "overdue_work_orders",
        "overdue_active_backlog_count",
        "critical_priority_count",
        "high_priority_count",
        "largest_active_backlog_category",
        "estimated_work_order_cost",
        "backlog_status",
    ]
    return top_k(backlog, k, [desc(name) for name in sort_keys], columns)


def manager_compliance_top(findings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` managers with the most open high-severity findings.

    ``chart_place`` orders the bars by open finding count, ascending.
    """
    manager_counts = (
        findings.filter(col("property_manager_name").isNotNull())
        .groupBy("property_manager_name")
        .agg(
            *alias_columns(
                open_finding_count=count("*"),
                high_severity_open_count=count_if(is_high_severity()),
                properties_with_open_findings=count_distinct("property_id"),
            )
        )
    )
    order = [desc("high_severity_open_count"), desc("open_finding_count")]
    top_df = top_k(manager_counts, k, order, manager_counts.columns)
    chart_df = with_row_number(top_df, ["open_finding_count", "place"], "chart_place")
    return chart_df.select(*top_df.columns, "chart_place").orderBy("place")


def findings_watchlist(findings: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` open findings, ranked by their manager's open finding counts.

    Ties are broken by severity, which sorts lexicographically: High, Low, Medium.
    """
    order = [
        desc("manager_high_severity_open_count"),
        desc("manager_open_finding_count"),
        asc_nulls_last("severity"),
    ]
    columns = [
        "review_id",
        "month",
        "property_id",
        "property_address",
        "property_manager_name",
        "review_type",
        "issue_category",
        "severity",
        "status",
        "recommended_follow_up_priority",
    ]
    return top_k(findings, k, order, columns)


def top_expense_overruns(variance: DataFrame, k: int = 10) -> DataFrame:
    """Return chart data for the ``k`` properties furthest over their expense budget."""
    amount_col = "total_expense_variance"
    columns = ["property_id", "property_address", amount_col]
    return top_k(
        variance.dropna(subset=amount_col), k, [desc(amount_col)], columns
    ).select(
        "place",
        "property_id",
        short_label("property_address").alias("bar_label"),
        amount_col,
        compact_money_text(amount_col).alias("amount_label"),
    )


def top_ar_balances(aging: DataFrame, k: int = 10) -> DataFrame:
    """Return chart data for the latest month's ``k`` largest tenant balances, with a risk flag."""
    amount_col = "latest_outstanding_balance"
    is_high_risk = col("ar_risk_status").isin(*HIGH_RISK_STATUSES)
    top_df = top_k(
        aging.dropna(subset=amount_col).withColumn("high_risk", is_high_risk),
        k,
        [
            desc(amount_col),
            *map(asc_nulls_last, ["property_id", "tenant_id"]),
            desc("high_risk"),
        ],
        ["property_id", "tenant_id", "tenant_name", amount_col, "high_risk"],
    )
    return top_df.select(
        "place",
        "property_id",
        "tenant_id",
        short_label("tenant_name").alias("bar_label"),
        amount_col,
        compact_money_text(amount_col).alias("amount_label"),
        "high_risk",
    )


def vendor_exception_mix(exceptions: DataFrame, k: int = 10) -> DataFrame:
    """Return stacked bar data for the top ``k`` vendors by exception count, by exception type.

    An invoice can have several of the five types, so the segments may sum to more than the
    exception count.
    """
    total_col = "exception_invoice_count"
    count_cols = list(EXCEPTION_COUNT_COLUMNS.values())
    top_df = top_k(
        exceptions,
        k,
        [desc(total_col)],
        ["vendor_id", "vendor_name", total_col, *count_cols],
    )
    segments = records(
        {
            "component_no": index + 1,
            "component": exception_type,
            "component_count": col(count_col),
            "stack_offset": expr(" + ".join(["0L", *count_cols[:index]])),
        }
        for index, (exception_type, count_col) in enumerate(
            EXCEPTION_COUNT_COLUMNS.items()
        )
    )
    bar_label = short_label("vendor_name").alias("bar_label")
    return top_df.select("place", "vendor_id", bar_label, total_col, inline(segments))


def top_backlogs(backlog: DataFrame, k: int = 10) -> DataFrame:
    """Return chart data for the ``k`` largest active backlogs, with their overdue counts."""
    count_cols = ["active_backlog_count", "overdue_active_backlog_count"]
    top_df = top_k(
        backlog,
        k,
        [desc(count_cols[0])],
        ["property_id", "property_address", *count_cols],
    )
    return top_df.select(
        "place",
        "property_id",
        short_label("property_address").alias("bar_label"),
        *count_cols
    )
