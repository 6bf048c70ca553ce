"""Vendor invoice exceptions, with breakdowns by vendor and category."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    grouping_id,
    lit,
    when,
)

from brickledger.analyses.maintenance import average_days_to_close
from brickledger.analyses.properties import select_property_columns
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.numbers import rounded_ratio, sum_or_zero
from brickledger.functions.parsing import is_set, month_start, valid_day
from brickledger.operators.frames import fill_nulls_with_zero
from brickledger.operators.histograms import with_order_statistics
from brickledger.operators.joins import join_dimension, join_dimensions_salted
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.sources.parquet import Tables

# Vendor exception workload statuses, in ascending order of severity.
VENDOR_STATUSES = (
    "Low vendor exception workload",
    "Moderate vendor exception workload",
    "High vendor exception workload",
)

# Maps each exception flag to its per-vendor count column.
EXCEPTION_REASONS = {
    "is_compliance_exception": "compliance_exception_count",
    "is_late_payment": "late_payment_count",
    "is_potential_duplicate": "potential_duplicate_review_count",
    "is_missing_gl_code": "missing_gl_code_count",
    "is_pending": "pending_approval_count",
    "is_rejected": "rejected_invoice_count",
}


def with_exception_flags(invoices: DataFrame) -> DataFrame:
    """Add the six exception flags and ``has_exception``, all non-null, and parse ``invoice_date``.

    Source system flags are used as is; validation checks their accuracy separately.
    """
    approval_status = col("approval_status")
    flags = {
        "is_compliance_exception": is_set("compliance_flag"),
        "is_late_payment": is_set("late_payment_flag"),
        "is_potential_duplicate": is_set("potential_duplicate_invoice_flag"),
        "is_missing_gl_code": is_set("missing_gl_code_flag"),
        "is_pending": approval_status.eqNullSafe("Pending"),
        "is_rejected": approval_status.eqNullSafe("Rejected"),
    }
    return invoices.withColumns(
        {
            **flags,
            "has_exception": reduce(or_, flags.values()),
            "invoice_date": valid_day("invoice_date"),
        }
    )


def _exception_rate_pct() -> Column:
    return rounded_ratio(100 * col("exception_invoice_count"), "invoice_count", 1)


def _with_default_category(df: DataFrame, tables: Tables) -> DataFrame:
    return join_dimension(
        df, tables["vendor_master"], "vendor_id", ["default_invoice_category"]
    )


def invoice_exceptions(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return exception counts, rate and workload status per vendor ID and name as invoiced."""
    vendor_totals = (
        with_exception_flags(tables["vendor_invoices"])
        .groupBy("vendor_id", "vendor_name")
        .agg(
            *[
                count_if(reason).alias(count_column)
                for reason, count_column in EXCEPTION_REASONS.items()
            ],
            *alias_columns(
                invoice_count=count("*"),
                properties_impacted=count_distinct("property_id"),
                total_invoice_amount=F.sum("invoice_amount"),
                exception_invoice_count=count_if("has_exception"),
                first_invoice_date=F.min("invoice_date"),
                latest_invoice_date=F.max("invoice_date"),
            ),
        )
    )
    exception_count = col("exception_invoice_count")
    has_high_count = exception_count >= thresholds.vendor_high_exceptions
    has_high_rate = 100 * exception_count >= thresholds.vendor_high_exception_pct * col(
        "invoice_count"
    )
    has_moderate_count = exception_count >= thresholds.vendor_moderate_exceptions
    low, moderate, high = VENDOR_STATUSES
    status_rules = {high: has_high_count | has_high_rate, moderate: has_moderate_count}
    return _with_default_category(vendor_totals, tables).select(
        "vendor_id",
        "vendor_name",
        "default_invoice_category",
        "invoice_count",
        "properties_impacted",
        "total_invoice_amount",
        "exception_invoice_count",
        _exception_rate_pct().alias("exception_rate_pct"),
        *EXCEPTION_REASONS.values(),
        "first_invoice_date",
        "latest_invoice_date",
        first_match(status_rules, low).alias("vendor_exception_status"),
    )


def invoice_exception_queue(tables: Tables) -> DataFrame:
    """Return each invoice that has an exception, with its reasons and the manager to route it to."""
    queue = with_exception_flags(tables["vendor_invoices"]).filter("has_exception")
    reason_count = reduce(
        add, [col(reason).cast("int") for reason in EXCEPTION_REASONS]
    )
    dimensions = {
        "vendor_id": tables["vendor_master"].select(
            "vendor_id", "default_invoice_category"
        ),
        "property_id": select_property_columns(tables, "property_manager_name"),
    }
    return join_dimensions_salted(queue, dimensions).select(
        "invoice_id",
        "property_id",
        "property_manager_name",
        "vendor_id",
        "vendor_name",
        "default_invoice_category",
        "invoice_date",
        "invoice_amount",
        *EXCEPTION_REASONS,
        reason_count.alias("reason_count"),
    )


def invoice_category_exceptions(tables: Tables) -> DataFrame:
    """Aggregate exceptions by invoice category and month, with subtotals and a grand total."""
    has_exception = col("has_exception")
    # The cube expands each input row into four, so pre-aggregate invoices to vendor totals first.
    pre_aggregated = (
        with_exception_flags(tables["vendor_invoices"])
        .groupBy(
            "invoice_category",
            month_start("invoice_date").alias("month"),
            when(has_exception, col("vendor_id")).alias("excepted_vendor"),
        )
        .agg(
            *alias_columns(
                invoices=count("*"),
                exceptions=count_if(has_exception),
                amount=F.sum(when(has_exception, col("invoice_amount"))),
            )
        )
    )
    # Indexed by grouping_id: 1 when month is rolled up, plus 2 when category is rolled up.
    grains = lit(["category_month", "category", "month", "total"])
    cube_totals = pre_aggregated.cube("invoice_category", "month").agg(
        *alias_columns(
            grain=get(grains, grouping_id().cast("int")),
            invoice_count=F.sum("invoices"),
            exception_invoice_count=F.sum("exceptions"),
            exception_amount=sum_or_zero("amount"),
            vendors_with_exceptions=count_distinct("excepted_vendor"),
        )
    )
    return cube_totals.select(
        "grain",
        "invoice_category",
        "month",
        "invoice_count",
        "exception_invoice_count",
        _exception_rate_pct().alias("exception_rate_pct"),
        "exception_amount",
        "vendors_with_exceptions",
    )


def _aggregate_vendor_billing(invoices: DataFrame) -> DataFrame:
    """Compute invoice totals and the exact median days to pay per vendor in a single pass."""
    days_to_pay = datediff(valid_day("paid_date"), "invoice_date")
    histogram = (
        with_exception_flags(invoices)
        .groupBy("vendor_id", days_to_pay.alias("days_to_pay"))
        .agg(
            *alias_columns(
                invoices=count("*"),
                amount=F.sum("invoice_amount"),
                exceptions=count_if("has_exception"),
            )
        )
        .withColumn("timed", expr("if(days_to_pay IS NULL, 0, invoices)"))
    )
    return (
        with_order_statistics(histogram, ["vendor_id"], "days_to_pay", "timed")
        .groupBy("vendor_id")
        .agg(
            *alias_columns(
                invoice_count=F.sum("invoices"),
                invoice_amount=F.sum("amount"),
                exception_invoice_count=F.sum("exceptions"),
                median_days_to_pay=F.max("median"),
            )
        )
    )


def vendor_scorecard(tables: Tables) -> DataFrame:
    """Return billing quality and maintenance performance metrics for each vendor."""
    invoices, work_orders = (
        tables[name].filter(col("vendor_id").isNotNull())
        for name in ("vendor_invoices", "work_orders")
    )
    work_order_stats = work_orders.groupBy("vendor_id").agg(
        *alias_columns(
            work_order_count=count("*"),
            overdue_work_order_count=count_if(is_set("overdue_flag")),
            average_days_to_close=average_days_to_close(),
        )
    )
    property_counts = (
        invoices.select("vendor_id", "property_id")
        .union(work_orders.select("vendor_id", "property_id"))
        .groupBy("vendor_id")
        .agg(count_distinct("property_id").alias("properties_served"))
    )
    billing_stats = _aggregate_vendor_billing(invoices)
    scorecard = property_counts.join(billing_stats, "vendor_id", "left").join(
        work_order_stats, "vendor_id", "left"
    )
    scorecard = join_dimension(
        scorecard, tables["vendor_master"], "vendor_id", ["vendor_name"]
    ).select(
        "vendor_id",
        "vendor_name",
        *billing_stats.columns[1:],
        *work_order_stats.columns[1:],
        "properties_served",
    )
    return fill_nulls_with_zero(
        scorecard,
        [name for name in scorecard.columns if name.endswith(("_count", "_amount"))],
    )
