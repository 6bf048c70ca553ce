"""Work order backlog, overdue work, month-end snapshots and SLA attainment."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    struct,
    when,
)

from brickledger.analyses.properties import (
    PROPERTY_COLUMNS,
    filter_known_properties,
    select_property_columns,
    aggregate_by_manager,
    with_property_columns,
)
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match, ordinal
from brickledger.functions.numbers import rounded_mean, rounded_ratio
from brickledger.functions.parsing import is_set, valid_day
from brickledger.operators.joins import join_dimensions_salted
from brickledger.policy import (
    DEFAULT_THRESHOLDS,
    PRIORITIES,
    REPORTING_YEAR,
    Thresholds,
)
from brickledger.sources.parquet import Tables

# Property backlog statuses, in ascending order of severity.
BACKLOG_STATUSES = (
    "No active backlog",
    "Routine backlog monitoring",
    "Elevated backlog monitoring",
    "Immediate backlog review",
)


def is_active() -> Column:
    """Return a predicate for non-closed work orders. A null status is neither active nor closed."""
    return col("status") != "Closed"


def average_days_to_close() -> Column:
    return rounded_mean(when(col("status") == "Closed", col("days_to_close")), 1)


def get_top_active_categories(work_orders: DataFrame) -> DataFrame:
    """Return each property's category with the most active work orders, breaking ties by name."""
    counts = (
        work_orders.filter(is_active())
        .groupBy("property_id", "work_order_category")
        .count()
    )
    top_category = F.min(struct((-col("count")).alias("order"), "work_order_category"))
    return counts.groupBy("property_id").agg(
        *alias_columns(
            largest_active_backlog_category=top_category["work_order_category"],
            largest_active_backlog_count=F.max("count"),
        )
    )


def work_order_backlog(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return status, priority and overdue counts, cost and a backlog status for each property.

    The priority counts include closed work orders, so a single critical work order triggers a
    review even after it is closed.
    """
    work_orders = tables["work_orders"]
    status = col("status")
    priority = col("priority")
    is_overdue = is_set("overdue_flag")
    count_aggs = {
        "total_work_orders": count("*"),
        "active_backlog_count": count_if(is_active()),
        "open_work_orders": count_if(status == "Open"),
        "in_progress_work_orders": count_if(status == "In Progress"),
        "closed_work_orders": count_if(status == "Closed"),
        "overdue_work_orders": count_if(is_overdue),
        "overdue_active_backlog_count": count_if(is_overdue & is_active()),
        "critical_priority_count": count_if(priority == "Critical"),
        "high_priority_count": count_if(priority == "High"),
    }
    summary_aggs = {
        "vendors_assigned": count_distinct("vendor_id"),
        "estimated_work_order_cost": F.sum("estimated_cost"),
        "average_days_to_close": average_days_to_close(),
        "latest_opened_date": F.max(valid_day("opened_date")),
    }
    backlog = (
        work_orders.groupBy("property_id")
        .agg(*alias_columns(**count_aggs, **summary_aggs))
        .join(get_top_active_categories(work_orders), "property_id", "left")
    )

    active_count = col("active_backlog_count")
    is_urgent = (col("overdue_active_backlog_count") > 0) | (
        col("critical_priority_count") > 0
    )
    is_elevated = (active_count >= thresholds.property_active_work) | (
        col("high_priority_count") >= thresholds.property_high_priority_work
    )
    no_backlog, routine, elevated, immediate = BACKLOG_STATUSES
    status_rules = {
        immediate: is_urgent,
        elevated: is_elevated,
        routine: active_count > 0,
    }
    return with_property_columns(backlog, tables).select(
        *PROPERTY_COLUMNS,
        *count_aggs,
        "largest_active_backlog_category",
        "largest_active_backlog_count",
        *summary_aggs,
        first_match(status_rules, no_backlog).alias("backlog_status"),
    )


def overdue_work_order_detail(tables: Tables) -> DataFrame:
    """Return overdue active work orders with manager, tenant and vendor details for escalation."""
    overdue = tables["work_orders"].filter(is_active() & is_set("overdue_flag"))
    properties = select_property_columns(
        tables, "property_address", "property_manager_name"
    )
    dimensions = {
        "tenant_id": tables["tenants"].select("tenant_id", "tenant_name"),
        "property_id": properties.withColumn("is_known_property", lit(True)),
    }
    detail = join_dimensions_salted(overdue, dimensions).filter("is_known_property")
    return detail.select(
        "work_order_id",
        "property_id",
        "property_address",
        "property_manager_name",
        "tenant_id",
        "tenant_name",
        col("tenant_id").isNotNull().alias("tenant_impacting"),
        "vendor_id",
        "vendor_name",
        "work_order_category",
        "priority",
        ordinal("priority", PRIORITIES).alias("priority_rank"),
        "status",
        valid_day("opened_date").alias("opened_date"),
        "estimated_cost",
    )


def month_end_backlog(tables: Tables, year: int = REPORTING_YEAR) -> DataFrame:
    """Rebuild each property's month-end backlog snapshots for ``year`` from open and close dates.

    Statuses and flags only reflect the current state, so they are ignored. Multiple exported
    versions of a work order are merged into one row first.
    """

    def month_number(date_column: str) -> Column:
        return (F.year(date_column) - year) * 12 + month(date_column)

    work_orders = (
        tables["work_orders"]
        .groupBy("work_order_id", "property_id")
        .agg(
            *alias_columns(
                opened=F.min(valid_day("opened_date")),
                closed=F.max(valid_day("closed_date")),
                sla_days=F.max("sla_days"),
            )
        )
    )
    # A work order is open at month end from its opening month (inclusive) to its closing month (exclusive).
    first_month = greatest(month_number("opened"), lit(1))
    last_month = least(month_number("closed") - 1, lit(12))
    month_end = last_day(add_months(lit(date(year, 1, 1)), col("month_number") - 1))
    age_days = datediff("month_end", "opened")
    backlog = (
        work_orders.filter(col("opened").isNotNull() & (first_month <= last_month))
        .withColumn("month_number", explode(sequence(first_month, last_month)))
        .withColumn("month_end", month_end)
        .groupBy("property_id", "month_end")
        .agg(
            *alias_columns(
                open_count=count("*"),
                past_sla_count=count_if(age_days > col("sla_days")),
                oldest_age_days=F.max(age_days),
            )
        )
    )
    return filter_known_properties(backlog, tables)


def sla_attainment(tables: Tables) -> DataFrame:
    """Return the on-time rate and average days late of closed work orders by manager and priority.

    Compares ``days_to_close`` with ``sla_days`` because the overdue flag is not reliably set.
    """
    days_over_sla = col("days_to_close").cast("long") - col("sla_days")
    closed_orders = tables["work_orders"].filter(
        (col("status") == "Closed") & days_over_sla.isNotNull()
    )
    measures = {
        "closed_count": count("*"),
        "late_count": count_if(days_over_sla > 0),
        "days_late": F.sum(when(days_over_sla > 0, days_over_sla)),
    }
    on_time_count = col("closed_count") - col("late_count")
    return (
        aggregate_by_manager(closed_orders, tables, "priority", measures)
        .withColumn("on_time_rate", rounded_ratio(on_time_count, "closed_count", 4))
        .withColumn("average_days_late", rounded_ratio("days_late", "late_count", 1))
        .drop("days_late")
    )
