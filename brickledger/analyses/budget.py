"""Budget vs. actuals, and net operating income (NOI) and EBITDA trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, size, struct, when

from brickledger.analyses.properties import (
    PROPERTY_COLUMNS,
    filter_known_properties,
    with_property_columns,
)
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import sign_label
from brickledger.functions.numbers import rounded_mean
from brickledger.operators.joins import join_group_aggregates
from brickledger.operators.ordering import top_k_per_group
from brickledger.operators.sequences import with_previous_row
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

NEEDS_REVIEW_STATUS = "Management review recommended"
WITHIN_RANGE_STATUS = "Performing within expected range"

_ORDER_COLUMNS = ("month", "financial_id")
_VARIANCE_COLUMNS = (
    "income_variance",
    "income_variance_pct",
    "expense_variance",
    "expense_variance_pct",
)
_SUM_COLUMNS = (
    "budget_income",
    "actual_income",
    "income_variance",
    "budget_expenses",
    "actual_expenses",
    "expense_variance",
    "noi",
    "ebitda",
)


def _trend_label(change: Column, measure: str) -> Column:
    return sign_label(
        change, f"Declining {measure}", f"Improving {measure}", f"Flat {measure}"
    )


def _budget_status(variance_column: str, budget_type: str) -> Column:
    return sign_label(
        variance_column,
        f"Under {budget_type} budget",
        f"Over {budget_type} budget",
        f"On {budget_type} budget",
    )


def _prepare_financials(tables: Tables) -> DataFrame:
    financials = tables["monthly_financials"].filter(col("property_id").isNotNull())
    return financials.withColumnRenamed("net_operating_income", "noi")


def _with_previous_row(financials: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the property's previous row to each row. A restatement sorts after the row it restates."""
    df = financials.select(
        "property_id", *_ORDER_COLUMNS, "noi", "ebitda", *extra_columns
    )
    return with_previous_row(df, "property_id", _ORDER_COLUMNS)


def _aggregate_by_property(financials: DataFrame) -> DataFrame:
    """Return each property's totals, distinct month count and last row before the latest month."""
    earlier_row = when(
        ~col("is_latest").eqNullSafe(True), struct(*_ORDER_COLUMNS, "noi", "ebitda")
    )
    return financials.groupBy("property_id").agg(
        *[F.sum(name).alias(f"total_{name}") for name in _SUM_COLUMNS],
        rounded_mean("occupancy_rate", 4).alias("average_occupancy_rate"),
        F.max(earlier_row).alias("last_earlier"),
        # Months are low-cardinality, so collect_set is safe and avoids count_distinct's extra shuffle.
        size(collect_set("month")).cast("long").alias("months_reported"),
    )


def budget_variance(tables: Tables) -> DataFrame:
    """Return budget vs. actual totals, the latest trend and a review priority for each property.

    "Latest" is the most recent month across the portfolio. Properties with no row in that month are
    excluded, and those with several appear once per row. Variances come from the source and are not
    recomputed. The financials are scanned three times: for the latest month, its rows and the totals.
    """
    max_month = (
        tables["monthly_financials"].agg(F.max("month").cast("string")).first()[0]
    )
    financials = _prepare_financials(tables).withColumn(
        "is_latest", col("month") == lit(max_month).cast("date")
    )
    totals = with_property_columns(_aggregate_by_property(financials), tables)
    # Order only the latest month's rows; each property's first one falls back to last_earlier.
    latest = _with_previous_row(
        materialize(financials.filter("is_latest")), *_VARIANCE_COLUMNS
    )
    prior_noi, prior_ebitda = (
        expr(f"if(previous IS NULL, last_earlier.{name}, previous.{name})")
        for name in ("noi", "ebitda")
    )
    noi_change = col("noi") - prior_noi
    ebitda_change = col("ebitda") - prior_ebitda
    needs_review = (
        (col("total_income_variance") < 0)
        | (col("total_expense_variance") > 0)
        | (noi_change < 0)
        | (ebitda_change < 0)
    )
    return join_group_aggregates(latest, totals, ["property_id"]).select(
        *PROPERTY_COLUMNS,
        "months_reported",
        "total_budget_income",
        "total_actual_income",
        "total_income_variance",
        _budget_status("total_income_variance", "income").alias("income_budget_status"),
        "total_budget_expenses",
        "total_actual_expenses",
        "total_expense_variance",
        _budget_status("total_expense_variance", "expense").alias(
            "expense_budget_status"
        ),
        "total_noi",
        "total_ebitda",
        "average_occupancy_rate",
        *alias_columns(
            latest_month="month",
            latest_income_variance="income_variance",
            latest_income_variance_pct=F.round("income_variance_pct", 4),
            latest_expense_variance="expense_variance",
            latest_expense_variance_pct=F.round("expense_variance_pct", 4),
            latest_noi="noi",
            prior_month_noi=prior_noi,
            latest_noi_change=noi_change,
            noi_trend_status=_trend_label(noi_change, "NOI"),
            latest_ebitda="ebitda",
            prior_month_ebitda=prior_ebitda,
            latest_ebitda_change=ebitda_change,
            ebitda_trend_status=_trend_label(ebitda_change, "EBITDA"),
            budget_variance_priority=when(needs_review, NEEDS_REVIEW_STATUS).otherwise(
                WITHIN_RANGE_STATUS
            ),
        ),
    )


def property_trends(tables: Tables) -> DataFrame:
    """Return each financial row with its NOI and EBITDA change from the property's previous row."""
    noi_change = col("noi") - col("previous.noi")
    ebitda_change = col("ebitda") - col("previous.ebitda")
    return filter_known_properties(
        _with_previous_row(_prepare_financials(tables)), tables
    ).select(
        "financial_id",
        "property_id",
        "month",
        *alias_columns(
            prior_month="previous.month",
            noi="noi",
            prior_noi="previous.noi",
            noi_change=noi_change,
            noi_trend_status=_trend_label(noi_change, "NOI"),
            ebitda="ebitda",
            prior_ebitda="previous.ebitda",
            ebitda_change=ebitda_change,
            ebitda_trend_status=_trend_label(ebitda_change, "EBITDA"),
        ),
    )


def variance_drivers(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` properties behind each month's income shortfall and expense overrun.

    Shares are of the month's whole shortfall or overrun, not just of the properties listed.
    """
    amounts = (
        _prepare_financials(tables)
        .filter(col("month").isNotNull())
        .groupBy("month", "property_id")
        .agg(
            (-F.sum("income_variance")).alias("income shortfall"),
            F.sum("expense_variance").alias("expense overrun"),
        )
        .unpivot(["month", "property_id"], None, "kind", "amount")
        .filter(col("amount") > 0)
    )
    group_keys = ["month", "kind"]
    totals = amounts.groupBy(*group_keys).agg(
        F.sum("amount").cast("double").alias("total")
    )
    top_properties = top_k_per_group(
        amounts, k, group_keys, [desc("amount"), "property_id"]
    ).withColumn(
        "running",
        F.sum("amount").over(Window.partitionBy(*group_keys).orderBy("place")),
    )
    return with_property_columns(
        top_properties.join(totals, group_keys), tables, "left"
    ).select(
        *group_keys,
        "place",
        "property_id",
        "property_address",
        "property_manager_name",
        "amount",
        *alias_columns(
            amount_share=col("amount") / col("total"),
            cumulative_share=col("running") / col("total"),
        ),
    )
