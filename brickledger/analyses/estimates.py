"""Approximate metrics from fixed-size sketches, for when an exact result needs too costly a shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    year,
)

from brickledger.analyses.measures import filter_outstanding_bills
from brickledger.functions.expressions import alias_columns, records
from brickledger.functions.numbers import distinct_sketch
from brickledger.functions.parsing import month_start
from brickledger.operators.joins import join_dimension
from brickledger.sources.parquet import Tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def approx_close_time_percentiles(tables: Tables) -> DataFrame:
    """Estimate days-to-close and cost percentiles of closed work orders by category and priority."""

    def summarize_measure(measure: str) -> dict[str, object]:
        value = col(measure).cast("double")
        estimates = percentile_approx(
            value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantiles = {name: estimates[index] for index, name in enumerate(QUANTILES)}
        return {"measure": measure, "value_count": count(value), **quantiles}

    group_keys = ["work_order_category", "priority"]
    return (
        tables["work_orders"]
        .filter(col("status") == "Closed")
        .groupBy(*group_keys)
        .agg(
            records(map(summarize_measure, ["days_to_close", "estimated_cost"])).alias(
                "measures"
            )
        )
        .select(*group_keys, inline("measures"))
        .filter(col("value_count") > 0)
    )


def approx_tenants_owing(tables: Tables) -> DataFrame:
    """Estimate the distinct tenants with outstanding rent per borough, monthly and year to date.

    Bills are aggregated into HLL sketches per property and month before any join. The borough and
    year-to-date rollups merge those sketches, so bills are scanned once and never shuffled.
    """
    outstanding_bills = filter_outstanding_bills(tables["accounts_receivable"]).dropna(
        subset=["tenant_id", "month"]
    )
    property_sketches = outstanding_bills.groupBy(
        "property_id", month_start("month").alias("month")
    ).agg(*alias_columns(owing_rows=count("*"), tenants=distinct_sketch("tenant_id")))
    borough_sketches = (
        join_dimension(
            property_sketches,
            tables["base_properties"],
            "property_id",
            ["borough"],
            "inner",
        )
        .groupBy("borough", "month")
        .agg(
            *alias_columns(
                owing_rows=F.sum("owing_rows"), tenants=hll_union_agg("tenants")
            )
        )
    )
    ytd_window = Window.partitionBy("borough", year("month")).orderBy("month")
    monthly_estimate = least(hll_sketch_estimate("tenants"), "owing_rows")
    ytd_estimate = hll_sketch_estimate(hll_union_agg("tenants").over(ytd_window))
    return borough_sketches.select(
        "borough",
        "month",
        "owing_rows",
        *alias_columns(
            tenants_in_month=monthly_estimate,
            tenants_year_to_date=greatest(ytd_estimate, monthly_estimate),
        ),
    )
