"""Property income benchmarked against comparable buildings in the assessor's files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, try_divide, when

from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import rounded_ratio
from brickledger.operators.histograms import with_order_statistics
from brickledger.operators.joins import join_group_aggregates
from brickledger.sources.comparables import Delivery
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import COMPARABLE_LINES

PEER_GROUP_KEY = ("neighborhood", "building_classification", "report_year")


def _cents_per_sqft(income_column: str) -> Column:
    """Return whole cents per square foot as a double, using float division on decimal overflow."""
    area = when(col("gross_sqft") > 0, col("gross_sqft"))
    exact_cents = (rounded_ratio(income_column, area, 2) * 100).cast("double")
    return coalesce(
        exact_cents, F.round(col(income_column).cast("double") * 100 / area)
    )


def comparable_benchmark(tables: Tables) -> DataFrame:
    """Return each property's income per square foot, peer median and share of peers below it.

    Peers share the property's neighborhood, building class and report year. To avoid a pairwise
    join with peers, each property's rate is added to its peer group's histogram with a weight of 0,
    and its rank is derived from the cumulative count.
    """
    properties = tables["base_properties"].select(
        "property_id",
        "neighborhood",
        "building_classification",
        col("source_report_year").alias("report_year"),
        _cents_per_sqft("base_estimated_gross_income").alias("cents"),
    )
    peers = (
        Delivery.of_whole_files(tables[COMPARABLE_LINES])
        .accepted_rows()
        .drop("file_name", "line_no")
        .distinct()
        .select(
            *PEER_GROUP_KEY, _cents_per_sqft("estimated_gross_income").alias("cents")
        )
    )
    keys = [*PEER_GROUP_KEY, "cents"]
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    histogram = (
        peers.withColumn("is_peer", keys_not_null)
        .union(properties.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(count_if("is_peer").alias("peers"))
    )
    peer_stats = with_order_statistics(histogram, PEER_GROUP_KEY, "cents", "peers")
    share_below = when(
        col("cents").isNotNull(), try_divide("count_below", "count_total")
    )
    return join_group_aggregates(properties, peer_stats, keys).select(
        "property_id",
        *alias_columns(
            income_per_sqft=col("cents") / 100,
            peer_count="count_total",
            peer_median=col("median") / 100,
            share_below=share_below,
        ),
    )
