"""A skew-tolerant ``lag`` for keys that may have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from brickledger.session import get_parallelism

# Rows sampled as range boundaries. Each range holds about 0.1% of the table, regardless of skew.
MAX_RANGE_BOUNDARIES = 1023
COPIES_PER_BLOCK = 100_000


def with_previous_row(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_boundaries: int = MAX_RANGE_BOUNDARIES,
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row with the same key, or null for the first.

    Rows are sorted by ``order_by`` ascending, nulls first. Each key is split into contiguous ranges
    that end at sampled boundary rows, and the window runs per range. The first row of a range is
    preceded by the boundary that ends the previous range, so the result is exact for any sample.
    Duplicates are collapsed to one row with a count; each extra duplicate has itself as ``previous``.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name != key and name not in order_by),
    ]
    row_struct = struct(*sort_columns)

    boundaries_df = (
        rows.orderBy(xxhash64(key, *order_by))
        .limit(max_boundaries)
        .groupBy(key)
        .agg(sort_array(collect_list(row_struct)).alias("_cuts"))
    )
    distinct_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    ranges_df = _count_boundaries_below(
        distinct_df.withColumn("_row", row_struct).join(
            broadcast(boundaries_df), key, "left"
        ),
        max_boundaries,
    ).select(*rows.columns, "_piece", expr("get(_cuts, _piece - 1) AS _cut"))

    lag_in_range = lag(row_struct).over(
        Window.partitionBy(key, "_piece").orderBy(*sort_columns)
    )
    lagged_df = ranges_df.select(
        *rows.columns, coalesce(lag_in_range, "_cut").alias("previous")
    )
    return lagged_df.union(
        explode_duplicates(distinct_df).select(
            *rows.columns, row_struct.alias("previous")
        )
    )


def _count_boundaries_below(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Binary search for ``_row`` in ``_cuts``, unrolled so that it stays in whole-stage codegen."""
    rows = rows.withColumn("_piece", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 2**bit
        next_index_sql = (
            f"_piece + if(get(_cuts, _piece + {step - 1}) < _row, {step}, 0)"
        )
        rows = rows.withColumn("_piece", expr(next_index_sql))
    return rows


def explode_duplicates(distinct_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies - 1`` times, generating the rows in blocks across the cluster."""
    blocks_df = distinct_df.filter("_copies > 1").withColumn(
        "_first", expr(f"explode(sequence(2, _copies, {COPIES_PER_BLOCK}))")
    )
    # Blocks are small in bytes but expand to many rows, so AQE must not coalesce their partitions.
    num_partitions = get_parallelism(distinct_df.sparkSession)
    return blocks_df.repartition(num_partitions, *blocks_df.columns).withColumn(
        "_copy",
        expr(
            f"explode(sequence(_first, least(_copies, _first + {COPIES_PER_BLOCK - 1})))"
        ),
    )
