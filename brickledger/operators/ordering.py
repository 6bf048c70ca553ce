"""Deterministic sorting and top-k ranking for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from brickledger.functions.expressions import ColumnOrName, alias_columns


def sort_deterministically(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort by ``keys`` so that the output order is the same on every run.

    Ties are broken by a row hash, then by input partition ID for exact duplicates. Both are stable
    across task retries, and they let the range partitioner split a large group of tied rows instead
    of sending it to one task.

    The range partitioner reads its input twice, first to sample the boundaries. Repartitioning
    beforehand makes it read shuffle files, so upstream joins and parsing run only once.
    """
    hashed_df = df.select(
        "*", *alias_columns(_content=xxhash64("*"), _from=spark_partition_id())
    )
    shuffled_df = hashed_df.repartition("_content", "_from")
    return shuffled_df.orderBy(*keys, "_content", "_from").drop("_content", "_from")


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], col_name: str = "place"
) -> DataFrame:
    """Add a 1-based row number. Runs in a single task, so use only on small, bounded DataFrames."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.select(row_number.alias(col_name), "*").orderBy(col_name)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Return the rank (``place``) and ``columns`` of the top ``k`` rows.

    Ties are broken by ``columns``, nulls last. Each task keeps its local top ``k``, which avoids
    a global sort.
    """
    order_by = [*order_by, *map(asc_nulls_last, columns)]
    return with_row_number(df.orderBy(*order_by).limit(k), order_by).select(
        "place", *columns
    )


def top_k_per_group(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark also applies the row number filter before the shuffle, so each task sends at most ``k``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
