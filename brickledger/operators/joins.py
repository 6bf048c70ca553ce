"""Join helpers that handle skewed keys.

Only DataFrames with a fixed row limit get a broadcast hint. Spark broadcasts a table whose
measured size is under its threshold; otherwise it shuffles, and adaptive query execution (AQE)
splits the skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from brickledger.session import get_parallelism
from brickledger.sources.storage import materialize

# Keys with at least this many rows are salted, largest first. The two limits bound the rows that
# salting adds; a key excluded by MAX_HOT_KEYS holds less than 0.01% of all rows.
HOT_KEY_MIN_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 1_000


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``columns`` from a dimension table that is unique on ``key``."""
    return df.join(dim_df.select(key, *columns), key, how)


def join_dimensions_salted(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join raw fact rows to ``dimensions`` (join key to DataFrame), salting skewed keys.

    AQE measures skew in bytes, so it misses hot keys made up of duplicate rows. The attributes of
    hot keys are broadcast instead. Rows with a hot or null key get a salt that never matches, so
    they pass through the main join as evenly distributed as they were in the input.
    Key frequencies come from ``df``, or from ``counted_in``, a similar table that is cheaper to scan.
    """
    counted_in = df if counted_in is None else counted_in
    joined_df = df.withColumn("_from", spark_partition_id() + 1)
    for key, dim_df in dimensions.items():
        lookup_df = dim_df.select(
            key, struct(*dim_df.drop(key).columns).alias("_found")
        )
        key_counts_df = (
            counted_in.groupBy(key).count().filter(col("count") >= HOT_KEY_MIN_ROWS)
        )
        hot_keys_df = key_counts_df.orderBy(desc("count"), key).limit(MAX_HOT_KEYS)
        hot_lookup_df = hot_keys_df.join(lookup_df, key, "left").toDF(
            key, "_rows", "_hot"
        )
        salt = when(
            col(key).isNull() | col("_rows").isNotNull(), col("_from")
        ).otherwise(0)
        salted_df = joined_df.join(broadcast(hot_lookup_df), key, "left").withColumn(
            "_salt", salt
        )
        # Avoid a literal 0: Spark would fold it into a filter and drop the salt from the join keys.
        zero_salt_df = lookup_df.withColumn("_salt", -isnull(key).cast("int"))
        joined_df = (
            salted_df.join(zero_salt_df, [key, "_salt"], "left")
            .withColumn("_found", coalesce("_hot", "_found"))
            .select(*joined_df.columns, "_found.*")
        )
    return joined_df.drop("_from")


def semi_join_dimension(df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in the dimension table."""
    return df.join(dim_df.select(key), key, "left_semi")


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates using null-safe equality on ``keys``.

    This replaces a window over ``keys``, which would send a whole group to one task. A plain
    equi-join has the same problem: it reuses the aggregate's partitioning, and Spark splits a
    skewed join only when both sides come directly from a shuffle. Null-safe keys hash differently,
    which gives the (small) aggregate its own shuffle and lets Spark split the skewed partition.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_group_aggregates_salted(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Salted :func:`join_group_aggregates` for groups of duplicates, sized by ``agg_df["count"]``.

    AQE measures skew in bytes, and duplicates compress to almost nothing. Rows of the largest
    groups are therefore salted by input partition ID, and their aggregates are replicated for each
    salt. ``agg_df`` is materialized first; if it is small enough to broadcast, no row is shuffled.
    """
    agg_df = materialize(agg_df)
    key_hash = xxhash64(*keys)
    hot_keys_df = agg_df.filter(col("count") >= hot_key_min_rows).orderBy(desc("count"))
    hot_hashes = [row[0] for row in hot_keys_df.select(key_hash).take(MAX_HOT_KEYS)]
    if not hot_hashes:
        return join_group_aggregates(df, agg_df, keys, how)

    num_salts = min(get_parallelism(df.sparkSession), MAX_SALTS)
    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    return join_group_aggregates(
        df.withColumn("_salt", spark_partition_id() % salts_per_key),
        agg_df.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` that occur more than once, with their ``count``. Nulls compare equal."""
    return df.groupBy(*keys).count().filter(col("count") > 1)


def latest_month(fact_df: DataFrame) -> Column:
    """Return the latest month as a scalar subquery, which Spark can push down to a file scan."""
    return fact_df.select(F.max("month")).scalar()
