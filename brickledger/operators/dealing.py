"""Skew-aware repartitioning by key that keeps rows per task stable as a table grows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, when, xxhash64

ROWS_PER_TASK = 1_000_000
KEY_BUCKETS = 4096


def repartition_for_aggregation(rows: DataFrame, key: str) -> DataFrame:
    """Repartition to about ``ROWS_PER_TASK`` rows per partition before aggregating by ``key``.

    Spark runs a partial aggregation in each scan task first. When a key's rows are scattered, this
    reduces nothing and holds one group per row of the split, so the rows are co-located beforehand.
    One pass counts the rows in a fixed number of hash buckets. Keys in a bucket too large for one
    task are salted with their input partition ID, and the aggregation merges the partial results.
    """
    bucket = pmod(xxhash64(key), lit(KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > ROWS_PER_TASK
    ]
    salt = when(bucket.isin(skewed_buckets), spark_partition_id())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(sum(bucket_sizes.values()) / ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, key, *([salt] if skewed_buckets else []))
