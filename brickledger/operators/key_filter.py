"""Filter wide rows by key without shuffling rows that cannot match.

The keys are hashed into a fixed-size bitmap, which can be broadcast regardless of the key count.
Only rows whose bit is set go through the exact join. More keys only raise the false positive rate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from brickledger.operators.joins import join_group_aggregates_salted
from brickledger.sources.storage import materialize

BITMAP_WORDS = 1 << 19
SCREEN_WORDS = 1 << 17


def build_bloom_filter(hashes_df: DataFrame) -> Callable[[Column], Column]:
    """Build a membership predicate for the 64-bit hashes in ``hashes_df``, with false positives.

    The bitmap has one word per hash, up to ``SCREEN_WORDS``, and is sent to tasks as a single array.
    """
    hashes_df = materialize(hashes_df.toDF("hash"))
    num_words = min(max(hashes_df.count(), 1), SCREEN_WORDS)

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(num_words)).cast("int")

    bitmap = (
        hashes_df.select(word_index(col("hash")), expr("shiftleft(1L, int(hash & 63))"))
        .union(
            hashes_df.sparkSession.range(0, num_words, 1, 1).selectExpr("int(id)", "0L")
        )
        .toDF("word", "bit")
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
        .scalar()
    )
    return (
        lambda value: getbit(
            get(bitmap, word_index(value)), value.bitwiseAND(63).cast("int")
        )
        == 1
    )


def split_by_key(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by a null-safe lookup of ``key`` in ``keys_df``.

    ``keys_df`` has two columns: the distinct key and its row count, which is used to salt hot keys.
    """
    keys_df = materialize(keys_df.toDF("key", "count"))
    word_index = pmod(shiftright(xxhash64("key"), 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    keyed_df = rows.select(struct("*").alias("row"), key.alias("key"))
    probed_df = keyed_df.join(broadcast(bitmap_df), word_index == col("word"), "left")
    is_candidate = (col("bits").bitwiseAND(bit_mask) != 0).eqNullSafe(True)
    candidates_df = probed_df.filter(is_candidate).select("row", "key")
    joined_df = join_group_aggregates_salted(candidates_df, keys_df, ["key"], "left")
    false_positives_df = joined_df.filter(col("count").isNull()).select("row.*")
    return (
        joined_df.filter(col("count").isNotNull()).select("row.*"),
        probed_df.filter(~is_candidate).select("row.*").union(false_positives_df),
    )
