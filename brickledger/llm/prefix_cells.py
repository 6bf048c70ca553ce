"""Prefix filtering: assign shingle sets to cells so that any two similar sets share a cell.

Under a global shingle ordering, two sets with Jaccard similarity t share a shingle within the first
(1 - t) fraction of each. Rare shingles sort first, so most sets have a unique prefix and are not
assigned to any cell. Shingles that occur in exactly the same sets are merged into a single cell.

Shingles are keyed by short fingerprints, and sets by the first half of their digest. A hash
collision in either can only assign a set to an extra cell.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, when
from xxhash import xxh3_128_digest

from brickledger.llm.arrays import (
    as_numpy,
    list_array,
    lengths_to_parent_indices,
    find_runs,
    struct_array,
)
from brickledger.llm.tasks import make_sliced_udf, iter_text_slices, sanitize_text
from brickledger.llm.words import shingle_sets, tokenize

POSTINGS_PER_BUCKET = 1_500_000
MIN_BUCKETS = 64
# A shingle is common if it occurs in this many sets of one slice. The most common are ranked by that
# count and broadcast, so their postings (possibly a third of the corpus) need not be co-located.
MIN_COMMON_COUNT_PER_SLICE = 3
MAX_COMMON_SHINGLES = 1 << 18
_COMMON_FREQUENCY = 1 << 40

SET_ID_TYPE = "struct<head: long, tail: long>"


def shingle_set_summary(docs: DataFrame, shingle_size: int) -> Column:
    """Return a struct column with each text's ``set_id`` and ``n_shingles``.

    The first row of each slice also lists that slice's ``common`` shingles.
    """

    def summarize(texts: pa.Array) -> pa.StructArray:
        sets, set_ids = _sets(texts, shingle_size)
        _, unique_indices = np.unique(set_ids[:, 0], return_index=True)
        shingles = np.sort(np.concatenate([sets[i] for i in unique_indices]))
        starts, counts = find_runs(shingles)
        is_common = counts >= MIN_COMMON_COUNT_PER_SLICE
        common_counts = struct_array(
            shingle=shingles[starts[is_common]].view(np.int64), sets=counts[is_common]
        )
        return struct_array(
            set_id=_build_set_id_array(set_ids),
            n_shingles=_sizes(sets),
            common=list_array(
                common_counts, [len(common_counts)] + [0] * (len(sets) - 1)
            ),
        )

    schema = f"set_id {SET_ID_TYPE}, n_shingles long, common array<struct<shingle: long, sets: long>>"
    return make_sliced_udf(docs.sparkSession, summarize, schema)(sanitize_text())


def shingle_set_content(docs: DataFrame, shingle_size: int) -> Column:
    """Return a struct column with each text's ``set_id`` and hashed ``shingles``."""

    def extract_shingles(texts: pa.Array) -> pa.StructArray:
        sets, set_ids = _sets(texts, shingle_size)
        shingles = list_array(np.concatenate(sets).view(np.int64), _sizes(sets))
        return struct_array(set_id=_build_set_id_array(set_ids), shingles=shingles)

    schema = f"set_id {SET_ID_TYPE}, shingles array<long>"
    return make_sliced_udf(docs.sparkSession, extract_shingles, schema)(sanitize_text())


def compute_prefix_cells(
    docs: DataFrame,
    summaries: DataFrame,
    distinct_sets: DataFrame,
    threshold: Fraction,
    shingle_size: int,
) -> DataFrame:
    """Return ``set_id``, ``n_shingles`` and ``cell`` for each shared part of each set's prefix.

    ``summaries`` holds the :func:`shingle_set_summary` of every document, and ``distinct_sets``
    has one row per set.
    """
    n_postings = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(math.ceil(n_postings / POSTINGS_PER_BUCKET), MIN_BUCKETS)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_common_shingles(summaries)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_postings(texts, shingle_size, n_buckets, *common_broadcast.value)
            for texts in iter_text_slices(batches)
        )

    def find_shared(postings: pa.Table) -> pa.Table:
        return _find_shared_shingles(n_buckets, postings)

    # A set duplicated across slices emits its common shingles once per slice. Each common shingle
    # is its own cell, so count it only once.
    cell_size = when(col("frequency") >= _COMMON_FREQUENCY, 1).otherwise(count("*"))
    suffix_window = Window.partitionBy("head").orderBy(desc("frequency"), desc("cell"))
    shared_cells = (
        docs.select(sanitize_text())
        .mapInArrow(
            emit_postings,
            "bucket long, heads array<long>, sizes array<int>, prints array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(find_shared, "head long, frequency long, cell long")
        .groupBy("head", "frequency", "cell")
        .agg(cell_size.alias("shingles"))
        .withColumn("remaining", F.sum("shingles").over(suffix_window))
    )
    is_in_prefix = (
        col("remaining") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )
    with_set_sizes = shared_cells.join(
        distinct_sets.select("set_id", "set_id.head", "n_shingles"), "head"
    )
    return with_set_sizes.filter(is_in_prefix).select("set_id", "n_shingles", "cell")


def _sets(texts: pa.Array, shingle_size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's shingle set and its digest as a pair of integers."""
    sets = shingle_sets(tokenize(pc.ascii_lower(texts)), shingle_size)
    digests = b"".join(xxh3_128_digest(shingles) for shingles in sets)
    return sets, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _build_set_id_array(set_ids: np.ndarray) -> pa.StructArray:
    return struct_array(head=set_ids[:, 0].copy(), tail=set_ids[:, 1].copy())


def _sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets], np.int64)


def _collect_common_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_COMMON_SHINGLES`` sorted shingles and their ranks (0 is the rarest)."""
    counts = (
        summaries.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("n"))
    )
    most_common = (
        counts.orderBy(desc("n"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    shingles = as_numpy(most_common.sort_by([("n", "ascending")])["shingle"]).view(
        np.uint64
    )
    ranks = np.argsort(shingles)
    return shingles[ranks], ranks


def _build_postings(
    texts: pa.Array,
    shingle_size: int,
    n_buckets: int,
    common_shingles: np.ndarray,
    ranks: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per bucket with its sets, their shingle counts and the shingle fingerprints.

    Common shingles are routed by rank to a second range of buckets, salted with the partition id.
    """
    sets, set_ids = _sets(texts, shingle_size)
    _, unique_indices = np.unique(set_ids, axis=0, return_index=True)
    sets, heads = [sets[i] for i in unique_indices], set_ids[unique_indices, 0]
    shingles = np.concatenate(sets)
    set_indices = lengths_to_parent_indices(_sizes(sets))
    bucket_ids = ((shingles >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    fingerprints = shingles.astype(np.uint32)
    if len(common_shingles):
        positions = np.minimum(
            np.searchsorted(common_shingles, shingles), len(common_shingles) - 1
        )
        is_common = common_shingles[positions] == shingles
        matched_ranks = ranks[positions[is_common]]
        bucket_ids[is_common] = (
            n_buckets + (matched_ranks + TaskContext.get().partitionId()) % n_buckets
        )
        fingerprints[is_common] = matched_ranks

    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    set_indices = set_indices[order]
    bucket_starts, bucket_sizes = find_runs(bucket_ids)
    set_starts, set_sizes = find_runs(bucket_ids, set_indices)
    _, sets_per_bucket = find_runs(bucket_ids[set_starts])
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int64),
            "heads": list_array(heads[set_indices[set_starts]], sets_per_bucket),
            "sizes": list_array(set_sizes.astype(np.int32), sets_per_bucket),
            "prints": list_array(fingerprints[order].view(np.int32), bucket_sizes),
        }
    )


def _find_shared_shingles(n_buckets: int, postings: pa.Table) -> pa.Table:
    """Return a row per (set, shingle) pair in this bucket whose shingle occurs in another set."""
    heads, sizes, fingerprints = (
        as_numpy(postings[name].combine_chunks().flatten())
        for name in ("heads", "sizes", "prints")
    )
    set_indices = lengths_to_parent_indices(sizes)
    fingerprints = fingerprints.astype(np.int64)
    if postings["bucket"][0].as_py() >= n_buckets:
        columns = heads[set_indices], _COMMON_FREQUENCY + fingerprints, fingerprints
    else:
        # Deduplicate the sets, as each slice that contains a set emits its own copy.
        dedup_keys = np.column_stack(
            [heads, np.add.reduceat(fingerprints, np.cumsum(sizes) - sizes)]
        )
        is_first_copy = np.zeros(len(heads), bool)
        is_first_copy[np.unique(dedup_keys, axis=0, return_index=True)[1]] = True
        fingerprints, set_indices = np.divmod(
            np.sort((fingerprints << 32 | set_indices)[is_first_copy[set_indices]]),
            1 << 32,
        )
        starts, frequencies = find_runs(fingerprints)
        cells = np.add.reduceat(heads[set_indices], starts)
        is_shared = frequencies > 1
        shared_heads = heads[set_indices[np.repeat(is_shared, frequencies)]]
        shared_counts = frequencies[is_shared]
        columns = (
            shared_heads,
            np.repeat(shared_counts, shared_counts),
            np.repeat(cells[is_shared], shared_counts),
        )
    return pa.table(list(columns), ["head", "frequency", "cell"])
