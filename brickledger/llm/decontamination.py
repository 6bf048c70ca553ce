"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item fully contained in a long document still has a tiny Jaccard similarity with it, so no single
MinHash signature length suits all sizes. As in Zhu et al., "LSH Ensemble" (VLDB 2016), items and
documents are partitioned by size, and each pair of partitions uses the signature length at which
the target containment produces a MinHash collision. Signatures use one permutation hashing, binned
by the leading bits of the hash (Li et al., NIPS 2012), so their cost does not depend on their
length. Candidates are verified by their exact shingle containment.

Items are indexed in blocks of bounded size and broadcast; documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm.arrays import distinct, concat_ranges
from brickledger.llm.tasks import document_key, make_sliced_udf, sanitize_text
from brickledger.llm.words import SHINGLE_WORDS, tokenize_alphanumeric, shingle_sets
from brickledger.operators.frames import union_all
from brickledger.operators.joins import join_group_aggregates
from brickledger.operators.key_filter import split_by_key
from brickledger.sources.storage import materialize

CONTAINMENT_THRESHOLD = 0.75
MISS_PROBABILITY = 1e-9
BLOCK_BYTES = 4 << 20
_PREFILTER_BITS = 20


def minhash_signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Return the minimum hash in each non-empty bin of ``2 ** bits``. Input must be sorted."""
    bins = shingles >> np.uint64(64 - bits)
    return np.concatenate([shingles[:1], shingles[1:][bins[1:] != bins[:-1]]])


def signature_bits(union: int, shared: int, miss_probability: float) -> int:
    """Return the fewest bits at which two sets collide in some bin, up to ``miss_probability``.

    ``union`` and ``shared`` are the sizes of the sets' union and intersection.
    """
    for bits in range(1, 64):
        load_factor = union / 2**bits
        not_min_probability = 1 + math.expm1(-load_factor) / load_factor
        if load_factor <= 1 and not_min_probability**shared <= miss_probability:
            return bits
        if (
            load_factor > 1
            and (1 - shared / union * -math.expm1(-load_factor)) ** 2**bits
            <= miss_probability
        ):
            return bits
    return 64


@dataclass
class _SignatureIndex:
    """An inverted index from sorted MinHash values to items, for one signature length."""

    values: np.ndarray
    items: np.ndarray

    def matching(self, signature: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.values, signature)
        return self.items[
            concat_ranges(
                starts, np.searchsorted(self.values, signature, "right") - starts
            )
        ]


@dataclass
class ContainmentIndex:
    """An index over one block of items, partitioned by the bit length of their set sizes."""

    item_ids: list
    sets: list[np.ndarray]
    threshold: Fraction
    miss_probability: float
    _plans: dict = field(default_factory=dict)

    def hits(self, shingles: np.ndarray) -> Iterator[tuple]:
        """Yield the id and containment of each item that meets the threshold for a document."""
        for item in self.candidates(shingles).tolist():
            item_shingles = self.sets[item]
            positions = np.minimum(
                np.searchsorted(shingles, item_shingles), len(shingles) - 1
            )
            overlap = int((shingles[positions] == item_shingles).sum())
            if overlap >= self.threshold * len(item_shingles):
                yield self.item_ids[item], overlap / len(item_shingles)

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return the items that share a MinHash value with a document's shingle set."""
        size_class = len(shingles).bit_length()
        if size_class not in self._plans:
            self._plans[size_class] = self._plan(2**size_class)
        prefilter, indexes_by_bits = self._plans[size_class]
        matches = [np.empty(0, np.int64)]
        for bits, signature_index in indexes_by_bits.items():
            signature = minhash_signature(shingles, bits)
            signature = signature[prefilter[_prefilter_slots(signature)]]
            if len(signature):
                matches.append(signature_index.matching(signature))
        return distinct(np.concatenate(matches))

    def _plan(
        self, max_document_size: int
    ) -> tuple[np.ndarray, dict[int, _SignatureIndex]]:
        """Build the prefilter and per-length signature indexes for one document size partition."""
        sizes = np.array([len(shingles) for shingles in self.sets], np.int64)
        partitions: dict[int, list[int]] = {}
        for size_class in range(int(sizes.max(initial=0)).bit_length()):
            items = np.flatnonzero(sizes >> size_class == 1)
            if len(items):
                min_overlap = math.ceil(self.threshold * int(sizes[items].min()))
                max_union = max_document_size + int(sizes[items].max())
                bits = signature_bits(max_union, min_overlap, self.miss_probability)
                partitions.setdefault(bits, []).extend(items)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        indexes_by_bits = {}
        for bits, items in partitions.items():
            signatures = [minhash_signature(self.sets[item], bits) for item in items]
            values = np.concatenate(signatures)
            item_indices = np.repeat(items, [*map(len, signatures)])
            prefilter[_prefilter_slots(values)] = True
            order = np.argsort(values)
            indexes_by_bits[bits] = _SignatureIndex(
                values[order], item_indices[order].astype(np.int32)
            )
        return prefilter, indexes_by_bits


def _prefilter_slots(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & ((1 << _PREFILTER_BITS) - 1)


def find_benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``document_key``, ``item_id`` and ``containment`` for each match.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document,
    and must be at least ``threshold``. Tokens are lowercased runs of letters and digits. A text
    with fewer than ``shingle_size`` tokens is a single shingle, so such an item matches only a
    document with exactly those tokens. Null texts and texts without tokens match nothing. The false
    negative rate at the threshold is at most ``miss_probability``; there are no false positives.

    ``items`` (item_id, text) is searched in blocks of about ``block_bytes`` of text, with one pass
    over the documents per block. Items are deduplicated, but documents are not. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    items = (
        items.select("item_id", sanitize_text().alias("text"))
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 100)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_hits = []
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        ).toArrow()
        sets = shingle_sets(
            tokenize_alphanumeric(block["text"].combine_chunks()), shingle_size
        )
        index = ContainmentIndex(
            block["item_id"].to_pylist(), sets, exact_threshold, miss_probability
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        block_hits.append(
            materialize(
                _search_index(
                    docs, broadcast_index, shingle_size, items, block["item_id"].type
                )
            )
        )
        broadcast_index.destroy()
    return union_all(block_hits)


def _search_index(
    docs: DataFrame,
    index: Broadcast,
    shingle_size: int,
    items: DataFrame,
    id_type: pa.DataType,
) -> DataFrame:
    hits_type = pa.list_(pa.struct({"item_id": id_type, "containment": pa.float64()}))

    def search(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(tokenize_alphanumeric(texts), shingle_size)
        return pa.array(
            [list(index.value.hits(shingles)) for shingles in sets], hits_type
        )

    hit_ddl = f"struct<item_id: {items.schema['item_id'].dataType.simpleString()}, containment: double>"
    hits = make_sliced_udf(docs.sparkSession, search, f"array<{hit_ddl}>")(
        sanitize_text()
    )
    return docs.select("doc_id", document_key().alias("document_key"), inline(hits))


def summarize_contamination(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The best match is the ``item_id`` with the highest ``containment``, with ties broken by lowest
    id. These two columns are null and 0 for an uncontaminated document.
    """
    best_item_id = F.min(struct((-col("containment")).alias("rank"), "item_id")).item_id
    per_document = (
        hits.distinct()
        .groupBy("document_key")
        .agg(
            *alias_columns(
                n_items=count("*"),
                item_id=best_item_id,
                containment=F.max("containment"),
            )
        )
    )
    doc_keys = docs.select("doc_id", document_key().alias("document_key"))
    return join_group_aggregates(
        doc_keys, per_document, ["document_key"], "left"
    ).select(
        "doc_id",
        *alias_columns(
            contaminated=col("n_items").isNotNull(), n_items=zeroifnull("n_items")
        ),
        *alias_columns(item_id="item_id", containment=zeroifnull("containment")),
    )


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Drop documents that have a hit from :func:`find_benchmark_hits`, preserving all columns."""
    _, clean_docs = split_by_key(
        docs, document_key(), hits.groupBy("document_key").count()
    )
    return clean_docs
