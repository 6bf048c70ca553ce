"""Exact, shuffle-free token counting using a two-tier lookup of per-pre-token counts.

Tokens never span the boundary before a word's leading whitespace, so a text's token count is the
sum over its pre-tokens. Counts for frequent pre-tokens are broadcast as a compact hash table. Only
the remaining pre-tokens are tokenized, through an LRU cache in each Python worker.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from brickledger.functions.expressions import alias_columns
from brickledger.llm.arrays import as_numpy
from brickledger.llm.tasks import (
    prepare_workers,
    make_sliced_udf,
    iter_text_slices,
    sanitize_text,
)
from brickledger.llm.words import pre_tokens, hash_strings
from brickledger.sources.storage import scratch_tables

MAX_TABLE_ENTRIES = 1 << 17
MAX_CACHE_ENTRIES = 1 << 18
# Longer pre-tokens bypass both the lookup table and the cache, which bounds their memory use.
MAX_STORED_LENGTH = 64
MERGE_FAN_IN = 16

_PROBE_TEXT = "It's 12  o'clock,\n\n naïve  x\t y \n"


class TokenCountTable:
    """Open-addressing hash table from 64-bit pre-token hash to token count (nine bytes per slot)."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.mask = (1 << (2 * len(keys) - 1).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.lengths = np.full(self.mask + 1, -1, np.int8)
        fits_int8 = lengths <= np.iinfo(np.int8).max
        for key, length in zip(keys[fits_int8].tolist(), lengths[fits_int8].tolist()):
            slot = key & self.mask
            while self.lengths[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.lengths[slot] = key, length

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 if the key is missing."""
        slots = (keys & np.uint64(self.mask)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            probed = slots[pending]
            pending = pending[
                (self.lengths[probed] >= 0) & (self.keys[probed] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) & self.mask
        return self.lengths[slots].astype(np.int64)


@dataclass
class _TokenCounter:
    """Broadcast token counter. Each worker reuses its copy, including the cache, across tasks."""

    definition: str
    table: TokenCountTable

    @cached_property
    def _encoded_length(self) -> Callable[[str], int]:
        count_fn = _make_token_count_fn(self.definition)
        cached_fn = lru_cache(MAX_CACHE_ENTRIES)(count_fn)
        return lambda text: (cached_fn if len(text) <= MAX_STORED_LENGTH else count_fn)(
            text
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words = pre_tokens(texts)
        lengths = self.table.get(hash_strings(words.vocabulary))
        is_miss = lengths < 0
        lengths[is_miss] = list(
            map(self._encoded_length, as_numpy(words.vocabulary.filter(is_miss)))
        )
        return pa.array(words.total(lengths))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    frequent_pre_tokens: Iterable[str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size of the text) and ``n_tokens`` for each row.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens,
    truncation or padding. Null and empty texts count as 0, duplicate rows are counted separately,
    other columns are ignored, and empty input returns an empty result.

    ``frequent_pre_tokens`` populates the lookup table and only affects performance. By default it
    is computed from ``docs``; pass the list from an earlier run to skip that scan.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    count_fn = _make_token_count_fn(tokenizer_json)

    def count_each(words: pa.Array) -> np.ndarray:
        return np.array([count_fn(word) for word in words.to_pylist()], np.int64)

    probe = pre_tokens(pa.array([_PROBE_TEXT]))
    if probe.total(count_each(probe.vocabulary))[0] != count_fn(_PROBE_TEXT):
        raise ValueError(f"The tokens of {tokenizer_path} do not end with the words")

    vocabulary = pa.array(
        (
            find_frequent_pre_tokens(docs)
            if frequent_pre_tokens is None
            else frequent_pre_tokens
        ),
        pa.string(),
    )
    table = TokenCountTable(hash_strings(vocabulary), count_each(vocabulary))
    counter = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(tokenizer_json, table)
    )
    count_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: counter.value.count(texts), "long"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.select(
        "doc_id", *alias_columns(n_bytes=n_bytes, n_tokens=count_udf(sanitize_text()))
    )


def find_frequent_pre_tokens(
    docs: DataFrame, max_entries: int = MAX_TABLE_ENTRIES
) -> list[str]:
    """Return up to ``max_entries`` heavy hitters among the pre-tokens of all texts.

    Each task reduces its partition to a top-k summary. The summaries are materialized and merged
    in rounds until one remains, which avoids a shuffle by pre-token.
    """
    prepare_workers(docs.sparkSession)
    schema = "pre_token string, count long"

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 4 * max_entries:
                buffer = _top_k_by_count(buffer, max_entries)
        yield from _top_k_by_count(buffer, max_entries) if buffer else ()

    with scratch_tables(docs.sparkSession, "pre-tokens") as materialize:
        summaries = materialize(
            docs.select(sanitize_text()).mapInArrow(
                lambda batches: merge_counts(
                    map(_count_pre_tokens, iter_text_slices(batches))
                ),
                schema,
            )
        )
        while (num_rows := summaries.count()) > max_entries:
            num_partitions = math.ceil(num_rows / (max_entries * MERGE_FAN_IN))
            summaries = materialize(
                summaries.coalesce(num_partitions).mapInArrow(merge_counts, schema)
            )
        return summaries.toArrow()["pre_token"].to_pylist()


def _make_token_count_fn(tokenizer_json: str) -> Callable[[str], int]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _count_pre_tokens(texts: pa.Array) -> pa.RecordBatch:
    words = pre_tokens(texts)
    counts = pa.record_batch(
        [words.vocabulary, np.bincount(words.codes)], ["pre_token", "count"]
    )
    return counts.filter(
        pc.less_equal(pc.binary_length(words.vocabulary), MAX_STORED_LENGTH)
    )


def _top_k_by_count(batches: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(batches).group_by("pre_token", use_threads=False)
    totals = groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    return totals.take(
        pc.sort_indices(totals, [("count", "descending")])[:k]
    ).to_batches()
