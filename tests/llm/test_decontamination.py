"""Test benchmark decontamination against a brute-force comparison of all item-document pairs."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from brickledger.llm import decontamination
from brickledger.llm.decontamination import (
    ContainmentIndex,
    find_benchmark_hits,
    summarize_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    shingles,
    table,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, values


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def own_set(text: str | None) -> set:
    return shingles(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 4000])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [
        generate_text(rng, n_words) for n_words in (3, 5, 6, 8, 12, 20, 40, 90, 700)
    ] + [None, "", "?!"]
    texts = [
        *EDGE_CASE_TEXTS,
        items[0].upper(),
        f"{generate_text(rng, 100_000)} {items[1]} {generate_text(rng, 50)}",
    ]
    for item in items[:9] * 12:
        prefix_words = item.split()[
            : max(1, round(len(item.split()) * rng.uniform(0.6, 1.1)))
        ]
        quoted = rng.choice([" ", "!! ", "\n", " — "]).join(prefix_words)
        texts.append(
            f"{generate_text(rng, rng.choice([0, 30, 900]))} «{quoted}» {generate_text(rng, 9)}"
        )
    item_words = items[7].split()
    texts.append(
        " ".join([*item_words[45:], generate_text(rng, 3000), *item_words[:45]])
    )

    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(own_set, texts))
        for item_id, item_shingles in enumerate(map(own_set, items))
        if item_shingles
        and 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    ]
    items_with_duplicate = benchmark(spark, [*enumerate(items), (4, items[4])])
    hits = find_benchmark_hits(
        documents(spark, texts), items_with_duplicate, block_bytes=block_bytes
    )
    assert_same_rows(values(hits, "doc_id", "item_id", "containment"), expected)
    assert 40 < len(expected) < 100


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    item, clean_text = (generate_text(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, f"{clean_text} {item}"),
        (None, clean_text),
        (2, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    hits = find_benchmark_hits(docs, benchmark(spark, [(8, item), (7, item)]))
    contaminated = (True, 2, 7, 1.0)
    clean = (False, 0, None, 0.0)
    assert_same_rows(
        summarize_contamination(docs, hits).collect(),
        [
            (1, *contaminated),
            (1, *contaminated),
            (1, *clean),
            (None, *contaminated),
            (None, *clean),
            (2, *clean),
        ],
    )
    decontaminated_df = decontamination.drop_contaminated(docs, hits)
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(
        values(decontaminated_df, "doc_id", "text"),
        [(1, clean_text), (None, clean_text), (2, None)],
    )


@pytest.mark.parametrize("texts, items", [([], [(1, "a b c")]), (["a b c"], [])])
def test_empty_input_returns_no_hits(spark, texts, items):
    docs = documents(spark, texts)
    report = summarize_contamination(
        docs, find_benchmark_hits(docs, benchmark(spark, items))
    )
    assert values(report, "contaminated") == [False] * len(texts)


@pytest.mark.parametrize("item_size, document_size", [(4, 500), (40, 500), (200, 4000)])
def test_signature_false_negative_rate_is_within_bound(item_size, document_size):
    rng = np.random.default_rng(item_size)
    items = [np.sort(rng.integers(0, 2**64, item_size, np.uint64)) for _ in range(500)]
    index = ContainmentIndex(
        list(range(500)), items, Fraction(3, 4), miss_probability=0.05
    )
    false_negatives = 0
    for item_id, item in enumerate(items):
        shared_hashes = rng.choice(item, item_size * 3 // 4, replace=False)
        document = np.sort(
            np.append(shared_hashes, rng.integers(0, 2**64, document_size, np.uint64))
        )
        false_negatives += item_id not in index.candidates(document)
    assert false_negatives <= 25


def test_short_items_in_long_documents_get_longer_signatures():
    bits = decontamination.signature_bits
    assert bits(1000, 500, 1e-9) < bits(1000, 8, 1e-9) < bits(100_000, 8, 1e-9)
