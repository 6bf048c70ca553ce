"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from brickledger.llm import jaccard_join
from brickledger.llm.count_vector_tree import CountVectorTree
from brickledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    split_on_whitespace,
    documents,
    generate_text,
    shingles,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, values

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    rows: list[tuple], threshold=Fraction(3, 4), width: int = 5
) -> list[tuple]:
    shingle_sets = [
        shingles(split_on_whitespace(ascii_lower(text)), width) for _, text in rows
    ]
    components = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b):
            link_counts[i] += 1
            link_counts[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_doc_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (row[0], len(shingle_set), min(doc_ids, default=None), n_links)
        for row, shingle_set, doc_ids, n_links in zip(
            rows, shingle_sets, component_doc_ids, link_counts
        )
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def generate_texts(rng: random.Random) -> list:
    base, passage, long_text, chain_text = (
        generate_text(rng, n_words) for n_words in (90, 60, 60_000, 200)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(120)]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 25))} {passage}" for _ in range(60)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 60]) for start in range(0, 140, 7)
    ]
    texts += [base.upper().replace(" ", "\n ")] * 30 + [
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [generate_text(rng, rng.randrange(1, 40)) for _ in range(40)]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é a",
        "a b c d e f g",
        "a b c d e f g h",
    ]


@pytest.mark.parametrize(
    "threshold, width, page_shingles",
    [("0.75", 5, 400_000), ("0.75", 5, 4000), ("0.4", 2, 9000)],
)
def test_components_and_links_match_brute_force(spark, threshold, width, page_shingles):
    rng = random.Random(page_shingles)
    texts = generate_texts(rng)
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[0], (None, texts[1]), (None, "alone"), (rows[2][0], texts[130])]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = jaccard_components(docs, float(threshold), width, page_shingles)
    expected = brute_force_jaccard_join(rows, Fraction(threshold), width)
    assert_same_rows(values(result, *COLUMNS), expected)

    result_without_counts = jaccard_components(
        docs, float(threshold), width, page_shingles, count_links=False
    )
    expected_linked = [(*row[:3], row[3] > 0) for row in expected]
    assert_same_rows(
        values(result_without_counts, *COLUMNS[:3], "linked"), expected_linked
    )


def test_large_near_duplicate_cluster_is_connected_with_low_replication(
    spark, monkeypatch
):
    assignment_counts = []
    original_forests = jaccard_join._forests

    def forests_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_forests(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_forests", forests_spy)
    rng = random.Random(3)
    base = generate_text(rng, 120)
    docs = documents(
        spark, [f"{apply_random_edits(rng, base, 1)} copy{n}" for n in range(3000)]
    )
    # At about 50 sets per page, comparing all page pairs would replicate each set 30 times.
    result = jaccard_components(docs, page_shingles=20_000, count_links=False)
    assert set(values(result, "component_id")) == {0}
    assert sum(assignment_counts) < 3 * 3000


def test_deduplication_keeps_one_row_per_component(spark):
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (1, 2))
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (5, other_text),
        (8, ""),
        (9, None),
    ]
    rows += [(10, "x y"), (10, "X  Y")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text in values(deduplicated_df, "doc_id", "text")
    ]
    assert_same_rows(actual, [(3, 100), (5, 100), (8, 0), (9, 0), (10, 2)])


def test_empty_input_has_no_components(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_tree_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    sets = [rng.integers(-(2**62), 2**62, rng.integers(60, 90)) for _ in range(200)]
    sets += [sets[n][n % 30 :] for n in range(100)]
    tree = CountVectorTree(sets, 250, Fraction(3, 4))
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2)
        if i < 250 and 4 * len(a & b) >= 3 * len(a | b)
    }
    assert {(i, j) for i, neighbors in tree.links() for j in neighbors} == similar_pairs
    assert (
        len(similar_pairs)
        <= sum(len(candidates) for _, candidates in tree.candidates())
        < 2 * len(similar_pairs)
    )
