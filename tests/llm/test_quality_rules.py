"""Test text statistics against pure Python and robust distances against a full-batch reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brickledger.llm import robust_distance
from brickledger.llm.quality_rules import REPORTED_COUNTS, evaluate_quality
from brickledger.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def compute_reference_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def corpus(spark, rows):
    column_types = dict.fromkeys(["text", "lang", "source"], pa.string())
    return table(spark, rows, doc_id=pa.int64(), **column_types)


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a b a b a ",
        "\n",
        "\r\n",
        " \n",
        "\v",
        "#<",
        "é😀",
        " ",
        "A ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000) * 2,
        "a b c",
        "a b c",
        "a b c",
        "a b c",
    ]
    counts = compute_text_statistics(documents(spark, texts), "doc_id")
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(values(counts, "doc_id", *REPORTED_COUNTS), expected)


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_distances_are_robust_to_large_outlier_cluster(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(robust_distance, "MAX_BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([0, 0], [[900, 810], [810, 900]], 1600)
    points = np.vstack([inliers, rng.normal([70, -70], 5, (400, 2))])

    squared_distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for _ in range(50):
        support = points[
            np.argsort(squared_distances)[
                : int(robust_distance.SUPPORT_FRACTION * len(points))
            ]
        ]
        centered = points - support.mean(axis=0)
        squared_distances = (
            centered @ np.linalg.inv(np.cov(support.T)) * centered
        ).sum(axis=1)

    rows = [(n, None, x, y) for n, (x, y) in enumerate(points.tolist())]
    points_df = table(
        spark, rows, n=pa.int64(), key=pa.string(), x=pa.float64(), y=pa.float64()
    )
    distances_df = robust_distance.with_robust_distance(points_df, ["key"], ["x", "y"])
    distances = np.array([row.distance for row in collect_sorted_by_id(distances_df)])
    assert np.corrcoef(distances, np.sqrt(squared_distances))[0, 1] > 0.999
    assert distances[:1600].max() < 4.5 < 6 < distances[1600:].min()


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(1)

    def generate_tabular_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    inliers = [
        (generate_text(rng, rng.randrange(30, 400)), "en", "news") for _ in range(300)
    ]
    inliers += [(generate_tabular_text(), "en", "tables") for _ in range(60)]
    inliers += [
        (generate_text(rng, 50_000), "en", "news"),
        (generate_text(rng, 90), None, None),
    ]
    outliers = [
        (generate_tabular_text(), "en", source) for source in ["news"] * 30 + ["tiny"]
    ]
    outliers += [(generate_text(rng, 80).upper(), "xx", None)]
    outliers += [
        (
            " ".join(f"{word} {word}" for word in generate_text(rng, 20).split()),
            "en",
            "news",
        )
    ]
    base_failures = [
        (text, "en", "news") for text in (None, "", "too few words", "a b c d e " * 9)
    ]
    rows = [(n, *row) for n, row in enumerate([*inliers, *outliers, *base_failures])]
    rows += [rows[-1], (None, *rows[-1][1:])]
    actual = collect_sorted_by_id(
        evaluate_quality(with_conflicting_columns(corpus(spark, rows)))
    )
    assert [(row.base_failed, row.kept) for row in actual] == (
        [(False, True)] * len(inliers)
        + [(False, False)] * len(outliers)
        + [(True, False)] * 6
    )


@pytest.mark.parametrize("copies, distance", [(0, None), (3, None), (60, 0)])
def test_small_or_zero_variance_groups_are_kept(spark, copies, distance):
    rows = [
        (n, generate_text(random.Random(1), 40), "en", "news") for n in range(copies)
    ]
    result = evaluate_quality(corpus(spark, rows)).selectExpr(
        "kept", "round(distance, 6) AS d"
    )
    assert values(result, "kept", "d") == [(True, distance)] * copies
