"""Tests for the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr

from brickledger.errors import InputError
from brickledger.operators import dealing, key_filter, sequences
from brickledger.operators.components import connected_components
from brickledger.operators.frames import create_literal_df, require_columns
from brickledger.operators.histograms import with_order_statistics
from brickledger.operators.joins import (
    join_group_aggregates,
    join_group_aggregates_salted,
)
from brickledger.operators.ordering import (
    sort_deterministically,
    top_k,
    top_k_per_group,
)
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    spark_settings,
    values,
)

# Leaves shuffle partitions unchanged so that tests can inspect the row distribution.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_require_columns_reports_all_missing_columns(spark):
    df = spark.range(1)
    with pytest.raises(InputError, match="left lacks a, b; right lacks c$"):
        require_columns({"left": (df, ["a", "id", "b"]), "right": (df, ["c"])})


@pytest.mark.parametrize("cut_points", [1, 7, 64, 1023])
def test_previous_row_is_correct_for_any_range_boundaries(
    spark, monkeypatch, cut_points
):
    monkeypatch.setattr(sequences, "COPIES_PER_BLOCK", 4)
    rng = random.Random(cut_points)
    rows = [
        (
            rng.choice("aaaabc"),
            rng.choice([None, 1, 2]),
            row_id,
            rng.choice([None, row_id]),
        )
        for row_id in range(150)
    ]
    rows += [*rng.choices(rows, k=20), *[rows[0]] * 13]
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or 0, row[2]))
    expected = [
        (*row, *(previous[1:] if previous and previous[0] == row[0] else [None] * 3))
        for previous, row in zip([None, *sorted_rows], sorted_rows)
    ]

    df = create_literal_df(
        spark, rows, "key string, month int, id int, value int"
    ).repartition(3)
    result = sequences.with_previous_row(df, "key", ["month", "id"], cut_points)
    assert_same_rows(result.select(*df.columns, "previous.*").collect(), expected)


def test_previous_row_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", expr("string(id div 20000)"))
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        result = sequences.with_previous_row(df, "key", ["id"]).filter(
            "previous.id = id - 1"
        )
        assert result.count() == 19_999
        assert largest_partition_share(result) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_group_rows", [None, 1, 30, 1000])
def test_group_aggregates_join_to_each_row_once(spark, how, hot_group_rows):
    rng = random.Random(1)
    keys = [
        (rng.choice(["a", "a", "a", None]), rng.choice([1, 1, n, None]))
        for n in range(200)
    ]
    group_sizes = {key: size for key, size in Counter(keys).items() if size > 1}
    expected = [
        (*key, group_sizes.get(key))
        for key in keys
        if how == "left" or key in group_sizes
    ]

    df = create_literal_df(spark, keys, "x string, y int").repartition(5)
    counts_df = df.groupBy("x", "y").count().filter("count > 1")
    if hot_group_rows:
        result = join_group_aggregates_salted(
            df, counts_df, ["x", "y"], how, hot_group_rows
        )
    else:
        result = join_group_aggregates(df, counts_df, ["x", "y"], how)
    assert_same_rows(result.collect(), expected)


def test_salted_join_distributes_duplicates_without_aqe(spark):
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr("string(id div 60000) AS key")
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        result = join_group_aggregates_salted(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert largest_partition_share(result.filter("count = 60000")) < 0.6


def test_sort_distributes_duplicates_across_partitions(spark):
    skewed_df = spark.range(0, 16_000, 1, 16).selectExpr("id div 16000 AS key")
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert largest_partition_share(sort_deterministically(skewed_df, "key")) < 0.3


def test_sort_breaks_ties_independently_of_input_order(spark):
    df = spark.range(200).withColumn("key", expr("id div 50"))
    shuffled_df = df.orderBy(desc("id")).repartition(7)
    assert (
        sort_deterministically(df, "key").collect()
        == sort_deterministically(shuffled_df, "key").collect()
    )


def test_top_k_uses_tiebreaker_columns_with_nulls_last(spark):
    df = create_literal_df(
        spark, [(None, 5), ("b", 5), ("a", 5), ("z", None)], "name string, n int"
    )
    assert values(top_k(df, 2, [desc("n")], ["name"]), "place", "name") == [
        (1, "a"),
        (2, "b"),
    ]
    assert values(top_k(df, 9, [desc("n")], ["name"]), "name") == ["a", "b", None, "z"]
    top_per_group_df = top_k_per_group(df, 1, ["n"], [desc("name")])
    assert sorted(values(top_per_group_df, "name")) == ["b", "z"]


def test_histogram_order_statistics_match_raw_values(spark):
    rng = random.Random(2)
    histogram = [
        (g, v, rng.choice([0, 0, 1, 2, 5])) for g in range(60) for v in range(-2, 3)
    ]
    expected = []
    for group, value, count in histogram:
        raw = [v for g, v, n in histogram if g == group for _ in range(n)]
        median = float(statistics.median(raw)) if raw else None
        expected.append(
            (group, value, count, sum(v < value for v in raw), len(raw), median)
        )

    df = create_literal_df(spark, histogram, "group int, value int, n long")
    assert_same_rows(
        with_order_statistics(df, ["group"], "value", "n").collect(), expected
    )


def compute_reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_handles_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((n, n + 1) for n in range(100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, n) for n in range(2000, 2100)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        *[(5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)],
    ]
    roots_df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    assert sorted(values(roots_df, "node", "root")) == sorted(
        compute_reference_components(edges).items()
    )


@pytest.mark.parametrize("bitmap_words", [1, key_filter.BITMAP_WORDS])
def test_split_by_key_is_exact_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", bitmap_words)
    df = spark.range(1000).selectExpr("nullif(id div 2, 3) AS id")
    expected_df = df.filter("id % 2 = 0 OR id IS NULL")
    matched_df, unmatched_df = key_filter.split_by_key(
        df, col("id"), expected_df.groupBy("id").count()
    )
    assert_same_rows(matched_df.collect(), expected_df.collect())
    assert_same_rows(unmatched_df.collect(), df.exceptAll(expected_df).collect())


@pytest.mark.parametrize("count", [20_000, 60_000])
@pytest.mark.parametrize(
    "key", ["id DIV 3", "if(id % 3 = 0, 0, id)", "if(id % 3 = 0, NULL, id)"]
)
def test_repartition_bounds_partition_size_regardless_of_row_count_and_skew(
    spark, monkeypatch, count, key
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    df = spark.range(0, count, 1, count // 1000).selectExpr("id", f"{key} AS key")
    repartitioned_df = dealing.repartition_for_aggregation(df, "key")
    assert largest_partition_share(repartitioned_df) * count < 3000
    assert sorted(row.id for row in repartitioned_df.collect()) == list(range(count))


def test_sort_evaluates_input_once(spark):
    eval_count = spark.sparkContext.accumulator(0)

    def count_evaluation(value):
        eval_count.add(1)
        return (value,)

    df = (
        spark.sparkContext.range(100, numSlices=2)
        .map(count_evaluation)
        .toDF("key long")
    )
    assert [
        row.key for row in sort_deterministically(df, desc("key")).collect()
    ] == list(range(100))[::-1]
    assert eval_count.value == 100
