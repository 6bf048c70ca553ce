"""Test the built-in corpus queries on the provided datasets."""

import zlib

import duckdb
import pytest

from brickledger.catalog import discover_queries
from brickledger.plain_sql import load_statement
from tests.support import assert_same_rows, read_rows

QUERIES = discover_queries("llm")
PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint",
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "license_labels": (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    ),
    "warc_round_trip": (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    "sentence_pieces": "doc_id bigint, n_pieces bigint, round_trip boolean, piece_ids array<int>",
    "personal_data_spans": (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    "quality_outliers": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    "benchmark_contamination": "doc_id bigint, contaminated boolean, n_items bigint",
}


def columns(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_query_returns_expected_schema_and_one_row_per_input(spark, small_dir, name):
    result = QUERIES[name](spark, small_dir)
    assert columns(result).startswith(LEADING_COLUMNS[name])
    key_column = result.columns[0]
    input_rows = read_rows(
        small_dir, "pages" if key_column == "page_id" else "documents"
    )
    assert sorted(row[0] for row in result.collect()) == sorted(
        row[key_column] for row in input_rows
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "warc_round_trip", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(load_statement(name)).fetchall()
    assert_same_rows(QUERIES[name](spark, sample_dir).collect(), expected)


@pytest.mark.parametrize(
    "name, label, folds, fold",
    [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 3, 1)],
)
def test_held_out_accuracy_meets_threshold(spark, sample_dir, name, label, folds, fold):
    result = QUERIES[name](spark, sample_dir)
    assert columns(result) == PREDICTIONS_SCHEMA
    rows = result.collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= 0.5)
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.94 * len(is_correct)
