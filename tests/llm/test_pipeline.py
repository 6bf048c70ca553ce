"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support import assert_same_rows, values

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()}
    | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_corpus(data_dir, document_rows=(), label_rows=(), benchmark_rows=()) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, document_rows),
        "labels": (LABELS_SCHEMA, label_rows),
    }
    for name, (schema, rows) in (
        tables | {"benchmark": (BENCHMARK_SCHEMA, benchmark_rows)}
    ).items():
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randrange(60, 200)) for _ in range(150)]
    benchmark_item = generate_text(rng, 25)
    texts = dict(enumerate(clean_texts))
    texts |= {
        n: f"{generate_text(rng, 40)} you idiot {generate_text(rng, 40)} moron"
        for n in range(200, 250)
    }
    texts |= {
        300: clean_texts[0],
        301: clean_texts[1] + " and more",
        400: f"{generate_text(rng, 30_000)} {benchmark_item}",
    }
    texts |= {500: "Write to nobody@example.org today.", 600: None, 601: ""}
    document_rows = [
        *texts.items(),
        (2, clean_texts[2]),
        (None, generate_text(rng, 70)),
    ]
    label_rows = [(n, int(n >= 200)) for n in [*range(100), *range(200, 240)]]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(
        corpus_dir, document_rows, label_rows, [(1, benchmark_item)]
    )
    return corpus_pipeline.run(spark, data_dir, str(corpus_dir / "out")), corpus_dir


def test_each_stage_removes_only_its_target_rows(spark, finished):
    retained_ids = [*range(150), 500, 600, 601, None]
    expected = {
        "toxicity": [*retained_ids, 400, 300, 301, 2],
        "near_duplicates": [*retained_ids, 400],
        "decontamination": retained_ids,
        "personal_data": retained_ids,
    }
    for stage, ids in expected.items():
        stage_df = spark.read.parquet(str(finished[1] / "out" / stage))
        assert stage_df.columns == DOCUMENTS_SCHEMA.names
        assert_same_rows(stage_df.select("doc_id").collect(), zip(ids))


def test_output_is_masked_and_encoded(finished):
    result = finished[0]
    assert set(values(result, "round_trip")) == {True}
    edge_cases_df = result.filter("doc_id >= 500").orderBy("doc_id")
    assert values(
        edge_cases_df.withColumn("any", col("n_pieces") > 0), "text", "n_chars", "any"
    ) == [
        ("Write to [EMAIL] today.", 23, True),
        (None, None, False),
        ("", None, False),
    ]


def test_interrupted_run_resumes_after_last_completed_stage(spark, finished):
    corpus_dir = finished[1]
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (corpus_dir / "out/toxicity").iterdir()
    }
    (corpus_dir / "out/sentence_pieces/_SUCCESS").unlink()
    assert (
        corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out")).count()
        == 154
    )
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
