"""Pipeline that turns raw documents into clean, tokenized training text.

Each stage takes the Spark session, the previous stage's output and the directory of Parquet
tables, and its output is materialized before the next stage reads it. All stages process texts
without truncation, treat null text as empty and evaluate each row by its own text, regardless of
its ID. They pass extra columns through and accept empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from brickledger.llm import decontamination, jaccard_join, personal_data, queries
from brickledger.session import build_session
from brickledger.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return queries.train_toxicity_model(spark, sf_dir).keep_below(
        docs, queries.DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    hits_df = decontamination.find_benchmark_hits(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, hits_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for the masked texts. Other rows are unchanged."""
    return personal_data.mask_personal_data(docs, length="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add piece IDs, alternative encodings and a round-trip check, replacing same-named columns."""
    return queries.encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Stage outputs are written to ``output_dir``, which defaults to a new temporary path in shared
    storage. Stages with committed output are skipped, so an interrupted run resumes where it stopped.
    """
    output_dir = output_dir or storage.new_temp_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = storage.join(output_dir, name)
        if not storage.is_committed(spark, stage_path):
            with storage.job_scope(spark):
                storage.save_parquet(stage(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
