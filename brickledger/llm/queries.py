"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Tokenizer files are loaded
from a given directory, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm import decontamination, personal_data
from brickledger.llm.jaccard_join import jaccard_components
from brickledger.llm.licenses import LicenseScan
from brickledger.llm.quality_rules import evaluate_quality
from brickledger.llm.rule_ensemble import fit_rule_ensemble
from brickledger.llm.sentence_pieces import SentencePieceTokenizer
from brickledger.llm.token_counts import count_tokens
from brickledger.llm.toxicity import ToxicityModel, fit_toxicity
from brickledger.llm.warc_reader import compute_page_digests, read_warc
from brickledger.llm.warc_writer import write_warc
from brickledger.sources import storage
from brickledger.sources.parquet import table_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILENAME = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
DECISION_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one fifth of them."""
    labels = _read_training_labels(spark, data_dir, "toxic", _is_held_out(5, 0))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, _is_held_out(5, 0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of directly similar documents."""
    components = jaccard_components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILENAME)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the licenses it names or quotes."""
    mentions = col("mentions")
    summary_cols = alias_columns(
        n_base=size(mentions).cast("long"),
        first_word=array_min(mentions.word).cast("long"),
        last_word=array_max(mentions.word).cast("long"),
        base_labels=array_join(array_sort(array_distinct(mentions.label)), ","),
        labels=array_join("labels", ","),
    )
    scan = LicenseScan(read_table(spark, data_dir, "documents"))
    return scan.documents().select("doc_id", "n_words", *summary_cols, "score")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, read them back and return their digests."""
    archive_dir = storage.new_temp_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return compute_page_digests(read_warc(spark, archive_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(3, 1)
    model = fit_rule_ensemble(
        docs, _read_training_labels(spark, data_dir, "quality", is_held_out)
    )
    return _select_predictions(model.score(docs), is_held_out)


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add the N-best segmentations, ``n_pieces``, and whether decoding reproduces the text."""
    tokenizer = SentencePieceTokenizer(
        docs.sparkSession,
        _resolve_tokenizer_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILENAME),
    )
    return tokenizer.encode(docs).withColumn("n_pieces", size("piece_ids").cast("long"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best piece ids, alternative segmentations and round-trip check."""
    encoded = encode_with_round_trip_check(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", "n_pieces", "round_trip", "piece_ids", "score", "alternatives"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its high-confidence spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    high_confidence_kinds = personal_data.HIGH_CONFIDENCE_KINDS
    counts = {
        f"n_{kind}": size(filter_spans(kind)).cast("long")
        for kind in high_confidence_kinds
    }
    digest = sha2(format_spans(filter_spans(*high_confidence_kinds)), 256)
    with_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return with_spans.select(
        "doc_id",
        *alias_columns(**counts, base_sha256=digest, spans=format_spans("spans")),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and its best-matching item."""
    docs = read_table(spark, data_dir, "documents")
    hits = decontamination.find_benchmark_hits(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(docs, hits)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids have no label and are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(held_out=is_held_out, score="score", predicted=predicted),
    )
