"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "It's 12,345  o'clock\tin\r\nZürich!!",
    " leading and trailing  ",
    "İstanbul ǅ ΣΟΦΟΣ J̌ é ́",
    "no   break　  \n wide\x1c \x85 blanks",
    "日本語のテキスト😀 \U0010ffff ﻿ \0 end",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score label features probability prediction document row key word bits suspect count group "
    "set_id summary document_key n_shingles words spans counts n_words piece_ids encoding page "
    "payload digest original item_id a.b"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    rows = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(column_types))
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, making repeated word 5-grams very unlikely."""
    syllables = "ba de ki lo mu na pe ri so tu va we".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(words: list[str], width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
