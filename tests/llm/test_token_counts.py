"""Test lookup-based token counts against tokenizing each full text."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from brickledger.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    find_frequent_pre_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows

FRAGMENTS = [" ", " ", "\n", "\t", " ", " ", "\x1f", "'s", "'", "é", "à", "́", "Σ"]
FRAGMENTS += [
    "a",
    "The",
    "42",
    "!",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "😀",
]


@pytest.mark.parametrize("frequent", [None, []])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizer(spark, name, frequent):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 200_000), "xyz" * 20_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]
    counts = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        get_tokenizer_path(name),
        frequent,
    )
    assert_same_rows(counts.collect(), expected)


def test_empty_input_has_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        ).count()
        == 0
    )


def test_count_tokens_does_not_shuffle(spark, small_dir, capsys):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    count_tokens(docs, get_tokenizer_path("word_bpe_49k.json")).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merged_summaries_retain_heavy_hitters(spark):
    texts = [f"start the the the of of rare{n} odd{n}" for n in range(300)]
    assert set(find_frequent_pre_tokens(documents(spark, texts), 3)) == {
        " the",
        " of",
        "start",
    }


def test_lookup_table_handles_collisions_and_missing_keys():
    keys = np.arange(0, 100 << 12, 1 << 12, dtype=np.uint64)
    table = TokenCountTable(keys, np.arange(100) * 2)
    assert table.get(keys).tolist() == [n * 2 if n < 64 else -1 for n in range(100)]
    assert set(table.get(keys + np.uint64(1 << 30))) == {-1}


def test_rejects_tokenizer_with_non_additive_counts(spark, tmp_path):
    tokenizer_config = json.loads(
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "odd.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="do not end with the words"):
        count_tokens(documents(spark, []), str(tmp_path / "odd.json"))
