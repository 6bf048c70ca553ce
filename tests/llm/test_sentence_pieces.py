"""Test n-best segmentation against exhaustive search, SentencePiece and round-trip decoding."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    ifnull,
    inline,
    lit,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor

from brickledger.llm.sentence_pieces import (
    UNKNOWN_PENALTY,
    SentencePieceTokenizer,
    reconstruct_alternative_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import values

MODEL_FILE = "piece_bpe_32k.model"
# Appending these protobuf bytes to a serialized model sets its type to unigram.
UNIGRAM_MODEL_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, get_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(MODEL_FILE))


def get_segmentations(tokenizer, docs, n_best: int):
    """Return each document's segmentations as (score, ids) structs, highest score first."""
    ids = col("piece_ids")
    alternatives = transform(
        "alternatives",
        lambda alt: struct(
            alt.score.alias("score"), reconstruct_alternative_ids(ids, alt).alias("ids")
        ),
    )
    ranked = concat(array(struct("score", ids.alias("ids"))), alternatives)
    return tokenizer.encode(docs, n_best).select(
        "doc_id", "text", ranked.alias("ranked")
    )


@pytest.mark.parametrize("n_best", [1, 2, 7])
def test_scores_match_exhaustive_search(spark, pieces, library, n_best):
    piece_scores = {
        library.id_to_piece(i): library.get_score(i) for i in range(259, len(library))
    }
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY

    def compute_best_scores(text: str) -> list[float]:
        best = [[0.0]]
        for end in range(1, len(text) + 1):
            edge_scores = {
                start: piece_scores.get(text[start:end])
                for start in range(max(end - 16, 0), end)
            }
            edge_scores[end - 1] = piece_scores.get(text[end - 1], unknown_score)
            candidates = [
                s + score
                for start, score in edge_scores.items()
                if score is not None
                for s in best[start]
            ]
            best.append(sorted(candidates, reverse=True)[:n_best])
        return best[-1]

    def score_segmentation(ids: list[int]) -> float:
        leading_byte_ids = [
            i for i in ids if library.is_byte(i) and not 0x80 <= i - 3 < 0xC0
        ]
        return sum(map(library.get_score, ids)) + unknown_score * len(leading_byte_ids)

    rng = random.Random(n_best)
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 30,
        *(generate_text(rng, rng.randrange(1, 60)) for _ in range(40)),
    ]
    for row in collect_sorted_by_id(
        get_segmentations(pieces, documents(spark, texts), n_best)
    ):
        assert [seg.score for seg in row.ranked] == compute_best_scores(
            library.normalize(row.text or "")
        )
        assert len({tuple(seg.ids) for seg in row.ranked}) == len(row.ranked)
        for seg in row.ranked:
            assert (library.decode(seg.ids) or "", score_segmentation(seg.ids)) == (
                row.text or "",
                seg.score,
            )


def test_segmentations_match_sentencepiece_unigram_n_best(spark, pieces, library):
    unigram = SentencePieceProcessor(
        model_proto=library.serialized_model_proto() + UNIGRAM_MODEL_TYPE_OVERRIDE
    )
    texts = ["segmentation", "Hello wonderful world", "unbelievable results"]
    for row in collect_sorted_by_id(
        get_segmentations(pieces, documents(spark, texts), 4)
    ):
        assert [seg.ids for seg in row.ranked] == unigram.nbest_encode_as_ids(
            row.text, 4
        )


def test_every_segmentation_decodes_to_original_text(spark, pieces):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 150_000),
        "ab" * 20_000,
        " " * 5000,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    exploded_df = get_segmentations(pieces, docs.union(docs), 3).select(
        "text", inline("ranked")
    )
    round_trip_df = exploded_df.select(
        (pieces.decode(col("ids")) == ifnull("text", lit(""))).alias("ok")
    )
    assert set(values(round_trip_df, "ok")) == {True}


def test_tie_breaking_is_independent_of_other_texts_in_batch(spark, pieces):
    tied_text = "a    b the the the the"
    single_result, batched_result = (
        collect_sorted_by_id(pieces.encode(documents(spark, texts).coalesce(1)))[0]
        for texts in ([tied_text], [tied_text, *EDGE_CASE_TEXTS])
    )
    assert single_result == batched_result


def test_decode_handles_null_special_and_invalid_ids(spark, pieces, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, -1, 99_999, None],
        [0xFF + 3],
    ]
    ids_df = table(spark, enumerate(id_lists), n=pa.int64(), ids=pa.list_(pa.int32()))
    decoded = [
        text
        for _, text in collect_sorted_by_id(
            ids_df.select("n", pieces.decode(col("ids")))
        )
    ]
    assert decoded == ["", "", "hello", "hello" + " ⁇ " * 3, "�"]


def test_encode_handles_empty_input_and_empty_texts(spark, pieces):
    assert pieces.encode(documents(spark, [])).collect() == []
    assert values(pieces.encode(documents(spark, [None, ""])), "piece_ids") == [[], []]
