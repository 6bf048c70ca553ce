"""N-best SentencePiece encoding of full texts, and decoding of piece ids.

A segmentation's score is the sum of its pieces' scores in the model file, as in SentencePiece's
unigram mode. A BPE model's scores are its negated merge ranks, so its best path is a valid encoding
but may differ from the one that BPE merging would produce.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices.
The N best paths differ only in the N - 1 words that are cheapest to segment differently. The search
is restricted to those words, and each alternative is stored as a list of edits to the best path.
"""

import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, reverse, size, struct
from sentencepiece import SentencePieceProcessor

from brickledger.llm.arrays import (
    as_numpy,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    segment_sums,
)
from brickledger.llm.piece_lattice import Lattice, PieceTrie
from brickledger.llm.tasks import make_sliced_udf, sanitize_text
from brickledger.llm.words import Words, pre_tokens

N_BEST = 4
# Bytes of text encoded per slice. The lattice needs about 100 times as much memory.
LATTICE_BYTES = 256 << 10
SPACE_SYMBOL = "▁"
# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest piece score.
UNKNOWN_PENALTY = 10.0

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "piece_ids array<int>, score double, round_trip boolean, "
    "alternatives array<struct<score: double, "
    "edits: array<struct<start: int, length: int, piece_ids: array<int>>>>>"
)


class SentencePieceTokenizer:
    """Encodes and decodes text using a broadcast SentencePiece model with byte fallback."""

    def __init__(self, spark: SparkSession, model_file: str):
        model_bytes = Path(model_file).read_bytes()
        _SentencePieceModel(model_bytes).check(model_file)
        self._spark = spark
        self._model = spark.sparkContext.broadcast(_SentencePieceModel(model_bytes))

    def encode(self, docs: DataFrame, n_best: int = N_BEST) -> DataFrame:
        """Add the best ``piece_ids`` with their ``score``, and the next best ``alternatives``.

        ``round_trip`` indicates whether decoding the best ids reproduces the text. Existing columns
        with these names are replaced. Up to ``n_best - 1`` alternatives are returned, ordered by
        score; use :func:`reconstruct_alternative_ids` to expand one. Tie-breaking depends only on
        the text. Null or empty text has no pieces and scores 0. Duplicate rows are encoded
        independently, and empty input gives an empty result.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        model = self._model
        encode_udf = make_sliced_udf(
            self._spark,
            lambda texts: model.value.encode(texts, n_best),
            _ENCODING_SCHEMA,
            LATTICE_BYTES,
        )
        encoded = docs.drop("piece_ids", "score", "round_trip", "alternatives").select(
            struct("*").alias("document"), encode_udf(sanitize_text()).alias("encoding")
        )
        return encoded.select("document.*", "encoding.*")

    def decode(self, piece_ids: Column) -> Column:
        """Decode an array of ids. Null gives an empty string; invalid ids give the unknown token.

        The result is the text as normalized by the model: for example, ▁ becomes a space.
        """
        model = self._model
        return make_sliced_udf(
            self._spark, lambda ids: model.value.decode(ids), "string"
        )(piece_ids)


def reconstruct_alternative_ids(piece_ids: Column, alternative: Column) -> Column:
    """Return an alternative's full id sequence by applying its edits to the best ids in reverse."""
    return aggregate(
        reverse(alternative.edits),
        piece_ids,
        lambda ids, edit: concat(
            F.slice(ids, 1, edit.start),
            edit.piece_ids,
            F.slice(ids, edit.start + edit.length + 1, size(ids)),
        ),
    )


@dataclass
class _SentencePieceModel:
    """A serialized SentencePiece model. Lookup tables are built lazily, once per worker."""

    content: bytes

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self._library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )

    @cached_property
    def _pieces(self) -> dict[bytes, int]:
        processor = self._library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        return {
            processor.id_to_piece(i).replace(SPACE_SYMBOL, " ").encode(): i for i in ids
        }

    @cached_property
    def _trie(self) -> PieceTrie:
        scores = np.array(
            [self._library.get_score(i) for i in range(len(self._library))]
        )
        fallback_score = scores[list(self._pieces.values())].min() - UNKNOWN_PENALTY
        return PieceTrie.of(
            self._pieces,
            scores=scores,
            byte_ids=self._byte_ids,
            fallback_score=fallback_score,
        )

    @cached_property
    def _surfaces(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated surface bytes of all ids, and each id's offset into that buffer."""
        unk_id = self._library.unk_id()
        surface_by_id = {unk_id: self._library.decode([unk_id]).encode()}
        surface_by_id |= {i: piece for piece, i in self._pieces.items()}
        surface_by_id |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        surfaces = [surface_by_id.get(i, b"") for i in range(len(self._library))]
        return np.frombuffer(b"".join(surfaces), np.uint8), lengths_to_offsets(
            list(map(len, surfaces))
        )

    def check(self, name: str) -> None:
        if not all(map(self._library.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{name} has no byte fallback, so it cannot encode every text"
            )
        if any(re.search(r"\S[ \n]", piece.decode()) for piece in self._pieces):
            raise ValueError(
                f"{name} has pieces that cross from one word into the next"
            )

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        normalized = map(self._library.normalize, as_numpy(texts))
        words = pre_tokens(
            pa.array([text.replace(SPACE_SYMBOL, " ") for text in normalized])
        )
        lattice = Lattice(self._trie, words.vocabulary)
        starts = lengths_to_offsets(lattice.best_lengths)
        lengths = lattice.best_lengths
        ids = lattice.best_ids[concat_ranges(starts[words.codes], lengths[words.codes])]
        scores = words.total(lattice.best_scores)
        alternatives = _find_nbest_alternatives(lattice, words, ids, scores, n_best - 1)
        piece_ids = list_array(ids, words.total(lengths))
        return struct_array(
            piece_ids=piece_ids,
            score=scores,
            round_trip=pc.equal(self.decode(piece_ids), texts),
            alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        surfaces, offsets = self._surfaces
        ids = as_numpy(piece_ids.flatten().fill_null(-1))
        ids = np.where(
            (ids >= 0) & (ids < len(self._library)), ids, self._library.unk_id()
        )
        sizes = np.diff(offsets)[ids]
        text_bytes = surfaces[concat_ranges(offsets[ids], sizes)].tobytes()
        text_offsets = lengths_to_offsets(
            segment_sums(sizes, as_numpy(piece_ids.value_lengths().fill_null(0)))
        ).tolist()
        dummy_prefix = (
            " " if self._library.normalize("a").startswith(SPACE_SYMBOL) else ""
        )
        texts = [
            text_bytes[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in texts], pa.string()
        )


def _find_nbest_alternatives(
    lattice: Lattice,
    words: Words,
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    n_alternatives: int,
) -> list[list[tuple]]:
    """Return the score and edits of up to ``n_alternatives`` next best paths for each text."""
    margins = lattice.margins[words.codes]
    piece_offsets = lengths_to_offsets(lattice.best_lengths[words.codes])
    word_offsets = lengths_to_offsets(words.counts).tolist()
    candidate_positions = [
        start + _smallest_k_indices(margins[start:end], n_alternatives)
        for start, end in zip(word_offsets, word_offsets[1:])
    ]
    search = lattice.search_over(words.codes[np.concatenate(candidate_positions)])

    @cache
    def find_alternative_paths(*codes: int) -> list:
        return search.paths(codes, n_alternatives + 1)[1:]

    alternatives = []
    for first_word, positions, score in zip(
        word_offsets, candidate_positions, best_scores.tolist()
    ):
        starts = (piece_offsets[positions] - piece_offsets[first_word]).tolist()
        best_path = [
            best_ids[piece_offsets[pos] : piece_offsets[pos + 1]].tolist()
            for pos in positions
        ]
        alternatives.append(
            [
                (
                    score - loss,
                    [
                        (start, len(old), new)
                        for start, old, new in zip(starts, best_path, path)
                        if old != new
                    ],
                )
                for loss, path in find_alternative_paths(
                    *words.codes[positions].tolist()
                )
            ]
        )
    return alternatives


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    indices = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:k]])
