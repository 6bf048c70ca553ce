"""Tokenization and word shingling for a batch of texts.

Tokens are dictionary-encoded, so values that depend only on the token string are computed once
per distinct token in the batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from brickledger.llm.arrays import (
    as_numpy,
    distinct,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)

SHINGLE_WORDS = 5

# Characters with the Unicode property White_Space.
_WHITE_SPACE = [
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
]
_ASCII_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: ordered ``codes`` into ``vocabulary``, and ``counts`` per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, counts: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, as_numpy(encoded.indices), counts)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the tokens of each text."""
        return segment_sums(vocab_values[self.codes], self.counts)

    def count_distinct(self, vocab_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the distinct tokens in each text, optionally filtered by ``vocab_mask``."""
        pairs = lengths_to_parent_indices(self.counts) << 32 | self.codes
        pairs = pairs if vocab_mask is None else pairs[vocab_mask[self.codes]]
        return np.bincount(distinct(pairs) >> 32, minlength=len(self.counts))

    def matching(self, pattern: str) -> np.ndarray:
        return as_numpy(pc.match_substring_regex(self.vocabulary, pattern))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def tokenize(texts: pa.Array, separators: str = "") -> Words:
    """Split texts on ASCII whitespace and any additional ASCII ``separators``."""
    if separators:
        data, offsets = utf8_bytes(texts)
        translation_table = bytes.maketrans(
            separators.encode("ascii"), b" " * len(separators)
        )
        texts = string_array(data.tobytes().translate(translation_table), offsets)
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    counts = segment_sums(as_numpy(is_non_empty), as_numpy(parts.value_lengths()))
    return Words.of(parts.flatten().filter(is_non_empty), counts)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, in any Unicode script."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return tokenize(pc.utf8_lower(normalized), _ASCII_SEPARATORS)


def split_lines(texts: pa.Array) -> Words:
    parts = pc.split_pattern(texts, "\n")
    return Words.of(parts.flatten(), as_numpy(parts.value_lengths()))


def pre_tokens(texts: pa.Array) -> Words:
    """Pre-tokenize texts losslessly, keeping each word's leading whitespace.

    A text is split before each space or line feed that follows a non-whitespace character.
    """
    data, offsets = utf8_bytes(texts)
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    preceding_bytes = np.zeros(len(candidates), np.int64)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates] = True
    for size in (1, 2, 3):
        preceding_bytes |= data[np.maximum(candidates - size, 0)].astype(
            np.int64
        ) << 8 * (size - 1)
        whitespace_codes = [
            int.from_bytes(c.encode()) for c in _WHITE_SPACE if len(c.encode()) == size
        ]
        is_start[candidates[np.isin(preceding_bytes, whitespace_codes)]] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return Words.of(
        string_array(data, starts), np.diff(np.searchsorted(starts, offsets))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = as_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``ngram_size`` words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    starts = lengths_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    shingles = ngram_hashes(padded, shingle_size)
    ends = np.where(words.counts > 0, starts[1:] - shingle_size + 1, starts[:-1])
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
