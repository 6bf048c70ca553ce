"""Per-document text statistics shared by the quality rules and the classifier."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from brickledger.llm.arrays import (
    as_numpy,
    lengths_to_parent_indices,
    find_runs,
    struct_array,
    segment_sums,
)
from brickledger.llm.tasks import make_sliced_udf, sanitize_text
from brickledger.llm.words import (
    Words,
    split_lines,
    tokenize,
    hash_strings,
    utf8_bytes,
    ngram_hashes,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?。！？"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_sentence_ends",
)

_OTHER, _BLANK, _CAPITAL, _SMALL, _DIGIT, _SYMBOL, _SENTENCE_END = _CLASSES = range(7)


def compute_text_statistics(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the ``COUNT_COLUMNS`` for each row. Null text has all counts 0.

    Words are split on ASCII whitespace, and lines without a word are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    5-gram that occurs more than once in the text, including its first occurrence. ``n_stutters``
    counts words that equal the preceding word.
    """
    result_type = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = make_sliced_udf(docs.sparkSession, _count, result_type)(sanitize_text())
    return docs.select(*keep_columns, counts.alias("counts")).select(
        *keep_columns, "counts.*"
    )


def text_rates() -> dict[str, Column]:
    """Return ratio and average expressions over the count columns, which are 0 where undefined."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "sentence_ends_per_word": ratio("n_sentence_ends", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _count(texts: pa.Array) -> pa.StructArray:
    words = tokenize(texts)
    lines = split_lines(texts)
    class_counts = _count_character_classes(texts)
    has_word = lines.matching(r"[^\x20\x09-\x0D]")
    return struct_array(
        n_words=words.counts,
        word_chars=class_counts.sum(axis=0) - class_counts[_BLANK],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=lines.total(has_word) - lines.count_distinct(has_word),
        n_repeat_words=_count_repeated_words(words),
        n_lines=lines.total(has_word),
        n_distinct_words=words.count_distinct(),
        n_stutters=_count_consecutive_repeats(words),
        n_letters=class_counts[_CAPITAL] + class_counts[_SMALL],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_sentence_ends=class_counts[_SENTENCE_END],
    )


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_category = {"Lu": _CAPITAL, "Lt": _CAPITAL, "Nd": _DIGIT}
    class_by_category |= dict.fromkeys(["Ll", "Lm", "Lo", "Mn", "Mc"], _SMALL)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (class_by_category.get(name, _OTHER) for name in categories), np.uint8
    )
    overrides = {
        _BLANK: " \t\n\v\f\r",
        _SYMBOL: SYMBOLS,
        _SENTENCE_END: SENTENCE_TERMINATORS,
    }
    for char_class, characters in overrides.items():
        table[list(map(ord, characters))] = char_class
    return table


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per class and one column per text."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    classes = _build_character_class_table()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    bins = np.repeat(
        np.arange(len(texts)) * len(_CLASSES), as_numpy(pc.utf8_length(texts))
    )
    bins += classes
    return (
        np.bincount(bins, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T.copy()
    )


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    is_repeat = np.ones(len(words.codes), bool)
    is_repeat[find_runs(words.codes, lengths_to_parent_indices(words.counts))[0]] = (
        False
    )
    return segment_sums(is_repeat, words.counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = lengths_to_parent_indices(words.counts).astype(np.uint64)
    # Salt with the text index so n-grams from different texts, or spanning two texts, do not match.
    hashes = ngram_hashes(
        hash_strings(words.vocabulary)[words.codes] + text_indices, REPEAT_WINDOW
    )
    order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[order])
    repeat_starts = order[np.repeat(run_lengths > 1, run_lengths)]
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return segment_sums(is_covered, words.counts)
