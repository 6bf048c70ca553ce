"""Detect license notices with an exact set-similarity join, using only Spark built-in functions.

Texts are split into overlapping blocks of words. Blocks and templates are sets of tokens (word
bigrams), and a block matches when it contains enough of a template's tokens.
The join orders tokens by ascending corpus frequency and applies the prefix, length and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
None of the filters produces false negatives.
"""

import math
import operator
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from brickledger.llm.tasks import sanitize_text
from brickledger.operators.frames import create_literal_df
from brickledger.operators.joins import (
    find_duplicate_keys,
    join_group_aggregates,
    join_group_aggregates_salted,
)
from brickledger.sources.storage import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT_THRESHOLD = 0.8
MIN_BLOCK_STEP = 64
# Cap the total word count, because the templates and their index are broadcast.
MAX_TEMPLATE_WORDS = 200_000

_BLOCK_KEY = ["text_key", "first_word"]


class LicenseScan:
    """Scan the texts once, keeping only bigrams that could occur in a template or phrase.

    Words are maximal runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, and
    are indexed from 0. Null text is treated as empty, and columns other than ``doc_id`` and
    ``text`` are ignored. Blocks start every ``step`` words and are ``2 * step`` words long, so
    every notice is fully contained in at least one block.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
        phrases: Mapping[str, str] = LICENSE_PHRASES,
        threshold: float = CONTAINMENT_THRESHOLD,
    ):
        notices = [
            (label, _tokenize(text))
            for label, texts in templates.items()
            for text in texts
        ]
        labelled_phrases = [
            (label, _tokenize(phrase)) for phrase, label in phrases.items()
        ]
        lengths = [len(words) for _, words in notices + labelled_phrases]
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need two words each and {MAX_TEMPLATE_WORDS} at most"
            )
        self.step = max(MIN_BLOCK_STEP, *lengths)
        ratio = Fraction(threshold).limit_denominator(10_000)
        self._templates = _build_template_sets(docs.sparkSession, notices, ratio)
        self._texts = materialize(
            _extract_document_features(docs, notices, labelled_phrases)
        )

    def matching_blocks(self) -> DataFrame:
        """Return ``doc_id``, the block's ``first_word``, ``label`` and ``containment`` per match."""
        documents = self._texts.select("doc_id", "text_key")
        return join_group_aggregates(documents, self._matches(), ["text_key"]).drop(
            "text_key"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``mentions``, ``labels`` and ``score`` for each row.

        ``mentions`` holds the (word index, label) of each exact phrase match. ``labels`` is the
        sorted union of the labels of the mentions and matching templates. ``score`` is the maximum
        containment of a matching template, or 0. Duplicate rows are preserved, and empty input
        gives an empty result.
        """
        match_aggs = alias_columns(
            matched=collect_set("label"), score=F.max("containment")
        )
        duplicate_keys = find_duplicate_keys(self._texts, ["text_key"])
        per_text = (
            self._matches()
            .groupBy("text_key")
            .agg(*match_aggs)
            .join(duplicate_keys, "text_key", "full")
        )
        joined = join_group_aggregates_salted(
            self._texts.drop("pairs"), per_text, ["text_key"], "left"
        )
        matched_labels = coalesce("matched", array())
        labels = array_sort(array_union(col("mentions").label, matched_labels))
        return joined.select(
            "doc_id",
            "n_words",
            "mentions",
            *alias_columns(labels=labels, score=zeroifnull("score")),
        )

    def _matches(self) -> DataFrame:
        occurrences = self._texts.select("text_key", inline("pairs"))
        ranks = materialize(_rank_tokens_by_frequency(self._templates, occurrences))
        templates = (
            self._templates.select("*", explode("tokens").alias("token"))
            .join(broadcast(ranks), "token")
            .groupBy("template", "label", "needed")
            .agg(array_sort(collect_list("rank")).alias("wanted"))
        )
        min_overlap = self._templates.agg(F.min("needed")).scalar()
        block_index = floor(col("word") / self.step)
        containing_blocks = explode(
            sequence(greatest(block_index - 1, lit(0)), block_index)
        )
        blocks = (
            occurrences.join(broadcast(ranks), "token")
            .withColumn("block", containing_blocks)
            .groupBy("text_key", (col("block") * self.step).alias("first_word"))
            .agg(array_sort(collect_set("rank")).alias("held"))
        )
        return _containment_join(blocks, materialize(templates), min_overlap)


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_template_sets(
    spark: SparkSession, notices: list[tuple], threshold: Fraction
) -> DataFrame:
    """Return each ``template`` with its ``label``, ``tokens`` and required overlap (``needed``)."""
    rows = []
    for template_id, (label, words) in enumerate(notices):
        tokens = sorted(
            {f"{first} {second}" for first, second in zip(words, words[1:])}
        )
        rows.append((template_id, label, tokens, math.ceil(len(tokens) * threshold)))
    return create_literal_df(
        spark, rows, "template int, label string, tokens array<string>, needed int"
    )


def _extract_document_features(
    docs: DataFrame, notices: list[tuple], phrases: list[tuple]
) -> DataFrame:
    """Extract each row's ``n_words``, phrase ``mentions`` and in-vocabulary bigrams (``pairs``)."""
    vocabulary = sorted({word for _, words in notices + phrases for word in words})
    words = col("words")

    def get_bigram_start(word: Column, pos: Column) -> Column:
        return when(word.isin(vocabulary) & get(words, pos + 1).isin(vocabulary), pos)

    def find_mentions(label: str, phrase: list[str]) -> Column:
        def matches_at(pos: Column) -> Column:
            return reduce(
                operator.and_, [get(words, pos + i) == w for i, w in enumerate(phrase)]
            )

        positions = F.filter("places", matches_at)
        return transform(
            positions, lambda pos: struct(*alias_columns(word=pos, label=lit(label)))
        )

    def build_bigram(pos: Column) -> Column:
        return struct(
            *alias_columns(word=pos, token=concat_ws(" ", words[pos], words[pos + 1]))
        )

    lowercased = translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    empty_mentions = array().cast("array<struct<word: int, label: string>>")
    return (
        docs.select(
            "doc_id",
            unhex(md5(sanitize_text())).alias("text_key"),
            regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("places", array_compact(transform(words, get_bigram_start)))
        .select(
            "doc_id",
            "text_key",
            size(words).cast("long").alias("n_words"),
            concat(
                empty_mentions, *[find_mentions(*phrase) for phrase in phrases]
            ).alias("mentions"),
            transform("places", build_bigram).alias("pairs"),
        )
    )


def _rank_tokens_by_frequency(
    templates: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Assign each template ``token`` a ``rank`` by ascending corpus frequency."""
    tokens = templates.select(explode("tokens").alias("token")).distinct()
    counts = (
        occurrences.join(broadcast(tokens), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rank = row_number().over(Window.orderBy(zeroifnull("count"), "token"))
    return tokens.join(counts, "token", "left").select("token", rank.alias("rank"))


def _containment_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: Column
) -> DataFrame:
    """Match blocks (``held``) to templates (``wanted``) sharing at least ``needed`` token ranks."""

    def explode_prefix(ranks_col: str, overlap: Column, suffix_size_col: str) -> Column:
        """Explode the prefix that must contain the first shared rank, with each suffix length."""
        prefix = F.slice(ranks_col, 1, greatest(size(ranks_col) - overlap + 1, lit(0)))
        return inline(
            transform(
                prefix,
                lambda x, i: struct(
                    x.alias("rank"), (size(ranks_col) - i - 1).alias(suffix_size_col)
                ),
            )
        )

    required_overlap = col("needed")
    index = templates.select(
        "template",
        required_overlap,
        explode_prefix("wanted", required_overlap, "template_after"),
    )
    probes = blocks.withColumn("least", min_overlap).select(
        *_BLOCK_KEY, "held", explode_prefix("held", col("least"), "block_after")
    )
    passes_length_filter = size("held") >= required_overlap
    in_block_prefix = col("block_after") + 1 >= required_overlap
    # Every shared token up to the last match is in both prefixes, so it has already been counted.
    max_overlap = count("*") + least(F.min("block_after"), F.min("template_after"))
    candidates = (
        probes.join(broadcast(index), "rank")
        .filter(passes_length_filter & in_block_prefix)
        .groupBy(*_BLOCK_KEY, "held", "template", "needed")
        .agg(max_overlap.alias("reachable"))
        .filter(col("reachable") >= required_overlap)
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        candidates.join(broadcast(templates.drop("needed")), "template")
        .filter(overlap >= required_overlap)
        .select(*_BLOCK_KEY, "label", (overlap / size("wanted")).alias("containment"))
    )
