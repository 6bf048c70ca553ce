"""Quality filtering that rejects texts that are statistical outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asin, coalesce, col, least, lit, log1p, sqrt

from brickledger.functions.expressions import alias_columns
from brickledger.llm import robust_distance
from brickledger.llm.text_statistics import text_rates, compute_text_statistics
from brickledger.sources.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def quality_feature_vector() -> dict[str, Column]:
    """Return the quality features, transformed to be approximately normally distributed.

    Each is scaled so that one unit is the smallest difference that matters for quality. Length is
    excluded because being short or long does not in itself make a text low quality.
    """
    rates = text_rates()

    def arcsine_transform(proportion: Column) -> Column:
        return asin(sqrt(least(proportion, lit(1.0))))

    return {
        "word_length": log1p(rates["word_length"]) / 0.08,
        "symbols": arcsine_transform(rates["symbols_per_word"]) / 0.06,
        "letters_and_digits": arcsine_transform(
            rates["letter_share"] + rates["digit_share"]
        )
        / 0.08,
        "capitals": arcsine_transform(rates["capital_share"]) / 0.08,
        "stutters": arcsine_transform(rates["stutter_share"]) / 0.08,
        "repeated_words": arcsine_transform(rates["repeat_word_share"]) / 0.12,
        "repeated_lines": arcsine_transform(rates["dup_line_share"]) / 0.15,
    }


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    false_positive_rate: float = 1e-6,
    min_group_rows: int = robust_distance.MIN_GROUP_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or
    more than 20% of its words are in repeated windows. Any other text is kept unless its robust
    Mahalanobis ``distance`` is above the threshold that normally distributed data exceeds with
    probability ``false_positive_rate``.

    Estimates use all rows, including duplicates. A null language or source forms its own group.
    A small source falls back to the estimate for its language, and a small language to that of the
    whole corpus. If the corpus has fewer than ``min_group_rows`` rows, distances are null and only
    the base rules apply. Other columns are ignored, and empty input gives an empty result.
    """
    features = quality_feature_vector()
    group_keys = {f"key_{i}": name for i, name in enumerate(group_by)}
    statistics = compute_text_statistics(
        docs.select("doc_id", "text", *alias_columns(**group_keys)),
        "doc_id",
        *group_keys,
    )
    feature_rows = materialize(
        statistics.select(
            "doc_id", *group_keys, *REPORTED_COUNTS, *alias_columns(**features)
        )
    )
    with_distance = robust_distance.with_robust_distance(
        feature_rows, list(group_keys), list(features), min_group_rows=min_group_rows
    )
    max_distance = (
        robust_distance.chi_square_quantile(1 - false_positive_rate, len(features))
        ** 0.5
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    flag_cols = alias_columns(base_failed=base_failed, kept=~base_failed & is_inlier)
    return with_distance.select("doc_id", *REPORTED_COUNTS, *flag_cols, "distance")
