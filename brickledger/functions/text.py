"""Display formatting. Numbers use half-even rounding, and null numbers render as ``n/a``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    coalesce,
    concat,
    date_format,
    format_number,
    length,
    lit,
    substring,
    transform,
    when,
)

from brickledger.functions.expressions import ColumnOrName, as_column

MISSING_PLACEHOLDER = "n/a"

# Date patterns for 2025-03, Mar 2025 and March 2025.
MONTH_PATTERNS = {"iso": "yyyy-MM", "short": "MMM yyyy", "long": "MMMM yyyy"}

# Maps each display unit to (divisor, decimal places, suffix).
_MONEY_UNITS = {
    "dollars": (1, 0, ""),
    "thousands": (1_000, 0, "K"),
    "millions": (1_000_000, 1, "M"),
}


def _fill_missing(text: Column) -> Column:
    return coalesce(text, lit(MISSING_PLACEHOLDER))


def money_text(
    amount: ColumnOrName, unit: str = "dollars", minus: str = "-$"
) -> Column:
    """Format an amount as ``$1,234``, ``$12K`` or ``$1.2M``.

    Negative amounts are prefixed with ``minus``, even if they round to zero.
    """
    amount = as_column(amount)
    divisor, scale, suffix = _MONEY_UNITS[unit]
    digits = format_number(F.abs(amount).cast("decimal(28,2)") / divisor, scale)
    return _fill_missing(
        concat(when(amount < 0, minus).otherwise("$"), digits, lit(suffix))
    )


def compact_money_text(amount: ColumnOrName) -> Column:
    """Format an amount as a chart label, using the largest applicable unit."""
    magnitude = F.abs(amount)
    return (
        when(magnitude >= 1_000_000, money_text(amount, "millions", minus="$-"))
        .when(magnitude >= 1_000, money_text(amount, "thousands", minus="$-"))
        .otherwise(money_text(amount, minus="$-"))
    )


def percent_text(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage, e.g. 0.915 as ``91.5%``."""
    percent = bround(fraction, 3) * 100
    return _fill_missing(concat(percent.cast("decimal(28,1)").cast("string"), lit("%")))


def count_text(count: ColumnOrName) -> Column:
    return _fill_missing(format_number(count, 0))


def month_label(month: ColumnOrName, style: str) -> Column:
    return date_format(month, MONTH_PATTERNS[style])


def short_label(text: ColumnOrName, width: int = 42) -> Column:
    """Truncate a chart label to ``width`` characters, ending with ``...`` if truncated."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def bullets(lines: Column) -> Column:
    """Format an array of lines as a Markdown list, skipping nulls."""
    return array_join(transform(lines, lambda line: concat(lit("- "), line)), "\n")
