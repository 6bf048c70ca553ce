"""Sums, ratios and comparisons. Decimal arithmetic keeps rounding ties and thresholds exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from brickledger.functions.expressions import ColumnOrName, as_column

# 2**14 buckets give a distinct count a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def exact_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` to 14 decimal places, or null if the count is zero.

    The casts fix the scale of the quotient. ``avg`` and wider operands keep only six places,
    which is too few to avoid double-rounding errors.
    """
    return try_divide(
        as_column(total).try_cast("decimal(30,6)"),
        as_column(count).cast("decimal(19,0)"),
    )


def rounded_ratio(total: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Return ``total / count``, rounded half away from zero."""
    return F.round(exact_ratio(total, count), scale)


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def deterministic_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum doubles so that the result does not depend on row order.

    Values are summed as decimals. Only the residual that a decimal cannot represent is summed in
    floating point.
    """
    decimal_part = coalesce(as_column(value).try_cast("decimal(28,6)"), lit(0))
    return sum_or_zero(decimal_part).cast("double") + sum_or_zero(
        as_column(value) - decimal_part.cast("double")
    )


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate function: return a HyperLogLog sketch of the non-null values.

    Hashing first lets the sketch accept any type, and count empty strings, which it would
    otherwise skip.
    """
    return hll_sketch_agg(
        when(as_column(value).isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def within(actual: Column, expected: Column, tolerance: Decimal) -> Column:
    """Check whether two values differ by at most ``tolerance``. Null matches only null."""
    return coalesce(
        F.abs(actual - expected) <= tolerance, actual.isNull() & expected.isNull()
    )
