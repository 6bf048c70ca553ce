"""Expressions that map measures to status labels, and ordered labels to ranks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from brickledger.functions.expressions import ColumnOrName, as_column


def first_match(rules: Mapping[object, Column], default: object = None) -> Column:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def sign_label(
    value: ColumnOrName, negative: str, positive: str, otherwise: str
) -> Column:
    """Label a number by its sign; zero and null map to ``otherwise``."""
    value = as_column(value)
    return first_match({negative: value < 0, positive: value > 0}, otherwise)


def ordinal(
    value: ColumnOrName, levels: Sequence[str], unknown: int | None = 0
) -> Column:
    """Return the 1-based position of an exact match in ``levels``, or ``unknown`` if none."""
    value = as_column(value)
    return first_match(
        {rank: value == level for rank, level in enumerate(levels, 1)}, unknown
    )


def bucket(
    value: ColumnOrName, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound is at least the value, or ``default`` if none."""
    value = as_column(value)
    return first_match(
        {label: value <= bound for label, bound in upper_bounds.items()}, default
    )


def direction(change: ColumnOrName, higher_is_better: bool = False) -> Column:
    """Return a verb describing the direction of a change, or null if the change is null."""
    down, up = (
        ("declined", "improved") if higher_is_better else ("decreased", "increased")
    )
    return when(as_column(change).isNotNull(), sign_label(change, down, up, "was flat"))
