"""Exact order statistics from value counts.

Each group is aggregated to one row per distinct value before any window function runs. For discrete
values, such as days or cents per square foot, the histogram size does not grow with the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_order_statistics(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``count_below`` (observations with a smaller value), ``count_total`` and ``median``.

    ``histogram`` has one row per group and value. A row with a count of 0 does not affect the
    statistics, but still receives them. The median of an even number of observations is the mean
    of the middle two.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "count_below": F.sum(count_col).over(running_window) - col(count_col),
            "count_total": F.sum(count_col).over(full_window),
        }
    )
    count_below = col("count_below")
    count_total = col("count_total")
    spans_midpoint = (2 * count_below <= count_total) & (
        count_total <= 2 * (count_below + col(count_col))
    )
    middle_value = when(
        (col(count_col) > 0) & spans_midpoint, col(value_col).cast("double")
    )
    return ranked.withColumn(
        "median",
        (F.min(middle_value).over(full_window) + F.max(middle_value).over(full_window))
        / 2,
    )
