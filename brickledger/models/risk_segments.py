"""Cluster properties with similar risk profiles so that they can be reviewed together."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    from_json,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from brickledger.analyses.compliance import is_unresolved
from brickledger.analyses.invoices import with_exception_flags
from brickledger.analyses.maintenance import is_active
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import ordinal
from brickledger.functions.numbers import clamp, sum_or_zero
from brickledger.functions.parsing import is_set
from brickledger.policy import SEVERITIES
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

# Maps each signal to the label used for segments in which it is elevated.
SIGNALS = {
    "budget_pressure": "Budget pressure",
    "arrears_rate": "Arrears",
    "invoice_exception_rate": "Invoice exceptions",
    "backlog_rate": "Maintenance backlog",
    "open_finding_weight": "Open findings",
}
LOW_RISK_LABEL = "No marked risk"
# Minimum z-score, relative to the portfolio mean, at which a signal counts as elevated.
ELEVATED_Z_SCORE = 0.5
# Pseudo-count of rows at the portfolio mean, so one bad invoice does not flag a small property.
PRIOR_ROWS = 3
# K-means converges when every centroid coordinate moves less than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.001
MAX_ITERATIONS = 100


def _signal_values(tables: Tables) -> dict[str, tuple[DataFrame, Column]]:
    """Map each signal to its source DataFrame and the row-level expression to average."""
    budget_variance_ratio = try_divide(
        col("expense_variance") - col("income_variance"), F.abs("budget_income")
    )
    open_severity = when(is_unresolved(), ordinal("severity", SEVERITIES, 1)).otherwise(
        0
    )
    return {
        "budget_pressure": (
            tables["monthly_financials"],
            clamp(budget_variance_ratio, -1, 1),
        ),
        "arrears_rate": (tables["accounts_receivable"], col("outstanding_balance") > 0),
        "invoice_exception_rate": (
            with_exception_flags(tables["vendor_invoices"]),
            col("has_exception"),
        ),
        "backlog_rate": (tables["work_orders"], is_active() | is_set("overdue_flag")),
        "open_finding_weight": (
            tables["compliance_reviews"],
            open_severity / len(SEVERITIES),
        ),
    }


def compute_property_signals(tables: Tables) -> DataFrame:
    """Compute each property's five signals as smoothed means, so they do not grow with its size."""
    totals = tables["base_properties"].select("property_id")
    for signal, (source_df, value) in _signal_values(tables).items():
        signal_totals = source_df.groupBy("property_id").agg(
            F.sum(value.cast("decimal(12,8)")).alias(f"{signal}_sum"),
            count(value).alias(f"{signal}_rows"),
        )
        totals = totals.join(signal_totals, "property_id", "left")
    totals = materialize(totals.fillna(0))

    global_means = [
        try_divide(sum_or_zero(f"{s}_sum"), F.sum(f"{s}_rows")) for s in SIGNALS
    ]
    signals = {
        signal: (col(f"{signal}_sum") + PRIOR_ROWS * float(mean or 0))
        / (col(f"{signal}_rows") + PRIOR_ROWS)
        for signal, mean in zip(SIGNALS, totals.agg(*global_means).first())
    }
    return totals.select("property_id", *alias_columns(**signals))


def _standardize(signals: DataFrame) -> DataFrame:
    """Add ``point``, the signals' z-scores, clipped so outliers do not form their own cluster."""
    moments = signals.agg(*[array(avg(s), stddev_pop(s)) for s in SIGNALS]).first()
    z_scores = [
        clamp((col(signal) - mean) / stddev, -4, 4) if stddev else lit(0.0)
        for signal, (mean, stddev) in zip(SIGNALS, moments)
    ]
    return signals.withColumn(
        "point", array(*[F.round(score, 6) for score in z_scores])
    )


def _compute_group_centroids(points: DataFrame, group_key: Column) -> list[Row]:
    """Collect each group's ``size`` and ``centre``. Decimal sums make this order-independent."""
    sums = [F.sum(col("point")[i].cast("decimal(8,6)")) for i in range(len(SIGNALS))]
    centroid = array(*[total.cast("double") / count("*") for total in sums])
    groups = points.groupBy(group_key.alias("group")).agg(
        *alias_columns(size=count("*"), centre=centroid)
    )
    return sorted(groups.collect())


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the ``distance`` to the nearest centroid and its index (``place``)."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        squared_distance = sum(
            (col("point")[i] - centre[i]) ** 2 for i in range(len(SIGNALS))
        )
        return struct(
            *alias_columns(distance=F.round(sqrt(squared_distance), 6), place=index)
        )

    centroid_array = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return array_min(transform(centroid_array, distance_with_index))


def _fit_kmeans(points: DataFrame, segments: int) -> np.ndarray:
    """Fit k-means and return the centroids in descending order of risk.

    Initialization is deterministic. Properties are grouped by up to two of their most elevated
    signals, and the groups with the fewest signals, largest first, seed the centroids.
    """
    signals = transform(
        "point", lambda score, i: struct(*alias_columns(score=score, signal=i))
    )
    elevated = F.filter(
        sort_array(signals, asc=False), lambda x: x.score >= 2 * ELEVATED_Z_SCORE
    )
    groups = _compute_group_centroids(points, F.slice(elevated.signal, 1, 2))
    if not groups:
        return np.zeros((1, len(SIGNALS)))
    groups.sort(key=lambda row: (len(row.group), -row.size))
    centroids = np.array([row.centre for row in groups[:segments]])
    for _ in range(MAX_ITERATIONS):
        updated = np.array(
            [
                row.centre
                for row in _compute_group_centroids(
                    points, _nearest_centroid(centroids).place
                )
            ]
        )
        converged = (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max() < CONVERGENCE_TOLERANCE
        )
        centroids = updated
        if converged:
            break
    return centroids[np.argsort(-centroids.sum(axis=1), kind="stable")]


def _segment_label(centre: np.ndarray) -> str:
    ranked = sorted(zip(centre, SIGNALS.values()), reverse=True)
    return (
        " + ".join(label for score, label in ranked if score >= ELEVATED_Z_SCORE)
        or LOW_RISK_LABEL
    )


def property_risk_segments(tables: Tables, segments: int = 6) -> DataFrame:
    """Return each property's segment number, segment label, signals and distance to the centroid.

    Segment 1 has the highest risk. ``distance_to_centre`` is in standard deviations.
    """
    points = _standardize(compute_property_signals(tables))
    centroids = _fit_kmeans(points, segments)
    segment_index = col("nearest.place")
    return points.withColumn("nearest", _nearest_centroid(centroids)).select(
        "property_id",
        *alias_columns(
            segment_no=segment_index + 1,
            segment_label=lit(list(map(_segment_label, centroids)))[segment_index],
        ),
        *SIGNALS,
        col("nearest.distance").alias("distance_to_centre"),
    )
