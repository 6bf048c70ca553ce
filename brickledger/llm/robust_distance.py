"""Robust Mahalanobis distances based on per-group minimum covariance determinant (MCD) estimates.

The estimate is the mean and covariance of the most concentrated subset of a group, found with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the rows nearest to the
current estimate, re-estimate, and repeat while the determinant decreases. The iteration is
initialized from both the median and the mean, and the result with the smaller determinant is used.

Each step is a single aggregation over all groups. Rows are aggregated into narrow distance bins
(shells), and the bin that crosses the support fraction is weighted proportionally. A group's rows
are therefore never collected into one task, and the estimates stay in a table regardless of the
number of groups.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lit,
    log1p,
    max_by,
    median,
    min_by,
    posexplode,
    rint,
    sqrt,
    struct,
    to_json,
)

from brickledger.functions.expressions import alias_columns, records
from brickledger.llm.tasks import prepare_workers
from brickledger.operators.joins import join_group_aggregates_salted
from brickledger.sources.storage import materialize, scratch_tables

SUPPORT_FRACTION = 0.7
MIN_GROUP_ROWS = 50
MAX_ITERATIONS = 20
# Iteration stops once no log-determinant decreases by more than this.
TOLERANCE = 0.02
SHELLS_PER_LOG_UNIT = 32
# Each estimate is under 1 KB for up to 14 features. Above this many groups, use a shuffle join.
MAX_BROADCAST_GROUPS = 10_000

_ESTIMATE_SCHEMA = (
    "group string, start string, count long, centre array<double>, whitening array<double>, "
    "log_det double, gain double"
)


def with_robust_distance(
    rows: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    support_fraction: float = SUPPORT_FRACTION,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``distance`` from its group's MCD estimate. ``rows`` is scanned repeatedly.

    ``support_fraction`` is the fraction of a group used for the estimate. Null is a valid group key.
    A group with fewer than ``min_group_rows`` rows falls back to the parent group formed by dropping
    its last key, and so on up to the whole dataset. If that is also too small, the distance is null.

    Features must be scaled so that one unit is the smallest meaningful difference. Their variances
    are regularized by adding one unit, so a group with a constant feature still has an estimate.
    """
    prepare_workers(rows.sparkSession)
    key_strings = [col(key).cast("string") for key in group_cols]
    levels = array(
        *[
            to_json(F.slice(array(*key_strings), 1, n))
            for n in range(len(group_cols) + 1)
        ]
    )
    with scratch_tables(rows.sparkSession, "robust-estimates") as checkpoint:
        group_rows = rows.select(explode(levels).alias("group"), *feature_cols)
        initial_estimates = checkpoint(
            _compute_initial_estimates(group_rows, feature_cols).filter(
                col("count") >= min_group_rows
            )
        )
        estimates = _run_concentration_steps(
            group_rows, feature_cols, initial_estimates, support_fraction, checkpoint
        )
        leaf_groups = rows.groupBy(levels.alias("levels")).count()
        resolved_estimates = materialize(
            leaf_groups.select("*", posexplode("levels").alias("level", "group"))
            .join(estimates, "group")
            .groupBy(element_at("levels", -1).alias("group"), "count")
            .agg(max_by("estimate", "level").alias("estimate"))
            .select("group", "count", "estimate.*")
        )
    keyed_rows = rows.withColumn("group", element_at(levels, -1))
    joined = _with_estimates(
        keyed_rows, resolved_estimates, resolved_estimates.count(), "left"
    )
    return joined.select(
        *rows.columns,
        sqrt(_squared_mahalanobis_distance(feature_cols)).alias("distance"),
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5)


def _with_estimates(
    rows: DataFrame, estimates: DataFrame, size: int, how: str
) -> DataFrame:
    if size <= MAX_BROADCAST_GROUPS:
        return rows.join(broadcast(estimates), "group", how)
    return join_group_aggregates_salted(rows, estimates, ["group"], how)


def _squared_mahalanobis_distance(feature_cols: Sequence[str]) -> Column:
    """Build the squared distance expression from the ``centre`` and ``whitening`` columns.

    ``whitening`` is the covariance's inverse Cholesky factor, stored as a row-major lower triangle.
    """
    centered = [f"({name} - centre[{j}])" for j, name in enumerate(feature_cols)]
    whitened = [
        " + ".join(
            f"whitening[{i * (i + 1) // 2 + j}] * {centered[j]}" for j in range(i + 1)
        )
        for i in range(len(centered))
    ]
    return expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def _compute_initial_estimates(
    group_rows: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return identity-covariance estimates at each group's mean and median of rounded values."""
    centers = group_rows.groupBy("group").agg(
        *alias_columns(
            count=count("*"),
            mean=array(*map(avg, feature_cols)),
            median=array(*[median(rint(name)) for name in feature_cols]),
        )
    )
    initial_centers = records(
        {"start": method, "centre": col(method)} for method in ("mean", "median")
    )
    identity = np.eye(len(feature_cols))[np.tril_indices(len(feature_cols))].tolist()
    covariance_cols = alias_columns(whitening=lit(identity), log_det=lit(np.inf))
    return centers.select("group", "count", inline(initial_centers), *covariance_cols)


def _run_concentration_steps(
    group_rows: DataFrame,
    feature_cols: Sequence[str],
    estimates: DataFrame,
    support_fraction: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run C-steps until convergence or ``MAX_ITERATIONS``; return each group's best ``estimate``."""
    products = [
        f"{a} * {b}" for i, a in enumerate(feature_cols) for b in feature_cols[: i + 1]
    ]
    moments = expr(
        f"array({', '.join(f'sum({x})' for x in ['1D', *feature_cols, *products])})"
    )
    distance_bin = floor(
        log1p(_squared_mahalanobis_distance(feature_cols)) * SHELLS_PER_LOG_UNIT
    )

    def update_estimate(bins: pa.Table) -> pa.Table:
        return _estimate_mean_and_covariance(len(feature_cols), support_fraction, bins)

    n_estimates = estimates.count()
    for _ in range(MAX_ITERATIONS):
        estimates = checkpoint(
            _with_estimates(group_rows, estimates, n_estimates, "inner")
            .groupBy("group", "start", "log_det", distance_bin.alias("shell"))
            .agg(moments.alias("moments"))
            .groupBy("group", "start")
            .applyInArrow(update_estimate, _ESTIMATE_SCHEMA)
        )
        if estimates.filter(col("gain") > TOLERANCE).isEmpty():
            break
    best_estimate = min_by(
        struct("centre", "whitening"), struct(F.round("log_det", 9), "start")
    )
    return estimates.groupBy("group").agg(best_estimate.alias("estimate"))


def _estimate_mean_and_covariance(
    n_features: int, support_fraction: float, bins: pa.Table
) -> pa.Table:
    """Estimate mean and covariance of a group's nearest ``support_fraction`` from per-bin sums."""
    moments = np.array(bins.sort_by("shell")["moments"].to_pylist())
    counts = moments[:, 0]
    support_size = support_fraction * counts.sum()
    bin_weights = np.clip((support_size - (counts.cumsum() - counts)) / counts, 0, 1)
    _, center, second_moments = np.split(
        bin_weights @ moments / support_size, [1, 1 + n_features]
    )

    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    squared_radius = chi_square_quantile(support_fraction, n_features)
    consistency_factor = (
        _wilson_hilferty_distribution(n_features + 2).cdf(
            (squared_radius / (n_features + 2)) ** (1 / 3)
        )
        / support_fraction
    )
    lower_indices = np.tril_indices(n_features)
    covariance = np.eye(n_features)
    covariance[lower_indices] += (
        second_moments - np.outer(center, center)[lower_indices]
    ) / consistency_factor
    cholesky_factor = np.linalg.cholesky(covariance)
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "group": bins["group"][:1],
            "start": bins["start"][:1],
            "count": [int(counts.sum())],
            "centre": [center],
            "whitening": [np.linalg.inv(cholesky_factor)[lower_indices]],
            "log_det": [log_det],
            "gain": [bins["log_det"][0].as_py() - log_det],
        }
    )
