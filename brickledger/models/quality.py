"""Model evaluation on holdout data."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from brickledger.functions.expressions import alias_columns
from brickledger.sources import storage
from brickledger.sources.csv_files import write_csv

log = logging.getLogger(__name__)


def evaluate_ranking(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of ranking and calibration metrics, computed over the labelled rows.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting half. It is computed from a histogram of the probabilities rounded to four decimal
    places, which has at most 10,001 rows.
    """
    aggregates = alias_columns(
        yes=count_if(label_col),
        no=count_if(~col(label_col)),
        mass=F.sum(probability_col),
    )
    histogram = (
        scored.filter(col(label_col).isNotNull())
        .groupBy(F.round(probability_col, 4).alias("score"))
        .agg(*aggregates)
        .withColumn("no_so_far", F.sum("no").over(Window.orderBy("score")))
    )
    return histogram.selectExpr(
        "coalesce(sum(yes + no), 0) AS compared_rows",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc",
        "sum(mass) / sum(yes + no) AS mean_probability",
        "sum(yes) / sum(yes + no) AS actual_share",
    )


def save_quality_report(metrics: DataFrame, model_dir: str) -> None:
    """Write a one-row quality report to the model directory and log it."""
    saved = write_csv(metrics, storage.join(model_dir, "quality"))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Quality of %s: %s", model_dir, saved.read(metrics.schema).first().asDict()
        )
