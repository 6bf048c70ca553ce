"""Predict which tenants will be in arrears in a month from their prior payment history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, log1p

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import ordinal
from brickledger.models.outcome_model import OutcomeModel
from brickledger.models.quality import evaluate_ranking, save_quality_report
from brickledger.operators.joins import latest_month, join_dimension
from brickledger.policy import AGING_BUCKETS
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

NUMERIC_FEATURES = (
    "owed_last_time",
    "owed_time_before",
    "last_bucket",
    "share_of_months_owing",
    "log_months_owing",
    "log_months_paid",
)
CATEGORICAL_FEATURES = ("tenant_category",)


def build_tenant_month_features(tables: Tables) -> DataFrame:
    """Build the ``owed`` label and payment history features per known tenant and billed month.

    Receivables are aggregated to one row per tenant and month first, so window size is bounded by
    the number of months. The join to tenants reuses the window's shuffle.
    """
    receivables = tables["accounts_receivable"]
    tenant_months = (
        receivables.dropna(subset=["tenant_id", "month"])
        .groupBy("tenant_id", "month")
        .agg(
            *alias_columns(
                owed=count_if(col("outstanding_balance") > 0) > 0,
                bucket=F.max(ordinal("aging_bucket", AGING_BUCKETS[1:])),
            )
        )
    )
    tenant_window = Window.partitionBy("tenant_id").orderBy("month")
    history_window = tenant_window.rowsBetween(Window.unboundedPreceding, -1)
    history = tenant_months.withColumns(
        {
            "history_months": count("*").over(history_window),
            "months_owing": count_if("owed").over(history_window),
            "owed_last_time": lag("owed").over(tenant_window),
            "owed_time_before": lag("owed", 2).over(tenant_window),
            "last_bucket": lag("bucket").over(tenant_window),
        }
    )
    return join_dimension(
        history, tables["tenants"], "tenant_id", CATEGORICAL_FEATURES, "inner"
    ).withColumns(
        {
            "share_of_months_owing": expr("months_owing / (history_months + 1)"),
            "log_months_owing": log1p("months_owing"),
            "log_months_paid": expr("log1p(history_months - months_owing)"),
            "is_target": col("month") == latest_month(receivables),
        }
    )


def score_tenants(features: DataFrame, model: OutcomeModel) -> DataFrame:
    return model.score(features.filter("is_target"), "arrears_probability").select(
        "tenant_id", "month", "history_months", "owed", "arrears_probability"
    )


def tenant_arrears_model(tables: Tables, model_dir: str) -> DataFrame:
    """Train on all but the portfolio's latest month and score the tenants billed in that month."""
    features = materialize(build_tenant_month_features(tables))
    train_df = features.filter(~col("is_target"))
    key_cols = ["tenant_id", "month"]
    model = OutcomeModel.fit(
        train_df, "owed", key_cols, NUMERIC_FEATURES, CATEGORICAL_FEATURES, model_dir
    )
    scored = score_tenants(features, model)
    save_quality_report(
        evaluate_ranking(scored, "owed", "arrears_probability"), model_dir
    )
    return scored
