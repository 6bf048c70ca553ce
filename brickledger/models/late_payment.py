"""Predict late invoice payments using only features available when the invoice is received."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, log1p

from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import clamp
from brickledger.functions.parsing import valid_day
from brickledger.models.outcome_model import OutcomeModel
from brickledger.models.quality import evaluate_ranking, save_quality_report
from brickledger.policy import HOLDOUT_START
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

NUMERIC_FEATURES = ("log_amount", "no_amount", "extra_days_to_pay", "uncoded")
CATEGORICAL_FEATURES = ("vendor_id", "property_id", "invoice_category")
STANDARD_TERMS_DAYS = 30


def build_invoice_features(invoices: DataFrame) -> DataFrame:
    """Return deduplicated features for validly dated invoices, labelled ``paid_late`` if known."""
    invoice_date = valid_day("invoice_date")
    due_date = valid_day("due_date")
    feature_cols = alias_columns(
        invoice_date=invoice_date,
        paid_late=valid_day("paid_date") > due_date,
        log_amount=log1p(F.abs("invoice_amount")),
        no_amount=col("invoice_amount").isNull(),
        extra_days_to_pay=clamp(datediff(due_date, invoice_date), 0, 120)
        - STANDARD_TERMS_DAYS,
        uncoded=col("gl_code").isNull(),
    )
    features = invoices.select("invoice_id", *CATEGORICAL_FEATURES, *feature_cols)
    return features.filter(col("invoice_date").isNotNull()).distinct()


def score_invoices(features: DataFrame, model: OutcomeModel) -> DataFrame:
    return model.score(features, "late_probability").select(
        "invoice_id", "vendor_id", "invoice_date", "paid_late", "late_probability"
    )


def late_payment_model(
    tables: Tables, model_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train on paid invoices dated before ``cutoff`` and score invoices dated on or after it."""
    features = materialize(build_invoice_features(tables["vendor_invoices"]))
    is_before_cutoff = col("invoice_date") < cutoff
    train_df = features.filter(is_before_cutoff & col("paid_late").isNotNull())
    model = OutcomeModel.fit(
        train_df,
        "paid_late",
        ["invoice_id"],
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        model_dir,
    )
    scored = score_invoices(features.filter(~is_before_cutoff), model)
    save_quality_report(
        evaluate_ranking(scored, "paid_late", "late_probability"), model_dir
    )
    return scored
