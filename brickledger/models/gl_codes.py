"""Suggest general ledger (GL) codes for uncoded invoices.

The model is a decision list with backoff. For every context seen in training, from (vendor,
category, size) down to the empty context that matches any invoice, it stores the most frequent code
and a confidence score. Each invoice gets the code of its highest-confidence context.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    lower,
    posexplode,
    struct,
    to_json,
    trim,
)

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.parsing import valid_day
from brickledger.models.quality import save_quality_report
from brickledger.operators.joins import join_dimension, join_group_aggregates
from brickledger.policy import HOLDOUT_START
from brickledger.sources import storage
from brickledger.sources.parquet import Tables

PROFILE_COLUMNS = ("vendor_id", "category", "size")
# Listed in priority order, which breaks ties between contexts with equal confidence.
BACKOFF_CONTEXTS = (
    ("vendor_id", "category", "size"),
    ("vendor_id", "category"),
    ("category", "size"),
    ("category",),
    (),
)
_RULES_SCHEMA = "context string, gl_code string, confidence double"


def build_invoice_profiles(tables: Tables) -> DataFrame:
    """Return deduplicated invoices with ``PROFILE_COLUMNS``. ``size`` is a log2 amount bucket."""
    invoices = tables["vendor_invoices"].select(
        "invoice_id",
        "gl_code",
        "vendor_id",
        "invoice_category",
        *alias_columns(
            size=floor(log2(F.abs("invoice_amount") / 1000)),
            invoice_date=valid_day("invoice_date"),
        ),
    )
    category_cols = ["invoice_category", "default_invoice_category"]
    return (
        join_dimension(
            invoices.distinct(), tables["vendor_master"], "vendor_id", category_cols[1:]
        )
        .withColumn("category", lower(trim(coalesce(*category_cols))))
        .drop(*category_cols)
    )


def _explode_contexts(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per distinct backoff context.

    Context keys are JSON, which omits nulls, so a context with a null field collapses into the
    more general one.
    """
    context_keys = [
        to_json(struct(*cols)) if cols else lit("{}") for cols in BACKOFF_CONTEXTS
    ]
    contexts = posexplode(array_distinct(array(*context_keys)))
    return profiles.select("*", contexts.alias("preference", "context"))


def fit_rules(coded_invoices: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save the rules. Adding 1 to the confidence denominator penalizes low support."""
    counts = (
        _explode_contexts(coded_invoices.groupBy(*PROFILE_COLUMNS, "gl_code").count())
        .groupBy("context", "gl_code")
        .agg(F.sum("count").alias("uses"))
    )
    rules = counts.groupBy("context").agg(
        expr("min(struct(-uses, gl_code)).gl_code AS gl_code"),
        expr("max(uses) / (sum(uses) + 1) AS confidence"),
    )
    storage.save_parquet(rules, storage.join(model_dir, "rules"))
    return load_rules(coded_invoices.sparkSession, model_dir)


def load_rules(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(_RULES_SCHEMA).parquet(storage.join(model_dir, "rules"))


def suggest_codes(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_gl_code`` and ``confidence``, computed once per distinct profile."""
    best_rule = F.max(struct("confidence", -col("preference"), "gl_code"))
    suggestions = (
        _explode_contexts(invoices.select(*PROFILE_COLUMNS).distinct())
        .join(rules, "context")
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            *alias_columns(
                suggested_gl_code=best_rule["gl_code"],
                confidence=best_rule["confidence"],
            )
        )
    )
    return join_group_aggregates(invoices, suggestions, PROFILE_COLUMNS, "left")


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return one row with the accuracy and mean confidence on the holdout invoices."""
    return suggestions.filter(col("row_kind") == "holdout").selectExpr(
        "count(*) AS compared_rows",
        "avg(int(suggested_gl_code <=> gl_code)) AS accuracy",
        "avg(confidence) AS mean_confidence",
    )


def gl_code_suggestions(
    tables: Tables, model_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train on coded invoices before ``cutoff``; suggest codes for uncoded and holdout invoices."""
    split_conditions = {
        "uncoded": col("gl_code").isNull(),
        "holdout": col("invoice_date") >= cutoff,
        "training": col("invoice_date") < cutoff,
    }
    invoices = storage.materialize(
        build_invoice_profiles(tables).withColumn(
            "row_kind", first_match(split_conditions)
        )
    )
    is_training = col("row_kind") == "training"
    rules = fit_rules(invoices.filter(is_training), model_dir)
    suggestions = suggest_codes(invoices.filter(~is_training), rules).select(
        "invoice_id", "row_kind", "gl_code", "suggested_gl_code", "confidence"
    )
    save_quality_report(evaluate_suggestions(suggestions), model_dir)
    return suggestions
