"""Binary classifier for numeric and high-cardinality categorical features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from brickledger.operators.frames import create_literal_df
from brickledger.operators.joins import join_dimension
from brickledger.sources import storage

INTERCEPT = "(intercept)"
NUM_FOLDS = 5
# Smoothing strength: at this many examples, a value's observed rate and the base rate weigh equally.
PRIOR_EXAMPLES = 15

_WEIGHTS_SCHEMA = "term string, is_category boolean, weight double"
_ENCODINGS_SCHEMA = "category string, value string, effects array<double>"


@dataclass(frozen=True)
class OutcomeModel:
    """Logistic regression with categorical features target-encoded as smoothed log-odds.

    The encodings live in a lookup table that is joined to the input, so the model scales to
    millions of properties while the regression has only a few weights. Training uses out-of-fold
    encodings to prevent target leakage. Null numeric features are imputed as 0, and unseen
    categorical values fall back to the base rate.
    """

    intercept: float
    number_weights: Mapping[str, float]
    category_weights: Mapping[str, float]
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        key_cols: Sequence[str],
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        model_dir: str,
    ) -> "OutcomeModel":
        """Fit on the boolean ``label_col`` and save the model. Scans ``train_df`` several times."""
        spark = train_df.sparkSession
        train_df = train_df.withColumns(
            {
                "label": col(label_col).cast("double"),
                "fold": pmod(xxhash64(*key_cols), lit(NUM_FOLDS)).cast("int"),
            }
        )
        total, positives = train_df.agg(count("*"), count_if(label_col)).first()
        base_rate = (positives + 1) / (total + 2)

        encodings = storage.save_parquet(
            _fit_target_encodings(train_df, categorical_cols, base_rate),
            storage.join(model_dir, "effects"),
        )

        terms = [*numeric_cols, *categorical_cols]
        intercept = math.log(base_rate / (1 - base_rate))
        weights = [0.0] * len(terms)
        if 0 < positives < total:
            encoded = _apply_target_encodings(
                train_df, encodings, categorical_cols, col("fold")
            )
            intercept, weights = _fit_regression(
                encoded, _feature_columns(numeric_cols, categorical_cols)
            )

        weight_by_term = dict(zip(terms, weights))
        rows = [
            (INTERCEPT, False, intercept),
            *((t, t in categorical_cols, weight_by_term[t]) for t in terms),
        ]
        storage.save_parquet(
            create_literal_df(spark, rows, _WEIGHTS_SCHEMA),
            storage.join(model_dir, "weights"),
        )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "OutcomeModel":
        terms = (
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(storage.join(model_dir, "weights"))
            .collect()
        )
        numeric_weights = {row.term: row.weight for row in terms if not row.is_category}
        categorical_weights = {row.term: row.weight for row in terms if row.is_category}
        encodings = spark.read.schema(_ENCODINGS_SCHEMA).parquet(
            storage.join(model_dir, "effects")
        )
        return cls(
            numeric_weights.pop(INTERCEPT),
            numeric_weights,
            categorical_weights,
            encodings,
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``, which is never null."""
        numeric_cols = list(self.number_weights)
        categorical_cols = list(self.category_weights)
        weights = [*self.number_weights.values(), *self.category_weights.values()]
        terms = [
            feature * w
            for feature, w in zip(
                _feature_columns(numeric_cols, categorical_cols), weights
            )
        ]
        log_odds = sum(terms, lit(self.intercept))
        encoded = _apply_target_encodings(
            df, self.effects, categorical_cols, lit(NUM_FOLDS)
        )
        return encoded.select(*df.columns, (1 / (1 + exp(-log_odds))).alias(output_col))


def _fit_regression(
    train_df: DataFrame, features: Sequence[Column]
) -> tuple[float, list[float]]:
    """Fit on the exact feature values of every row and return the intercept and weights."""
    assembled = train_df.select("label", array(*features).alias("values"))
    with storage.scratch_tables(train_df.sparkSession, "examples") as checkpoint:
        vectors = checkpoint(assembled).withColumn(
            "features", array_to_vector("values")
        )
        model = LogisticRegression(regParam=1e-4).fit(vectors)
    # Round for reproducible scores: the trailing digits depend on row order.
    return round(model.intercept, 5), model.coefficients.toArray().round(5).tolist()


def _fit_target_encodings(
    train_df: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> DataFrame:
    """Compute each categorical value's smoothed log-odds relative to the base rate.

    ``effects`` holds one out-of-fold encoding per fold, followed by the encoding over all folds.
    """

    def log_odds_ratio(excluded_fold: int) -> Column:
        positives = f"count_if(fold != {excluded_fold} AND label = 1) / {base_rate}D + {PRIOR_EXAMPLES}"
        negatives = f"count_if(fold != {excluded_fold} AND label = 0) / {1 - base_rate}D + {PRIOR_EXAMPLES}"
        return expr(f"ln(({positives}) / ({negatives}))")

    return (
        train_df.unpivot(["fold", "label"], list(categorical_cols), "category", "value")
        .filter(col("value").isNotNull())
        .groupBy("category", "value")
        .agg(array(*map(log_odds_ratio, range(NUM_FOLDS + 1))).alias("effects"))
    )


def _apply_target_encodings(
    df: DataFrame,
    encodings: DataFrame,
    categorical_cols: Sequence[str],
    excluded_fold: Column,
) -> DataFrame:
    for category in categorical_cols:
        lookup = encodings.filter(col("category") == category).withColumnRenamed(
            "value", category
        )
        df = (
            join_dimension(df, lookup, category, ["effects"])
            .withColumn(f"{category}_effect", get("effects", excluded_fold))
            .drop("effects")
        )
    return df


def _feature_columns(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> list[Column]:
    columns = [*numeric_cols, *(f"{category}_effect" for category in categorical_cols)]
    return [expr(f"coalesce(double({column}), 0)") for column in columns]
