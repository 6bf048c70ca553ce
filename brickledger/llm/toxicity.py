"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from brickledger.llm import training
from brickledger.llm.toxicity_features import Lexicon, learn_lexicon, toxicity_features
from brickledger.operators.frames import create_literal_df
from brickledger.sources.storage import scratch_tables

CALIBRATION_FOLD = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated classifier over lexicon features. Predicts ``base_rate`` if ``trees`` is None."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: PipelineModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row.

        Each row is scored independently on its full text, without a shuffle. Null text is treated
        as empty, duplicate rows get the same score, other columns are ignored, and empty input
        returns an empty result.
        """
        return self._scored(docs).select("document.doc_id", "score")

    def keep_below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        return self._scored(docs).filter(col("score") < threshold).select("document.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        document = struct("*").alias("document")
        if self.trees is None:
            return docs.select(document, lit(self.base_rate).alias("score"))
        features = array_to_vector(toxicity_features(docs, self.lexicon))
        return self.trees.transform(docs.select(document, features.alias("features")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = training.MAX_TRAINING_ROWS,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_rows`` texts that appear in ``labels`` (doc_id, label).

    The trees are trained on four folds of the sample and calibrated on the fifth. If the training
    folds do not contain both classes, return a constant model that predicts their positive rate,
    or 0 if there are no labels.
    """
    spark = docs.sparkSession
    is_calibration = col("fold") == CALIBRATION_FOLD
    with scratch_tables(spark, "toxicity") as materialize:
        sample = materialize(training.sample_labelled_docs(docs, labels, max_rows))
        base_rate = training.compute_positive_rate(sample.filter(~is_calibration))
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        lexicon = learn_lexicon(sample)
        features = array_to_vector(toxicity_features(sample, lexicon, col("fold")))
        features_df = training.repartition_deterministically(
            materialize(sample.withColumn("features", features).drop("text"))
        )
        gbt = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.2, maxBins=128, seed=1
        )
        gbt_model = gbt.fit(features_df.filter(~is_calibration))

        # Anchor the calibration curve at 0 and 1 in case the fold has few examples of one class.
        anchors = create_literal_df(
            spark, [([1, 0], 0), ([0, 1], 1)], "p array<double>, label double"
        )
        predictions = gbt_model.transform(features_df.filter(is_calibration)).select(
            "probability", "label"
        )
        isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1)
        calibrator = isotonic.fit(
            predictions.union(anchors.select(array_to_vector("p"), "label"))
        )
    stages = [gbt_model.setPredictionCol(""), calibrator.setPredictionCol("score")]
    return ToxicityModel(base_rate, lexicon, PipelineModel(stages))
