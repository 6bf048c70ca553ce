"""Sampling and partitioning of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from brickledger.llm.tasks import sanitize_text
from brickledger.operators.joins import semi_join_dimension

MAX_TRAINING_ROWS = 20_000
ROWS_PER_FIT_TASK = 50_000
NUM_FOLDS = 5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, each with a ``label`` and one of ``NUM_FOLDS`` folds.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. If an id has several texts, the lexicographically smallest is
    used. Sampling is based on a hash of the id, so it does not depend on row order.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    max_label = F.max("label").alias("label")
    doc_ids = docs.select("doc_id").distinct()
    doc_labels = semi_join_dimension(
        valid_labels.groupBy("doc_id").agg(max_label), doc_ids, "doc_id"
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(max_label)
        .withColumn("text_hash", xxhash64("text"))
        .withColumn("fold", pmod("text_hash", lit(NUM_FOLDS)))
    )


def compute_positive_rate(sample: DataFrame) -> float:
    """Return the fraction of rows labelled 1, or 0 if the sample is empty."""
    return sample.agg(avg("label")).first()[0] or 0.0


def repartition_deterministically(sample: DataFrame) -> DataFrame:
    """Repartition and sort the sample so that its layout does not depend on cluster size."""
    num_partitions = 1 + sample.count() // ROWS_PER_FIT_TASK
    partitioned = (
        sample.repartition(num_partitions, "text_hash")
        if num_partitions > 1
        else sample.coalesce(1)
    )
    return partitioned.sortWithinPartitions("text_hash")
