"""Tests for exact duplicate counting that compares only rows whose key may be duplicated."""

import pytest
from pyspark.sql.functions import udf, xxhash64

from brickledger.operators import key_filter
from brickledger.quality import profile
from tests.support import values


@pytest.fixture
def orders(spark):
    """Return unique work orders plus an exact duplicate, a key conflict and two null-key rows."""
    unique_df = spark.range(2000).selectExpr(
        "string(id) AS work_order_id", "'Open' AS status"
    )
    duplicates_df = spark.sql(
        "VALUES ('1', 'Open'), ('2', 'Closed'), (NULL, 'Open'), (NULL, 'Open')"
    )
    return {"work_orders": unique_df.union(duplicates_df)}


def test_count_duplicates_skips_digest_for_unique_keys(spark, orders, monkeypatch):
    digest_count = spark.sparkContext.accumulator(0)
    original_row_digest = profile._row_digest

    @udf("long")
    def count_calls(value):
        digest_count.add(1)
        return value

    def spy_row_digest(df):
        digest_1, digest_2 = original_row_digest(df)
        return [count_calls(digest_1).alias("digest_1"), digest_2]

    monkeypatch.setattr(profile, "_row_digest", spy_row_digest)
    assert values(
        profile.count_duplicates(orders), "duplicate_rows", "duplicate_keys"
    ) == [(2, 3)]
    assert digest_count.value < 300


@pytest.mark.parametrize("words, most", [(1, 5000), (1 << 17, 700)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filter, "SCREEN_WORDS", words)
    might_contain = key_filter.build_bloom_filter(
        spark.range(500).select(xxhash64("id"))
    )
    matched_ids = values(spark.range(5000).filter(might_contain(xxhash64("id"))), "id")
    assert set(range(500)) <= set(matched_ids) and len(matched_ids) <= most
