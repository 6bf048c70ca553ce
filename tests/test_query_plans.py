"""Tests that physical plans retain the optimizations the queries need at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from brickledger.analyses import (
    budget,
    compliance,
    invoices,
    maintenance,
    queries,
    receivables,
)
from brickledger.analyses.results import ANALYSES
from brickledger.operators import dealing
from brickledger.quality.profile import count_duplicates
from brickledger.reporting import queries as reports
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.storage import materialize
from brickledger.streaming.duplicate_alerts import find_new_alerts
from tests.support import assert_same_rows, largest_partition_share, spark_settings

# Simulates large inputs: disables broadcast joins and lowers size thresholds so small data can skew.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_and_non_equi_joins(spark, small_dir, plan_of, name):
    plan = plan_of(getattr(queries, name)(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(queries.findings_by_severity(spark, small_dir))
    assert "Not(EqualTo(status,Resolved))" in plan
    assert "finding_description" not in plan


def test_monthly_report_view_scans_only_required_fact_tables(spark, small_dir, plan_of):
    plan = plan_of(reports.financial_and_ar_notes(spark, small_dir))
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {
        "monthly_financials",
        "accounts_receivable",
    }


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.ar_watchlist(spark, small_dir))
    assert "row_number(), 10, Partial" in plan_of(
        queries.variance_drivers(spark, small_dir)
    )


@pytest.mark.parametrize(
    "analysis, table, key",
    [
        (budget.budget_variance, "monthly_financials", "property_id"),
        (budget.property_trends, "monthly_financials", "property_id"),
        (receivables.ar_aging, "accounts_receivable", "property_id"),
        (receivables.ar_aging, "accounts_receivable", "tenant_id"),
        (compliance.open_findings, "compliance_reviews", "property_id"),
        (invoices.invoice_exception_queue, "vendor_invoices", "vendor_id"),
        (maintenance.overdue_work_order_detail, "work_orders", "property_id"),
    ],
)
def test_hot_join_key_triggers_aqe_skew_join(
    spark, data_root, plan_of, analysis, table, key
):
    tables = dict(ParquetFolder(spark, str(data_root / "sf0.1")))
    hot_value = tables[table].agg(F.mode(key)).first()[0]
    is_hot_row = pmod(xxhash64(tables[table].columns[0]), lit(3)) == 0
    skewed_df = tables[table].withColumn(
        key, when(is_hot_row, hot_value).otherwise(col(key))
    )
    tables[table] = materialize(skewed_df.repartition(8))

    with spark_settings(spark, LARGE_DATA_CONF):
        result = analysis(tables)
        rows = result.collect()
        assert re.search(
            rf"Join\(skew=true\) \[(coalesce\()?{key}#", plan_of(result, "simple")
        )
    assert_same_rows(rows, analysis(tables).collect())


@pytest.mark.parametrize(
    "analysis, table, copied",
    [
        (
            invoices.invoice_exception_queue,
            "vendor_invoices",
            "approval_status = 'Pending'",
        ),
        (
            maintenance.overdue_work_order_detail,
            "work_orders",
            "status = 'Open' AND overdue_flag = 'True' AND tenant_id IS NULL",
        ),
    ],
)
def test_lookup_join_distributes_duplicates_across_partitions(
    spark, sample_dir, analysis, table, copied
):
    tables = dict(ParquetFolder(spark, sample_dir))
    single_row_df = materialize(tables[table].where(copied).limit(1))
    (expected,) = analysis(tables | {table: single_row_df}).collect()
    duplicates_df = single_row_df.withColumn(
        "copy", expr("explode(sequence(1, 40000))")
    ).drop("copy")
    with spark_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        result = analysis(tables | {table: duplicates_df.repartition(32)})
        assert largest_partition_share(result) < 0.4
        assert result.groupBy(result.columns).count().collect() == [(*expected, 40_000)]


@pytest.mark.parametrize(
    "analysis, table, copied",
    [
        (receivables.ar_aging, "accounts_receivable", "month = DATE '2025-12-01'"),
        (compliance.open_findings, "compliance_reviews", "status = 'Open'"),
    ],
)
def test_aggregate_join_distributes_duplicates_across_partitions(
    spark, sample_dir, analysis, table, copied
):
    tables = dict(ParquetFolder(spark, sample_dir))
    baseline_df = materialize(analysis(tables))
    join_keys = [key for key in receivables.ACCOUNT_KEY if key in baseline_df.columns]
    single_row_df = materialize(
        tables[table].where(copied).join(baseline_df, join_keys, "left_semi").limit(1)
    )
    duplicates_df = single_row_df.withColumn(
        "copy", expr("explode(sequence(1, 40000))")
    ).drop("copy")
    tables[table] = materialize(tables[table].unionByName(duplicates_df).repartition(8))
    with spark_settings(spark, LARGE_DATA_CONF):
        result = analysis(tables)
        assert largest_partition_share(result) < 0.4
        assert result.count() == baseline_df.count() + 40_000


def test_alerts_for_hot_charge_key_are_distributed_across_partitions(spark):
    charges_df = spark.range(2000).selectExpr(
        *[
            "string(id) AS invoice_id",
            "'n' AS invoice_number",
            "DATE '2025-03-05' AS day",
        ],
        *[
            "'v' AS vendor_id",
            "'p' AS property_id",
            "9.5 AS invoice_amount",
            "0 AS batch",
        ],
    )
    with spark_settings(spark, NO_BROADCAST_CONF):
        alerts_df = find_new_alerts(materialize(charges_df), materialize(charges_df))
        assert alerts_df.count() == 2000 * 1999 // 2
        assert largest_partition_share(alerts_df) < 0.3


def test_count_duplicates_shuffles_digests_instead_of_full_rows(
    spark, small_dir, plan_of
):
    with spark_settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(count_duplicates(ParquetFolder(spark, small_dir)))
    first_shuffle_input = re.search(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)[1]
    assert re.findall(r"(\w+)#", first_shuffle_input) == [
        "table_name",
        "key",
        "digest_1",
        "digest_2",
        "count",
    ]
    assert "Join" not in plan


def test_hll_sketches_are_aggregated_before_join(spark, small_dir, plan_of):
    plan = plan_of(queries.approx_tenants_owing(spark, small_dir), "simple")
    assert plan.index("Join") < plan.index("partial_hll_sketch_agg")


def test_budget_variance_scans_financials_once(spark, small_dir, plan_of):
    assert (
        plan_of(queries.budget_variance(spark, small_dir)).count("monthly_financials.")
        == 1
    )


def test_roll_rates_repartition_by_tenant_before_aggregating(
    spark, sample_dir, plan_of, monkeypatch
):
    expected = queries.ar_roll_rates(spark, sample_dir).collect()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    result = queries.ar_roll_rates(spark, sample_dir)
    scan_stage = plan_of(result, "simple").rpartition("Exchange")[2]
    assert "Aggregate" not in scan_stage
    assert (
        int(re.match(r" hashpartitioning\(tenant_id#\d+, (\d+)\)", scan_stage)[1]) > 25
    )
    assert_same_rows(result.collect(), expected)


def test_aging_projection_repartitions_by_tenant_before_aggregating(
    spark, sample_dir, plan_of, monkeypatch
):
    expected = queries.aging_projection(spark, sample_dir).collect()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    result = queries.aging_projection(spark, sample_dir)
    stages = plan_of(result, "simple").split("Exchange")
    scan_stages = [
        stage for stage in stages if re.search(r"FileScan parquet \[tenant_id", stage)
    ]
    assert len(scan_stages) == 2
    for scan_stage in scan_stages:
        assert "Aggregate" not in scan_stage
        assert (
            int(re.match(r" hashpartitioning\(tenant_id#\d+, (\d+)\)", scan_stage)[1])
            > 20
        )
    assert_same_rows(result.collect(), expected)


def test_bills_scan_stage_has_no_partial_aggregation(spark, small_dir, plan_of):
    plan = plan_of(
        receivables.get_bills_with_risk_status(ParquetFolder(spark, small_dir)),
        "simple",
    )
    (scan_stage,) = [
        s for s in plan.split("Exchange") if re.search(r"FileScan.*billed_rent#", s)
    ]
    assert "Aggregate" not in scan_stage
