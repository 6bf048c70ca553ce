"""Tests for model quality on holdout data, label leakage and robustness to dirty input."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from brickledger.catalog import discover_queries
from brickledger.models import (
    forecast,
    gl_codes,
    late_payment,
    risk_segments,
    tenant_arrears,
)
from brickledger.models.outcome_model import OutcomeModel
from brickledger.sources.parquet import ParquetFolder
from tests.support import (
    assert_matches_named_sql,
    portfolio,
    read_csv_rows,
    read_rows,
    spark_settings,
    values,
)

HELD_OUT_INVOICES_FILTER = "invoice_date >= '2025-10-01'"
LAST_MONTH_FILTER = "month = DATE '2025-12-01'"

# Columns each model adds to the rows defined by its reference SQL query.
PREDICTION_COLUMNS = {
    "late_payment_model": ["late_probability"],
    "tenant_arrears_model": ["arrears_probability"],
    "gl_code_suggestions": ["confidence", "suggested_gl_code"],
    "noi_forecast": ["forecast_noi"],
}


@pytest.fixture
def tables(spark, sample_dir):
    return dict(ParquetFolder(spark, sample_dir))


def corrupt_held_out_labels(tables, table: str, condition: str, **columns):
    """Return the tables with fake labels in the holdout rows, to test for label leakage."""
    overrides = {
        name: when(expr(condition), v).otherwise(col(name))
        for name, v in columns.items()
    }
    return {**tables, table: tables[table].withColumns(overrides)}


def assert_auc_and_calibration(
    predictions: list[tuple], model_dir, min_auc: float, max_bias: float
) -> None:
    positives, negatives = (
        np.array([p for y, p in predictions if y is label]) for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    labelled_count = len(positives) + len(negatives)
    assert labelled_count >= 1000 and auc >= min_auc
    assert (
        abs(positives.sum() + negatives.sum() - len(positives)) / labelled_count
        <= max_bias
    )
    (metrics,) = read_csv_rows(model_dir / "quality")
    assert float(metrics["auc"]) == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_models_score_every_row_of_messy_or_empty_input(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    result = discover_queries("models")[name](spark, data_dir)
    assert_matches_named_sql(result, name, data_dir, PREDICTION_COLUMNS[name])
    for prediction, *rest in result.select(*PREDICTION_COLUMNS[name]).collect():
        assert (
            math.isfinite(prediction)
            if name == "noi_forecast"
            else 0 <= prediction <= 1
        )
        assert None not in rest


def test_late_payment(spark, tables, tmp_path):
    def collect_probabilities(scored):
        return dict(values(scored, "invoice_id", "late_probability"))

    scored = late_payment.late_payment_model(tables, str(tmp_path / "a"))
    assert_auc_and_calibration(
        values(scored, "paid_late", "late_probability"), tmp_path / "a", 0.65, 0.05
    )

    features = late_payment.build_invoice_features(
        tables["vendor_invoices"].filter(HELD_OUT_INVOICES_FILTER)
    )
    rescored = late_payment.score_invoices(
        features, OutcomeModel.load(spark, str(tmp_path / "a"))
    )
    assert collect_probabilities(rescored) == collect_probabilities(scored)

    fake_labels = dict.fromkeys(
        ["approval_status", "late_payment_flag", "compliance_flag"], "1"
    )
    fake_labels["paid_date"] = "2030-01-01"
    corrupted_tables = corrupt_held_out_labels(
        tables, "vendor_invoices", HELD_OUT_INVOICES_FILTER, **fake_labels
    )
    corrupted_result = late_payment.late_payment_model(
        corrupted_tables, str(tmp_path / "b")
    )
    assert collect_probabilities(corrupted_result) == collect_probabilities(scored)


def test_single_class_training_data_still_yields_probability(spark, tmp_path):
    on_time = {
        "invoice_date": "2025-01-01",
        "due_date": "2025-02-01",
        "paid_date": "2025-01-20",
    }
    tables = portfolio(
        spark, vendor_invoices=[*[on_time] * 8, {"invoice_date": "2025-10-01"}]
    )
    scored = late_payment.late_payment_model(tables, str(tmp_path))
    assert values(scored, "late_probability") == [pytest.approx(0.1)]


def test_tenant_arrears(tables, tmp_path):
    scored = tenant_arrears.tenant_arrears_model(tables, str(tmp_path / "a"))
    assert_auc_and_calibration(
        values(scored, "owed", "arrears_probability"), tmp_path / "a", 0.8, 0.04
    )

    corrupted_tables = corrupt_held_out_labels(
        tables,
        "accounts_receivable",
        LAST_MONTH_FILTER,
        outstanding_balance=5,
        aging_bucket="90+",
    )
    corrupted_result = tenant_arrears.tenant_arrears_model(
        corrupted_tables, str(tmp_path / "b")
    )
    columns = ["tenant_id", "arrears_probability"]
    assert dict(values(corrupted_result, *columns)) == dict(values(scored, *columns))


def test_noi_forecast(tables, tmp_path):
    forecasts = forecast.noi_forecast(tables, str(tmp_path))
    rows = forecasts.dropna().collect()
    forecast_error = statistics.median(
        abs(r.forecast_noi - float(r.actual_noi)) for r in rows
    )
    budget_error = statistics.median(
        float(abs(r.budget_noi - r.actual_noi)) for r in rows
    )
    assert len(rows) >= 100 and forecast_error <= 0.75 * budget_error
    (metrics,) = read_csv_rows(tmp_path / "quality")
    assert float(metrics["forecast_median_error"]) == pytest.approx(
        forecast_error, rel=0.05
    )

    fake_actuals = dict.fromkeys(
        ["actual_income", "actual_expenses", "net_operating_income"], 1
    )
    corrupted_result = forecast.forecast_noi(
        corrupt_held_out_labels(
            tables, "monthly_financials", LAST_MONTH_FILTER, **fake_actuals
        )
    )
    columns = ["property_id", "forecast_noi"]
    assert dict(values(corrupted_result, *columns)) == dict(values(forecasts, *columns))


def test_gl_code_suggestions(tables, tmp_path):
    suggestions = gl_codes.gl_code_suggestions(tables, str(tmp_path / "a"))
    held_out = values(
        suggestions.filter("row_kind = 'holdout'"), "gl_code", "suggested_gl_code"
    )
    accuracy = statistics.mean(code == suggested for code, suggested in held_out)
    assert len(held_out) >= 1000 and accuracy >= 0.7
    (metrics,) = read_csv_rows(tmp_path / "a/quality")
    assert float(metrics["accuracy"]) == pytest.approx(accuracy)

    held_out_filter = f"{HELD_OUT_INVOICES_FILTER} AND gl_code IS NOT NULL"
    corrupted_tables = corrupt_held_out_labels(
        tables, "vendor_invoices", held_out_filter, gl_code="0"
    )
    corrupted_result = gl_codes.gl_code_suggestions(
        corrupted_tables, str(tmp_path / "b")
    )
    columns = ["invoice_id", "suggested_gl_code", "confidence"]
    assert sorted(values(corrupted_result, *columns)) == sorted(
        values(suggestions, *columns)
    )


def test_segments_recover_synthetic_clusters(spark):
    rng = random.Random(4)
    labels = ["Arrears", "Maintenance backlog", risk_segments.LOW_RISK_LABEL]
    expected_labels = {f"p{i}": labels[i % 3] for i in range(45)}

    def generate_rows(label: str, column: str, risky_value, normal_value) -> list[dict]:
        return [
            {
                "property_id": property_id,
                column: risky_value if rng.random() < rate else normal_value,
            }
            for property_id, expected_label in expected_labels.items()
            for rate in [0.7 if expected_label == label else 0.05] * 30
        ]

    tables = portfolio(
        spark,
        base_properties=[
            {"property_id": property_id} for property_id in expected_labels
        ],
        accounts_receivable=generate_rows(labels[0], "outstanding_balance", 9, 0),
        work_orders=generate_rows(labels[1], "status", "Open", "Closed"),
    )
    segments = risk_segments.property_risk_segments(tables, segments=3)
    assert dict(values(segments, "property_id", "segment_label")) == expected_labels
    assert set(values(segments.filter("segment_no = 3"), "segment_label")) == {
        risk_segments.LOW_RISK_LABEL
    }


def test_segments_cover_all_properties_and_are_independent_of_row_order(
    spark, data_dir
):
    tables = ParquetFolder(spark, data_dir)
    shuffled = {name: table.repartition(3) for name, table in tables.items()}
    first = sorted(risk_segments.property_risk_segments(tables).collect())
    second = sorted(risk_segments.property_risk_segments(shuffled).collect())
    property_ids = sorted(
        row["property_id"] for row in read_rows(data_dir, "base_properties")
    )
    assert [row.property_id for row in first] == property_ids
    assert first == second and not any(None in row for row in first)


def test_single_property_yields_single_segment(spark):
    segments = risk_segments.property_risk_segments(
        portfolio(spark, base_properties=[{}])
    )
    assert values(segments, "segment_no", "segment_label") == [
        (1, risk_segments.LOW_RISK_LABEL)
    ]


def test_segments_are_independent_of_parallelism(spark, tables, monkeypatch):
    def compute_segments(parallelism: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        conf = {
            "spark.sql.shuffle.partitions": parallelism,
            "spark.sql.files.minPartitionNum": parallelism,
        }
        with spark_settings(spark, conf | {"spark.sql.adaptive.enabled": False}):
            repartitioned = {
                name: table.repartition(parallelism) for name, table in tables.items()
            }
            return sorted(risk_segments.property_risk_segments(repartitioned).collect())

    assert compute_segments(1) == compute_segments(7)
