"""Tests that validation passes valid data and reports invalid data without raising."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from brickledger.plans.validation import validate
from brickledger.quality.expectations import Expectations
from brickledger.quality.foreign_keys import check_foreign_keys
from brickledger.quality.reconciliation import reconciliation_differences
from brickledger.sources.parquet import read_with_inferred_schema
from brickledger.sources.schemas import DATE, INT, SOURCE_SPECS, TEXT
from tests.messy_data import HEADER
from tests.support import portfolio, read_csv_rows, values

MARCH = date(2031, 3, 1)
SINGLE_ROW_EXPECTATIONS = Expectations(
    row_counts=dict.fromkeys([*SOURCE_SPECS, "comparable_rentals"], 1),
    first_month=MARCH,
    last_month=MARCH,
)


def get_valid_value(spec, field):
    if field.name in spec.date_columns:
        return {DATE: MARCH, TEXT: str(MARCH), INT: MARCH.year}[field.dataType]
    overrides = {"status": "Closed", "invoice_count": 1, "work_order_count": 1}
    return overrides.get(field.name, "x" if field.dataType == TEXT else 0)


@pytest.fixture
def sound_tables(spark):
    rows = {
        name: [{field.name: get_valid_value(spec, field) for field in spec.schema}]
        for name, spec in SOURCE_SPECS.items()
    }
    lines = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, ",".join(["2024"] * 12)], 1)
    ]
    return portfolio(spark, **rows, comparable_rental_lines=lines)


def test_valid_tables_pass_all_checks(sound_tables, tmp_path):
    report = validate(sound_tables, SINGLE_ROW_EXPECTATIONS)
    report.save(str(tmp_path))
    outputs = {folder.name: read_csv_rows(folder) for folder in tmp_path.iterdir()}
    assert {row["status"] for row in outputs["checks"]} == {"PASS"}
    assert "2031 month coverage" in {row["check_name"] for row in outputs["checks"]}
    assert {name: len(rows) for name, rows in outputs.items()} == {
        "checks": 126,
        "validation_summary": 13,
        "validation_exceptions": 0,
        "table_profile": 12,
        "null_profile": 0,
        "reconciliation": 19,
    }


def test_reports_missing_tables_and_schema_mismatches_and_skips_dependent_checks(
    spark, sound_tables
):
    tables = dict(sound_tables, scribbles=spark.range(1))
    del tables["tenants"]
    tables["vendor_invoices"] = tables["vendor_invoices"].drop(
        "invoice_id", "invoice_amount"
    )
    first, second, *rest = tables["vendor_master"].columns
    tables["vendor_master"] = tables["vendor_master"].select(
        second, first, *rest, lit(1)
    )

    report = validate(tables, SINGLE_ROW_EXPECTATIONS)
    assert values(report.exceptions, "area", "check_name", "status", "failures") == [
        ("inventory", "expected CSV files present", "FAIL", 1),
        ("vendor_invoices", "column order and names", "FAIL", 17),
        ("vendor_master", "column order and names", "FAIL", 3),
        ("inventory", "no unexpected CSV files", "WARN", 1),
    ]
    assert report.exceptions.first().detail == "missing tables: tenants"
    check_names = " ".join(values(report.checks, "check_name"))
    assert not any(
        word in check_names
        for word in ("tenant_id", "invoice_id", "reconcile", "triplets")
    )
    assert "late_payment_flag" in check_names and report.reconciliation is None


def test_validates_single_table(sound_tables):
    vendors_df = sound_tables["vendor_master"]
    expectations = replace(SINGLE_ROW_EXPECTATIONS, row_counts={})
    report = validate({"vendor_master": vendors_df.union(vendors_df)}, expectations)
    assert values(report.exceptions, "check_name", "failures") == [
        ("expected CSV files present", 11),
        ("duplicate full rows", 1),
        ("primary key vendor_id", 1),
    ]


def test_check_details_list_null_count_per_column(spark, messy_dir):
    report = validate(read_with_inferred_schema(spark, messy_dir))
    checks = report.checks.collect()
    assert all(check.detail for check in checks)
    for table, column, null_count, _ in report.null_profile.collect():
        assert any(
            f" {column}: {null_count}" in c.detail for c in checks if c.area == table
        )


def test_orphan_sample_is_limited_to_first_ten_keys(spark):
    tenants = [{"property_id": f"p{i}"} for i in [*range(11), 3]] + [{}]
    checks_df = check_foreign_keys(portfolio(spark, tenants=tenants))
    (failed_check,) = checks_df.filter("failures > 0").collect()
    assert (failed_check.failures, failed_check.orphan_sample) == (
        11,
        "p0,p1,p10,p2,p3,p4,p5,p6,p7,p8",
    )


def test_reconciliation_passes_when_difference_equals_tolerance(spark):
    month = {"month": MARCH}
    tables = portfolio(
        spark,
        monthly_financials=[
            {**month, "occupancy_rate": rate} for rate in (0.9, 0.91, 0.935)
        ],
        accounts_receivable=[month],
        vendor_invoices=[{"invoice_date": str(MARCH), "invoice_amount": 0.1}] * 3,
        work_orders=[{"opened_date": str(MARCH)}],
        monthly_control_totals=[
            {
                **month,
                "avg_occupancy": 0.92,
                "invoice_amount": 0.55,
                "avg_estimated_cost": 9,
            },
            {**month, "avg_occupancy": 0.920001, "invoice_amount": 0.56},
        ],
    )
    failed_df = reconciliation_differences(tables).filter("failed")
    assert sorted(values(failed_df, "stored_value")) == [0.56, 0.920001]
