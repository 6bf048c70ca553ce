"""Tests status changes against the reference SQL, run with and without the latest month."""

import duckdb

from brickledger.plain_sql import load_statement
from brickledger.reporting.queries import status_changes_since_last_month
from brickledger.reporting.status_changes import STATUS_SPECS
from brickledger.sources.schemas import SOURCE_SCHEMAS
from tests.support import assert_same_rows, run_sql


def test_status_changes_match_diff_of_reference_sql_runs(spark, sample_dir, tmp_path):
    recent_date_pattern = r"2025-12-(0[1-9]|[12]\d|3[01])|2026-\d\d-\d\d"
    for name, schema in SOURCE_SCHEMAS.items():
        table = duckdb.read_parquet(f"{sample_dir}/{name}.parquet")
        for date_column in {"month", "invoice_date", "opened_date"}.intersection(
            schema.names
        ):
            table = table.filter(
                f"regexp_full_match({date_column}::TEXT, '{recent_date_pattern}') IS NOT TRUE"
            )
        table.write_parquet(str(tmp_path / f"{name}.parquet"))

    def get_worst_statuses(data_dir: str) -> dict:
        status_by_key = {}
        for name, (
            status_column,
            severity_order,
            subject_column,
            detail_column,
        ) in STATUS_SPECS.items():
            result = run_sql(data_dir, load_statement(name))
            rows = result.project(
                f"{subject_column}, {detail_column or 'NULL'}, {status_column}"
            ).fetchall()
            rows.sort(key=lambda row: severity_order.index(row[2]))
            status_by_key |= {(name, *row[:2]): row[2] for row in rows}
        return status_by_key

    previous = get_worst_statuses(str(tmp_path))
    current = get_worst_statuses(sample_dir)
    pairs = [(*key, previous.get(key), current.get(key)) for key in previous | current]
    changes_df = status_changes_since_last_month(spark, sample_dir).drop(
        "status_change"
    )
    assert_same_rows(
        changes_df.collect(), [pair for pair in pairs if pair[-2] != pair[-1]]
    )
