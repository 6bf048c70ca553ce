"""Test that metrics shared between queries reconcile, even on dirty data."""

from collections import Counter
from functools import partial

import pytest

from brickledger.catalog import discover_queries
from brickledger.quality.rules import DUPLICATE_FLAG_CHECK
from brickledger.session import run_concurrently
from tests.support import assert_same_rows

COMPARED_QUERIES = (
    "ar_aging budget_variance client_monthly_report duplicate_invoice_review invoice_exceptions"
    " invoice_exception_queue null_profile orphan_keys overdue_work_order_detail property_trends"
    " report_coverage rule_violation_rows table_profile tenant_worst_aging validate_sources"
    " validation_summary work_order_backlog"
).split()


@pytest.fixture(scope="module")
def rows(spark, messy_dir) -> dict[str, list]:
    def run_query(name: str) -> list:
        return discover_queries()[name](spark, messy_dir).collect()

    return run_concurrently(
        spark, {name: partial(run_query, name) for name in COMPARED_QUERIES}
    )


@pytest.fixture(scope="module")
def failures(rows) -> Counter:
    return sum_by_keys(rows["validate_sources"], "failures", "area", "check_name")


def sum_by_keys(rows: list, measure: str | None, *keys: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[tuple(row[key] for key in keys)] += (row[measure] or 0) if measure else 1
    return +sums


def test_detail_row_counts_match_summary_counts(rows):
    exceptions = sum_by_keys(
        rows["invoice_exceptions"], "exception_invoice_count", "vendor_id"
    )
    assert (
        exceptions
        and sum_by_keys(rows["invoice_exception_queue"], None, "vendor_id")
        == exceptions
    )
    overdue = sum_by_keys(
        rows["work_order_backlog"], "overdue_active_backlog_count", "property_id"
    )
    assert (
        overdue
        and sum_by_keys(rows["overdue_work_order_detail"], None, "property_id")
        == overdue
    )


def test_still_billed_accounts_match_aging_report(rows):
    billed = {row[:2] for row in rows["tenant_worst_aging"] if row.still_billed}
    assert (
        billed
        == {(row.property_id, row.tenant_id) for row in rows["ar_aging"]}
        != set()
    )


def test_latest_trends_match_budget_report(rows):
    report = rows["budget_variance"]
    latest = [
        row for row in rows["property_trends"] if row.month == report[0].latest_month
    ]
    assert_same_rows(
        [(row.property_id, row.noi_change, row.ebitda_change) for row in latest],
        [
            (row.property_id, row.latest_noi_change, row.latest_ebitda_change)
            for row in report
        ],
    )


@pytest.mark.parametrize(
    "table, count",
    [
        ("vendor_invoices", "invoice_count"),
        ("work_orders", "work_order_count"),
        ("compliance_reviews", "compliance_review_count"),
    ],
)
def test_coverage_in_both_reports_matches_client_report_totals(rows, table, count):
    coverage = sum_by_keys(
        rows["report_coverage"], "row_count", "table_name", "outcome"
    )
    assert (
        coverage[table, "in both reports"]
        == sum_by_keys(rows["client_monthly_report"], count)[()]
        > 0
    )


def test_violating_row_counts_match_check_failure_counts(rows, failures):
    violations = sum_by_keys(
        rows["rule_violation_rows"], "violating_rows", "area", "check_name"
    )
    assert violations and violations == {check: failures[check] for check in violations}
    orphans = sum_by_keys(rows["orphan_keys"], None, "table_name", "column_name")
    assert {(t, f"foreign key {c} -> {c}"): n for (t, c), n in orphans.items()} == {
        check: n for check, n in failures.items() if check[1].startswith("foreign key")
    }
    mismatches = sum(
        row.verdict.endswith("only") for row in rows["duplicate_invoice_review"]
    )
    assert mismatches == failures["vendor_invoices", DUPLICATE_FLAG_CHECK] > 0


def test_profile_and_validation_totals_reconcile(rows):
    missing_counts = sum_by_keys(rows["null_profile"], "missing_rows", "table_name")
    assert missing_counts == sum_by_keys(
        rows["table_profile"], "missing_cells", "table_name"
    )
    assert sum(sum(row[1:]) for row in rows["validation_summary"]) == len(
        rows["validate_sources"]
    )
