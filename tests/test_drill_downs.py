"""Tests for the drill-down and completeness queries, using hand-computed expected rows."""

from datetime import date

import pytest

from brickledger.analyses import (
    budget,
    compliance,
    duplicates,
    invoices,
    leasing,
    maintenance,
    market,
    monthly,
    operations,
    receivables,
)
from brickledger.quality import completeness, rules
from brickledger.reporting import narrative
from brickledger.reporting.status_changes import detect_status_changes
from tests.messy_data import HEADER
from tests.support import assert_same_rows, portfolio, make_rows, values

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
DIMENSIONS = {
    "base_properties": make_rows(
        "property_id address property_manager_id client_account_id",
        ("p1", "1 Quay", "m1", "c1"),
        ("p2", "2 Quay", "gone", "c2"),
    ),
    "property_managers": make_rows(
        "property_manager_id property_manager_name", ("m1", "Ada")
    ),
    "tenants": make_rows("tenant_id tenant_name", ("t1", "Tea"), ("t2", "Toys")),
    "vendor_master": make_rows(
        "vendor_id vendor_name default_invoice_category", ("v1", "Vex", "Gas")
    ),
}


@pytest.fixture
def given(spark):
    return lambda **fact_tables: portfolio(spark, **DIMENSIONS | fact_tables)


@pytest.fixture
def one_client_skips_february(given):
    return given(
        monthly_financials=make_rows(
            "property_id month net_operating_income",
            ("p1", JAN, 5),
            ("p2", JAN, 7),
            ("p2", FEB, 9),
        ),
        vendor_invoices=make_rows(
            "property_id invoice_date invoice_amount",
            ("p1", "2025-01-05", 1),
            ("p1", "2025-02-05", 2),
            ("p2", "2025-02-05", 4),
            ("p9", "2025-02-05", 8),
            ("p2", "2025-03-05", 16),
            ("p2", "TBD", 32),
        ),
    )


def test_client_report_only_includes_months_with_client_financials(
    one_client_skips_february,
):
    report = monthly.client_monthly_report(one_client_skips_february)
    assert_same_rows(
        values(report, "client_account_id", "month", "portfolio_noi", "invoice_amount"),
        [("c1", JAN, 5, 1), ("c2", JAN, 7, None), ("c2", FEB, 9, 4)],
    )
    coverage = completeness.report_coverage(one_client_skips_february)
    assert dict(
        values(coverage.filter("table_name = 'vendor_invoices'"), "outcome", "amount")
    ) == {
        "in both reports": 1 + 4,
        "portfolio report only: client has no financials that month": 2,
        "portfolio report only: unknown property": 8,
        "in no report: month without financials": 16,
        "in no report: no valid date": 32,
    }


def test_client_summary_title_includes_client_id(one_client_skips_february):
    report = monthly.client_monthly_report(one_client_skips_february)
    summaries = narrative.monthly_summaries(
        report, scope=["client_account_id"], latest_only=True
    )
    first, second = sorted(values(summaries, "markdown"))
    assert (
        first.startswith("# Portfolio summary of c1 for January 2025")
        and "$5 of NOI" in first
    )
    assert second.startswith("# Portfolio summary of c2 for February 2025")


def test_gap_detection_stops_at_last_loaded_month(given):
    months = [date(2025, month, 1) for month in range(1, 7)]
    lease = ("t1", "2025-01-15", "2026-12-31", 100)
    bills = zip(
        [months[1], months[3], months[3], months[4], months[5]],
        [100, 100, 100, 90, 100],
    )
    tables = given(
        tenants=make_rows(
            "tenant_id lease_start_date lease_end_date monthly_rent", lease
        ),
        accounts_receivable=make_rows(
            "tenant_id month billed_rent", *[("t1", *b) for b in bills]
        ),
        monthly_financials=make_rows(
            "property_id month",
            *[("p1", m) for m in months],
            *[("p2", m) for m in months[1:5]],
        ),
    )
    assert_same_rows(
        values(leasing.rent_billing_gaps(tables), "month", "shortfall", "finding"),
        [
            (months[2], 100, "not billed"),
            (months[3], -100, "billed more than once"),
            (months[4], 10, "billed another amount"),
        ],
    )
    gaps = completeness.financial_reporting_gaps(tables)
    assert gaps.collect() == [("p2", None, 4, "2025-01,2025-06")]


def test_variance_shares_are_relative_to_monthly_total(given):
    financials = make_rows(
        "property_id month income_variance expense_variance",
        *[
            ("p1", JAN, -30, 0),
            ("p1", JAN, -20, 5),
            ("p2", JAN, -10, -4),
            ("p9", JAN, -40, None),
        ],
    )
    assert_same_rows(
        budget.variance_drivers(given(monthly_financials=financials), k=2).collect(),
        [
            (JAN, "income shortfall", 1, "p1", "1 Quay", "Ada", 50, 0.5, 0.5),
            (JAN, "income shortfall", 2, "p9", None, None, 40, 0.4, 0.9),
            (JAN, "expense overrun", 1, "p1", "1 Quay", "Ada", 5, 1.0, 1.0),
        ],
    )


def test_worst_aging_keeps_former_tenants_and_aging_matrix_uses_latest_month(given):
    tables = given(
        accounts_receivable=make_rows(
            "property_id tenant_id month outstanding_balance aging_bucket collection_priority",
            ("p2", "t1", JAN, 9, "90+", "Low"),
            ("p1", "t1", JAN, 1, "31-60", "High"),
            ("p1", "t1", FEB, 5, "1-30", "Critical"),
            ("p1", "t2", FEB, 7, "current", None),
            ("p1", "t2", FEB, -2, "Current", None),
            ("p1", "t9", FEB, 99, "90+", "High"),
        )
    )
    assert_same_rows(
        receivables.tenant_worst_aging(tables).collect(),
        [
            ("p2", "t1", 5, 1, 9, JAN, False),
            ("p1", "t1", 3, 4, 6, FEB, True),
            ("p1", "t2", 1, 0, 5, FEB, True),
        ],
    )
    matrix = receivables.property_aging_matrix(tables)
    assert matrix.collect() == [("p1", -2, 5, 0, 0, 0, 7, 10, 2, "t1", 5)]


def test_invoice_exception_queue_and_category_totals(given):
    tables = given(
        vendor_invoices=make_rows(
            "property_id vendor_id invoice_category invoice_date invoice_amount"
            " late_payment_flag approval_status",
            ("p1", "v1", "Gas", "2025-01-05", 10, "YES", "Pending"),
            ("p1", "v1", "Gas", "2025-01-06", 20, " true", "pending"),
            (None, "v9", "Gas", "2025-02-30", 40, None, "Rejected"),
        )
    )
    columns = [
        "property_manager_name",
        "default_invoice_category",
        "invoice_date",
        "reason_count",
    ]
    assert_same_rows(
        values(invoices.invoice_exception_queue(tables), *columns),
        [("Ada", "Gas", date(2025, 1, 5), 2), (None, None, None, 1)],
    )
    assert_same_rows(
        invoices.invoice_category_exceptions(tables).collect(),
        [
            ("category_month", "Gas", JAN, 2, 1, 50.0, 10, 1),
            ("category_month", "Gas", None, 1, 1, 100.0, 40, 1),
            ("month", None, JAN, 2, 1, 50.0, 10, 1),
            ("month", None, None, 1, 1, 100.0, 40, 1),
            ("category", "Gas", None, 3, 2, 66.7, 50, 2),
            ("total", None, None, 3, 2, 66.7, 50, 2),
        ],
    )


def test_vendor_scorecard_and_name_variants(given):
    tables = given(
        vendor_invoices=make_rows(
            "vendor_id vendor_name property_id invoice_amount invoice_date paid_date",
            ("v1", "Vex", "p1", 10, "2025-01-10", "2025-01-08"),
            ("v1", "VEX.", "p1", None, "2025-01-10", "2025-01-15"),
            ("v1", "Vexing", None, 5, "2025-01-10", "TBD"),
        ),
        work_orders=make_rows(
            "vendor_id vendor_name property_id status days_to_close overdue_flag",
            ("v1", "VEX.", "p2", "Closed", 3, "1"),
            ("v9", "Other", "p2", "Open", 8, "no"),
        ),
    )
    assert_same_rows(
        invoices.vendor_scorecard(tables).collect(),
        [
            ("v1", "Vex", 3, 15, 0, 1.5, 1, 1, 3.0, 2),
            ("v9", None, 0, 0, 0, None, 1, 0, None, 1),
        ],
    )
    assert_same_rows(
        completeness.vendor_name_variants(tables).collect(),
        [("v1", "VEX.", 1, 1, "Vex", True), ("v1", "Vexing", 1, 0, "Vex", False)],
    )


def test_duplicate_invoice_review_and_rule_violations(given):
    tables = given(
        vendor_invoices=make_rows(
            "invoice_id invoice_number potential_duplicate_invoice_flag gl_code",
            *[
                ("a", None, "True", "g"),
                ("b", None, "False", "g"),
                ("b", None, "False", "g"),
            ],
            *[("c", "7", "True", "g"), ("d", "8", None, None)],
        )
    )
    review = duplicates.duplicate_invoice_review(tables)
    assert_same_rows(
        values(review, "invoice_id", "group_size", "distinct_invoice_ids", "verdict"),
        [("a", 3, 2, "flagged and repeated"), ("c", 1, 1, "flagged only")]
        + [("b", 3, 2, "repeated only")] * 2,
    )
    assert_same_rows(
        rules.rule_violation_rows(tables).drop("area").collect(),
        [
            (rules.DUPLICATE_FLAG_CHECK, "b", "WARN", 2),
            (rules.DUPLICATE_FLAG_CHECK, "c", "WARN", 1),
            ("missing_gl_code_flag matches null gl_code", "d", "FAIL", 1),
        ],
    )


def test_overdue_work_orders_month_end_backlog_and_sla_attainment(given):
    tables = given(
        work_orders=make_rows(
            "work_order_id property_id tenant_id status overdue_flag priority opened_date"
            " closed_date sla_days days_to_close",
            ("a", "p1", "t1", "Open", "true", "High", "2025-01-29", None, 3, None),
            (
                "a",
                "p1",
                "t1",
                "Closed",
                "true",
                "High",
                "2025-01-29",
                "2025-03-31",
                3,
                61,
            ),
            (
                "b",
                "p2",
                None,
                "In Progress",
                "1",
                "urgent",
                "2025-12-01",
                None,
                None,
                None,
            ),
            ("c", "p1", None, "Closed", "false", "High", "TBD", None, 3, 3),
            ("d", "p9", None, "Open", "true", "Low", "2025-01-01", None, 14, None),
        )
    )
    columns = [
        "work_order_id",
        "property_manager_name",
        "tenant_name",
        "tenant_impacting",
    ]
    assert_same_rows(
        values(
            maintenance.overdue_work_order_detail(tables), *columns, "priority_rank"
        ),
        [("a", "Ada", "Tea", True, 3), ("b", None, None, False, 0)],
    )
    assert_same_rows(
        maintenance.month_end_backlog(tables).collect(),
        [
            ("p1", date(2025, 1, 31), 1, 0, 2),
            ("p1", date(2025, 2, 28), 1, 1, 30),
            ("p2", date(2025, 12, 31), 1, 0, 30),
        ],
    )
    assert maintenance.sla_attainment(tables).collect() == [
        ("Ada", "High", 2, 1, 0.5, 58)
    ]


def test_open_findings_by_severity(given):
    reviews = make_rows(
        "property_id month severity status",
        *[("p1", FEB, "High", "Open"), ("p1", None, "high", "In Review")],
        *[
            ("p1", JAN, "Low", "Resolved"),
            ("p1", JAN, "Low", None),
            ("p2", MAR, "Low", "Open"),
        ],
    )
    assert_same_rows(
        compliance.findings_by_severity(given(compliance_reviews=reviews)).collect(),
        [("Ada", None, 2, 1, 0, 0, 1, 1, FEB), (None, None, 1, 0, 0, 1, 0, 1, MAR)],
    )


def test_lease_expiry_exposure_and_win_rates(given):
    tables = given(
        tenants=make_rows(
            "tenant_id property_id lease_end_date monthly_rent",
            *[("t1", "p1", "2026-03-31", 100), ("t2", "p1", "2026-03-01", 40)],
            ("t3", "p1", "2025-03-01", 7),
        ),
        accounts_receivable=make_rows(
            "property_id tenant_id month aging_bucket", *[("p2", "t1", JAN, "90+")] * 2
        ),
        leasing_opportunities=make_rows(
            "property_id expected_lease_start stage expected_monthly_rent weighted_monthly_rent",
            ("p1", "2026-03-15", "Closed Won", 150, 150),
            ("p1", "2026-03-15", "Tour", 50, 10),
            *[("p1", "soon", "Closed Lost", 80, 0)] * 3,
        ),
    )
    exposure = leasing.lease_expiry_exposure(tables)
    assert exposure.collect() == [("p1", date(2026, 3, 1), 2, 140, 100, 2, 160, -20)]
    assert leasing.leasing_win_rates(tables).collect() == [
        ("Ada", None, 1, 10, 1, 150, 3, 0.25)
    ]


def test_benchmarks_property_against_comparables(spark):
    def make_line(lot: str, income: int, year: int = 2024) -> str:
        return f"{lot},x,Quay,R4,1,1990,100,{income},1,1,1,{year}"

    lines = [
        HEADER,
        make_line("a", 1000),
        make_line("a", 1000),
        make_line("b", 3000),
        make_line("c", 9000, 2023),
    ]
    tables = portfolio(
        spark,
        base_properties=make_rows(
            "property_id neighborhood building_classification source_report_year gross_sqft"
            " base_estimated_gross_income",
            *[("p1", "Quay", "R4", 2024, 8, 240.04), ("p2", None, "R4", 2024, 0, 5)],
        ),
        comparable_rental_lines=make_rows(
            "file_name line_no line_text",
            *[("f", *numbered) for numbered in enumerate(lines, 1)],
        ),
    )
    assert_same_rows(
        market.comparable_benchmark(tables).collect(),
        [("p1", 30.01, 2, 20.0, 1.0), ("p2", None, 0, None, None)],
    )


def test_aggregates_fact_tables_by_property_and_month(given):
    tables = given(
        monthly_financials=make_rows(
            "property_id month expense_variance occupancy_rate",
            *[("p1", JAN, 3, 0.9), ("p1", JAN, 4, 0.9001), ("p1", FEB, None, None)],
        ),
        accounts_receivable=make_rows(
            "property_id month outstanding_balance", ("p1", JAN, 6)
        ),
        vendor_invoices=make_rows(
            "property_id invoice_date invoice_category invoice_amount",
            *[
                ("p1", "2025-01-09", category, 5)
                for category in ("Water", "Gas", None, None)
            ],
        ),
        work_orders=make_rows(
            "property_id opened_date overdue_flag", ("p1", "2025-01-31", "Yes")
        ),
        compliance_reviews=make_rows("property_id month status", ("p1", MAR, "Open")),
    )
    assert_same_rows(
        operations.property_month_operations(tables).collect(),
        [("p1", JAN, 7, 0.9001, 6, 4, 20, "Gas", 1, 1, 0)]
        + [("p1", FEB, 0, None, 0, 0, 0, None, 0, 0, 0)],
    )


def test_detects_status_changes_in_latest_month(given):
    tables = given(
        monthly_financials=make_rows(
            "property_id month expense_variance",
            ("p1", JAN, 5),
            ("p1", FEB, -9),
            ("p2", JAN, 0),
        ),
        accounts_receivable=make_rows(
            "property_id tenant_id month aging_bucket",
            *[
                ("p1", tenant, month, "Current")
                for tenant in ("t1", "t2")
                for month in (JAN, FEB)
            ],
            ("p1", "t1", FEB, "90+"),
        ),
        vendor_invoices=make_rows(
            "vendor_id invoice_date", (None, "2025-03-01"), ("v1", "TBD")
        ),
    )
    needs_review = budget.NEEDS_REVIEW_STATUS
    within_range = budget.WITHIN_RANGE_STATUS
    assert_same_rows(
        detect_status_changes(tables).collect(),
        [
            ("budget_variance", "p1", None, needs_review, within_range, "better"),
            ("budget_variance", "p2", None, within_range, None, "gone"),
            ("ar_aging", "p1", "t1", "Current", "Critical AR risk", "worse"),
            (
                "invoice_exceptions",
                None,
                None,
                None,
                "Low vendor exception workload",
                "new",
            ),
        ],
    )
