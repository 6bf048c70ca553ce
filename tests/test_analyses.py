"""Test the business rules of the six analyses on inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from brickledger.analyses import queries
from brickledger.analyses.budget import (
    NEEDS_REVIEW_STATUS,
    WITHIN_RANGE_STATUS,
    budget_variance,
)
from brickledger.analyses.compliance import open_findings
from brickledger.analyses.duplicates import duplicate_invoice_clusters
from brickledger.analyses.invoices import invoice_exceptions
from brickledger.analyses.maintenance import work_order_backlog
from brickledger.analyses.monthly import monthly_management_report
from brickledger.analyses.receivables import RISK_STATUSES, ar_aging
from brickledger.analyses.results import ANALYSES
from brickledger.analyses.roll_rates import aging_projection, ar_roll_rates
from brickledger.policy import DEFAULT_THRESHOLDS, SEVERITIES, Thresholds
from brickledger.sources.saved_results import SAVED_RESULTS
from tests.support import portfolio, sort_rows, values

JAN, FEB, MAR, APR = (f"2025-0{month}-01" for month in range(1, 5))


def properties(*ids: str) -> list[dict]:
    return [{"property_id": property_id} for property_id in ids]


def test_budget_trend_compares_latest_portfolio_month_to_previous_row(spark):
    def make_row(property_id, month, noi, **extra):
        return {
            "property_id": property_id,
            "month": month,
            "net_operating_income": noi,
            **extra,
        }

    tables = portfolio(
        spark,
        base_properties=properties("gap", "new", "sold", "restated", "overspent"),
        monthly_financials=[
            *[make_row("gap", JAN, 10), make_row("gap", MAR, 9)],
            make_row("new", MAR, 5),
            make_row("sold", FEB, 5),
            *[
                make_row("restated", FEB, 1),
                make_row("restated", MAR, 3),
                make_row("restated", MAR, 2),
            ],
            make_row("overspent", MAR, 5, expense_variance=0.01),
            make_row("unknown", MAR, 5),
        ],
    )
    columns = [
        "property_id",
        "prior_month_noi",
        "noi_trend_status",
        "budget_variance_priority",
    ]
    assert sorted(values(budget_variance(tables), *columns, "months_reported")) == [
        ("gap", 10, "Declining NOI", NEEDS_REVIEW_STATUS, 2),
        ("new", None, "Flat NOI", WITHIN_RANGE_STATUS, 1),
        ("overspent", None, "Flat NOI", NEEDS_REVIEW_STATUS, 1),
        ("restated", 1, "Improving NOI", WITHIN_RANGE_STATUS, 2),
        ("restated", 3, "Declining NOI", NEEDS_REVIEW_STATUS, 2),
    ]


def test_row_with_null_property_id_can_set_latest_month(spark):
    financials = [{"property_id": "p", "month": JAN}, {"month": FEB}]
    tables = portfolio(
        spark, base_properties=properties("p"), monthly_financials=financials
    )
    assert budget_variance(tables).isEmpty()


def test_collection_risk(spark):
    unpaid = {"outstanding_balance": 0.01}
    urgent = {"collection_priority": "High"}
    histories = {
        "paid up": ("Current", {APR: {"outstanding_balance": 0}}),
        "overpaid": ("Current", {APR: {"outstanding_balance": -5}}),
        "owed twice": ("Monitor", {MAR: unpaid, APR: unpaid}),
        "owed thrice": (
            "High AR risk",
            {JAN: unpaid, FEB: unpaid, MAR: unpaid, APR: {}},
        ),
        "urgent now": ("High AR risk", {MAR: urgent, APR: urgent}),
        "urgent twice": ("Current", {JAN: urgent, FEB: urgent, APR: {}}),
        "urgent thrice": (
            "Critical AR risk",
            {JAN: urgent, FEB: urgent, MAR: urgent, APR: {}},
        ),
        "oldest bucket": ("Critical AR risk", {APR: {"aging_bucket": "90+"}}),
        "critical now": (
            "Critical AR risk",
            {APR: {"collection_priority": "Critical"}},
        ),
    }
    tables = portfolio(
        spark,
        base_properties=properties("p"),
        tenants=[
            {"tenant_id": tenant, "property_id": "elsewhere"} for tenant in histories
        ],
        accounts_receivable=[
            {"property_id": "p", "tenant_id": tenant, "month": month, **bill}
            for tenant, (_, bills) in histories.items()
            for month, bill in bills.items()
        ],
    )
    expected = {tenant: status for tenant, (status, _) in histories.items()}
    assert dict(values(ar_aging(tables), "tenant_id", "ar_risk_status")) == expected
    stricter_df = ar_aging(tables, Thresholds(tenant_months_owing=2))
    assert (
        dict(values(stricter_df, "tenant_id", "ar_risk_status"))["owed twice"]
        == "High AR risk"
    )


def test_vendor_exception_status_uses_unrounded_rate(spark):
    cases = {
        (24, 100): "Low",
        (25, 100): "Moderate",
        (99, 400): "Moderate",
        (100, 400): "High",
        (3, 10): "High",
        (80, 267): "Moderate",
    }
    invoices = [
        {
            "vendor_id": f"{exceptions}/{total}",
            "late_payment_flag": str(number < exceptions),
        }
        for exceptions, total in cases
        for number in range(total)
    ]
    vendors = invoice_exceptions(portfolio(spark, vendor_invoices=invoices)).collect()
    actual = {(v.exception_invoice_count, v.invoice_count): v for v in vendors}
    assert {
        case: v.vendor_exception_status.split()[0] for case, v in actual.items()
    } == cases
    assert actual[80, 267].exception_rate_pct == Decimal("30.0")


def test_backlog_status(spark):
    closed = {"status": "Closed"}
    active = {"status": "Open"}
    cases = {
        "closed critical": ("Immediate", [{**closed, "priority": "Critical"}]),
        "overdue active": ("Immediate", [{**active, "overdue_flag": "yes"}]),
        "overdue closed": ("No", [{**closed, "overdue_flag": "yes"}]),
        "no status": ("No", [{"overdue_flag": "yes"}]),
        "nine active": ("Routine", [active] * 9),
        "ten active": ("Elevated", [active] * 10),
        "four high": ("No", [{**closed, "priority": "High"}] * 4),
        "five high": ("Elevated", [{**closed, "priority": "High"}] * 5),
    }
    work_orders = [
        {"property_id": name, **order}
        for name, (_, orders) in cases.items()
        for order in orders
    ]
    tables = portfolio(
        spark, base_properties=properties(*cases), work_orders=work_orders
    )
    statuses = dict(values(work_order_backlog(tables), "property_id", "backlog_status"))
    assert {name: status.split()[0] for name, status in statuses.items()} == {
        name: expected for name, (expected, _) in cases.items()
    }


def test_manager_finding_count_groups_by_name_and_is_null_for_unknown_manager(spark):
    tables = portfolio(
        spark,
        property_managers=[
            {"property_manager_id": manager, "property_manager_name": "Kim"}
            for manager in "12"
        ],
        base_properties=[{"property_id": n, "property_manager_id": n} for n in "123"],
        compliance_reviews=[
            {"property_id": "1", "severity": "High", "status": "Open"},
            {"property_id": "1", "severity": "High", "status": "resolved"},
            {"property_id": "2", "severity": "Low", "status": "Open"},
            {"property_id": "3", "status": "In Review"},
            {"property_id": "3", "status": "Resolved"},
            {"property_id": "3"},
        ],
    )
    columns = ["manager_open_finding_count", "property_open_finding_count"]
    findings_df = open_findings(tables).orderBy("review_id")
    assert values(findings_df, *columns, "recommended_follow_up_priority") == [
        (3, 2, "Immediate action"),
        (3, 2, "High priority follow-up"),
        (3, 1, "Open item follow-up"),
        (None, 1, "Continue review"),
    ]


def test_management_focus_uses_first_matching_rule(spark):
    def month_start(month: int) -> str:
        return f"2025-0{month}-01"

    exception_counts = {3: 200, 4: 199, 5: 199}
    overdue_counts = {3: 50, 4: 50, 5: 49}
    tables = portfolio(
        spark,
        monthly_financials=[
            {"month": month_start(m), "income_variance": m - 6} for m in range(1, 7)
        ],
        compliance_reviews=[{"month": JAN, "severity": "High", "status": "Open"}],
        accounts_receivable=[
            {"month": m, "collection_priority": "Critical"} for m in (JAN, FEB)
        ],
        vendor_invoices=[
            {"invoice_date": month_start(m), "compliance_flag": "1"}
            for m, count in exception_counts.items()
            for _ in range(count)
        ],
        work_orders=[
            {"opened_date": month_start(m), "overdue_flag": "1"}
            for m, count in overdue_counts.items()
            for _ in range(count)
        ],
    )
    report = monthly_management_report(tables).orderBy("month").collect()
    assert [row.primary_management_focus for row in report] == [
        "Compliance and control follow-up",
        "Collections and AR risk",
        "Vendor invoice exception review",
        "Work order SLA backlog",
        "Budget variance review",
        "Routine monthly monitoring",
    ]
    assert [row.tenants_with_ar_balance for row in report[1:3]] == [0, None]
    assert (report[5].invoice_count, report[5].leasing_opportunity_count) == (None, 0)


def test_roll_rates_span_year_boundary(spark):
    bills = [
        ("stays", "2024-12-01", "Current"),
        ("stays", "2025-01-01", "1-30"),
        ("stays", "2025-01-15", "31-60"),
        ("leaves", "2024-12-01", "Current"),
        ("joins", "2025-01-01", "Current"),
    ]
    tables = portfolio(
        spark,
        base_properties=properties("p"),
        tenants=[
            {"tenant_id": tenant, "property_id": "p"} for tenant in ("stays", "joins")
        ],
        accounts_receivable=[
            dict(zip(("tenant_id", "month", "aging_bucket"), b)) for b in bills
        ],
    )
    rates = dict(values(ar_roll_rates(tables), "to_bucket", "roll_rate"))
    assert rates == {"31-60": 0.5, "Not billed": 0.5}
    assert tuple(aging_projection(tables, horizon=1).first()) == (
        "p",
        1,
        0,
        0,
        1.5,
        0,
        0,
        0.5,
    )


def test_duplicate_clusters_are_transitive_across_number_and_amount_matches(spark):
    def make_invoice(invoice_id, number, amount, invoice_date):
        fields = {
            "invoice_number": number,
            "invoice_amount": amount,
            "invoice_date": invoice_date,
        }
        return {
            "invoice_id": invoice_id,
            "vendor_id": "v",
            "property_id": "p",
            **fields,
        }

    invoices = [
        make_invoice("d", "AB-1", 10, "2025-01-01"),
        make_invoice("c", "ab 1", 20, "2025-06-01"),
        make_invoice("b", "AB-2", 20, "2025-06-08"),
        make_invoice("a", "AB-3", 20, "2025-06-15"),
        make_invoice("eight days later", "AB-4", 20, "2025-06-23"),
        *[make_invoice("sent twice", "NA", 30, "2025-01-01")] * 2,
        make_invoice("same filler", "NA", 40, "2025-01-01"),
    ]
    clusters_df = duplicate_invoice_clusters(portfolio(spark, vendor_invoices=invoices))
    assert sorted(map(tuple, clusters_df.collect())) == [
        (name, "v", "a", 4, 70) for name in "abcd"
    ]


@pytest.mark.parametrize("name", ANALYSES)
def test_result_columns_match_saved_result_schema(spark, name):
    result_df = ANALYSES[name].compute(portfolio(spark), DEFAULT_THRESHOLDS)
    assert result_df.columns == SAVED_RESULTS[name].schema.names


@pytest.mark.parametrize(
    "name, keys",
    {
        "budget_variance": "-budget_variance_priority -total_expense_variance"
        " total_income_variance",
        "ar_aging": "-ar_risk_status -latest_outstanding_balance -total_outstanding_balance",
        "invoice_exceptions": "-exception_invoice_count -exception_rate_pct -total_invoice_amount",
        "work_order_backlog": "-overdue_active_backlog_count -active_backlog_count"
        " -critical_priority_count -estimated_work_order_cost",
        "open_findings": "-manager_high_severity_open_count -manager_open_finding_count"
        " -severity -month property_id",
        "monthly_management_report": "month",
    }.items(),
)
def test_results_are_sorted_with_nulls_lowest(spark, messy_dir, name, keys):
    levels = {"ar_risk_status": RISK_STATUSES, "severity": SEVERITIES}

    def get_sort_value(row, column):
        value = row[column]
        if column in levels:
            value = levels[column].index(value) if value in levels[column] else None
        return (value is not None, value)

    actual = getattr(queries, name)(spark, messy_dir).collect()
    assert len(actual) > 5 and actual == sort_rows(actual, keys, get_sort_value)
