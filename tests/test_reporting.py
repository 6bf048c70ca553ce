"""Tests for dashboards, watchlists and KPI cards using hand-built analysis results."""

from decimal import Decimal

import pytest

from brickledger.errors import InputError
from brickledger.operators.frames import create_literal_df
from brickledger.reporting import kpis, queries, watchlists
from brickledger.reporting.dashboards import (
    build_dashboard_table,
    display_header,
    format_for_display,
)
from brickledger.sources.saved_results import SAVED_RESULTS
from tests.support import make_df, sort_rows, values


def results(spark, **rows):
    return {
        name: make_df(spark, spec.schema, rows.get(name, []))
        for name, spec in SAVED_RESULTS.items()
    }


@pytest.mark.parametrize(
    "column, header",
    {
        "tenants_with_ar_balance": "Tenants With AR Balance",
        "latest_noi_change": "Latest NOI Change",
        "high_or_critical_months": "High or Critical Months",
        "exception_rate_pct": "Exception Rate %",
        "missing_gl_code_count": "Missing GL Code Count",
        "average_days_to_close": "Average Days to Close",
        "recommended_follow_up_priority": "Recommended Follow-Up Priority",
        "property_id": "Property ID",
    }.items(),
)
def test_display_header(column, header):
    assert display_header(column) == header


def test_display_precision_depends_on_header_and_rounds_half_to_even(spark):
    cases = {
        "tenants_with_ar_balance": ("2.5", "2"),
        "exception_rate_pct": ("27.25", "27.2"),
        "average_occupancy_rate": ("0.91505", "0.9150"),
        "average_days_to_close": ("7.35", "7.4"),
        "estimated_work_order_cost": ("1.005", "1.00"),
    }
    schema = ", ".join(f"{column} decimal(12,6)" for column in cases)
    df = create_literal_df(spark, [[raw for raw, _ in cases.values()]], schema)
    assert list(map(str, format_for_display(df).first())) == [
        expected for _, expected in cases.values()
    ]


@pytest.mark.parametrize(
    "name, keys",
    {
        "executive_monthly_kpis": "month",
        "property_budget_variance": "-budget_variance_priority -total_expense_variance",
        "ar_risk_by_tenant": "-latest_outstanding_balance -high_or_critical_months"
        " -total_outstanding_balance",
        "invoice_exception_summary": "-exception_invoice_count -exception_rate_pct",
        "work_order_backlog_summary": "-overdue_active_backlog_count -active_backlog_count"
        " -critical_priority_count",
        "compliance_findings_summary": "severity -month property_manager",
        "property_manager_workload": "workload_rank property_manager",
    }.items(),
)
def test_dashboards_are_sorted_with_nulls_last(spark, messy_dir, name, keys):
    def get_sort_key(row, column):
        value = row[column]
        if column == "severity":
            value = {"High": 1, "Medium": 2, "Low": 3}.get(value)
        return ((value is None) != (f"-{column}" in keys.split()), value)

    rows = getattr(queries, name)(spark, messy_dir).collect()
    assert len(rows) > 3 and rows == sort_rows(rows, keys, get_sort_key)


def test_dashboard_reports_all_missing_columns(spark):
    inputs = results(spark)
    inputs["ar_aging"] = inputs["ar_aging"].drop("ar_risk_status", "total_billed_rent")
    inputs["open_findings"] = inputs["open_findings"].drop("severity", "property_id")
    expected_error = (
        "ar_aging lacks ar_risk_status; open_findings lacks property_id, severity"
    )
    with pytest.raises(InputError, match=expected_error):
        build_dashboard_table("property_manager_workload", inputs)


def test_workload_uses_dense_rank_and_derives_tier_from_rank(spark):
    backlog = [
        {"property_manager_name": f"m{score}", "overdue_active_backlog_count": score}
        for score in range(1, 9)
    ]
    urgent_finding = {
        "severity": "High",
        "recommended_follow_up_priority": "Immediate action",
    }
    findings = [{"property_manager_name": "audited", **urgent_finding}, urgent_finding]
    inputs = results(spark, work_order_backlog=backlog, open_findings=findings)
    workload_df = build_dashboard_table("property_manager_workload", inputs)
    assert values(workload_df, "property_manager", "workload_rank", "workload_tier")[
        2:
    ] == [
        ("m6", 3, "High workload"),
        ("m5", 4, "Moderate workload"),
        ("m4", 5, "Moderate workload"),
        ("m3", 6, "Moderate workload"),
        ("audited", 7, "Moderate workload"),
        ("m2", 7, "Moderate workload"),
        ("m1", 8, "Standard workload"),
    ]


def test_budget_watchlist_can_rank_properties_needing_review_first(spark):
    rows = [
        {
            "property_id": "fine",
            "budget_variance_priority": "Performing within expected range",
        },
        {
            "property_id": "review",
            "budget_variance_priority": "Management review recommended",
        },
    ]
    variance_df = results(spark, budget_variance=rows)["budget_variance"]
    assert values(watchlists.budget_watchlist(variance_df), "property_id") == [
        "fine",
        "review",
    ]
    assert values(watchlists.budget_watchlist(variance_df, 1, True), "property_id") == [
        "review"
    ]


def test_executive_and_summary_cards_format_negative_amounts_differently(spark):
    rows = [
        {"month": "2025-03-01", "portfolio_noi": -1234.5, "high_ar_count": 1204},
        {},
    ]
    report_df = results(spark, monthly_management_report=rows)[
        "monthly_management_report"
    ]
    executive = dict(values(kpis.executive_kpi_card(report_df), "kpi", "kpi_value"))
    summary = dict(values(kpis.summary_kpi_cards(report_df), "kpi", "kpi_value"))
    assert (executive["Portfolio NOI"], summary["Portfolio NOI"]) == (
        "$-1,234",
        "-$1,234",
    )
    assert executive["Latest reporting month"] == "Mar 2025"
    assert summary["Critical / High AR Count"] == "n/a / 1,204"


def test_risk_level_prioritizes_overdue_work_orders_over_invoice_exceptions(spark):
    counts = {"2025-01-01": (50, 200), "2025-02-01": (49, 200), "2025-06-01": (49, 199)}
    rows = [
        {
            "month": month,
            "overdue_work_order_count": overdue,
            "invoice_exception_count": exceptions,
        }
        for month, (overdue, exceptions) in counts.items()
    ]
    report_df = results(spark, monthly_management_report=rows)[
        "monthly_management_report"
    ]
    changes_df = kpis.month_over_month(report_df).filter(
        "metric = 'invoice_exception_count'"
    )
    assert values(changes_df, "value_change", "direction", "risk_level") == [
        (None, None, "elevated due to work order SLA pressure"),
        (0, "was flat", "elevated due to vendor invoice exception volume"),
        (Decimal(-1), "decreased", "within routine monitoring thresholds"),
    ]
