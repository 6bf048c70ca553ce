"""Test watchlist sort order, tie-breaking and labels using hand-built result DataFrames."""

import pytest

from brickledger.reporting import watchlists
from brickledger.sources.result_schemas import (
    AR_AGING,
    BUDGET_VARIANCE,
    INVOICE_EXCEPTIONS,
    OPEN_FINDINGS,
    WORK_ORDER_BACKLOG,
)
from tests.support import make_df, make_rows, values


@pytest.mark.parametrize(
    "watchlist, schema, columns",
    [
        (
            watchlists.ar_watchlist,
            AR_AGING,
            "tenant_id latest_outstanding_balance high_or_critical_months"
            " total_outstanding_balance",
        ),
        (
            watchlists.vendor_watchlist,
            INVOICE_EXCEPTIONS,
            "vendor_id exception_invoice_count exception_rate_pct total_invoice_amount",
        ),
        (
            watchlists.backlog_watchlist,
            WORK_ORDER_BACKLOG,
            "property_id overdue_active_backlog_count active_backlog_count critical_priority_count",
        ),
    ],
)
def test_sorts_by_three_metrics_then_id_with_nulls_last(
    spark, watchlist, schema, columns
):
    rows = [
        ("a", None, 9, 9),
        ("b", 1, 1, 1),
        ("c", 1, 1, 1),
        ("d", 1, 1, 2),
        ("e", 1, 2, 0),
    ]
    input_df = make_df(spark, schema, make_rows(columns, *rows, ("f", 2, 0, 0)))
    assert values(watchlist(input_df, 5), "place", columns.split()[0]) == [
        *enumerate("fedbc", 1)
    ]


def test_ranks_managers_and_findings_by_high_severity_count_first(spark):
    finding_rows = make_rows(
        "review_id property_manager_name severity manager_high_severity_open_count",
        *[("a", "Ada", "Medium", 1), ("b", "Ada", "Low", 1), ("c", "Ada", "High", 1)],
        *[(review_id, "Bo", "Low", 0) for review_id in "defg"],
        ("h", None, "High", None),
    )
    findings_df = make_df(spark, OPEN_FINDINGS, finding_rows)
    assert values(watchlists.findings_watchlist(findings_df, 4), "review_id") == list(
        "cbad"
    )
    top_managers_df = watchlists.manager_compliance_top(findings_df)
    assert top_managers_df.collect() == [(1, "Ada", 3, 1, 0, 1), (2, "Bo", 4, 0, 0, 2)]


def test_bar_chart_data_has_truncated_labels_and_abbreviated_amounts(spark):
    overruns = make_rows(
        "property_id property_address total_expense_variance",
        *[("a", "x" * 43, 2_540_000), ("b", "1 Quay", None), ("c", "2 Quay", 12_400)],
    )
    assert watchlists.top_expense_overruns(
        make_df(spark, BUDGET_VARIANCE, overruns)
    ).collect() == [
        (1, "a", "x" * 39 + "...", 2_540_000, "$2.5M"),
        (2, "c", "2 Quay", 12_400, "$12K"),
    ]
    ar_rows = make_rows(
        "latest_outstanding_balance ar_risk_status",
        (900, "Monitor"),
        (900, "High AR risk"),
    )
    balances_df = watchlists.top_ar_balances(make_df(spark, AR_AGING, ar_rows))
    assert values(balances_df, "amount_label", "high_risk") == [
        ("$900", True),
        ("$900", False),
    ]
    backlogs = make_rows(
        "active_backlog_count overdue_active_backlog_count", (2, 2), (7, 1)
    )
    top_backlogs_df = watchlists.top_backlogs(
        make_df(spark, WORK_ORDER_BACKLOG, backlogs), k=1
    )
    assert top_backlogs_df.collect() == [(1, None, None, 7, 1)]


def test_stack_offset_is_cumulative_sum_of_preceding_exception_counts(spark):
    vendor_rows = make_rows(
        " ".join(watchlists.EXCEPTION_COUNT_COLUMNS.values()), (3, 0, 2, 4, 1)
    )
    mix_df = watchlists.vendor_exception_mix(
        make_df(spark, INVOICE_EXCEPTIONS, vendor_rows)
    )
    counts_and_offsets = values(
        mix_df.orderBy("component_no"), "component_count", "stack_offset"
    )
    assert counts_and_offsets == [(3, 0), (0, 3), (2, 3), (4, 5), (1, 9)]
