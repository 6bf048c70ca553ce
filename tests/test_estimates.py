"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from brickledger.analyses.queries import (
    approx_close_time_percentiles,
    approx_tenants_owing,
)
from brickledger.quality.queries import LARGEST_TABLES, approx_column_cardinality
from tests.support import read_rows


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_column_cardinality(spark, data_dir):
    tables = {name: read_rows(data_dir, name) for name in LARGEST_TABLES}
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 42
    for table, column, row_count, null_count, estimate in estimates:
        column_values = [row[column] for row in tables[table]]
        assert (row_count, null_count) == (
            len(column_values),
            column_values.count(None),
        )
        assert is_close_count(estimate, len(set(column_values) - {None}))
        assert estimate <= row_count - null_count


def test_close_time_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for work_order in read_rows(data_dir, "work_orders"):
        for measure in ("days_to_close", "estimated_cost"):
            if work_order["status"] == "Closed" and work_order[measure] is not None:
                key = (
                    work_order["work_order_category"],
                    work_order["priority"],
                    measure,
                )
                groups[key].append(float(work_order[measure]))

    estimates = approx_close_time_percentiles(spark, data_dir).collect()
    assert {row[:3]: row.value_count for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        ordered = sorted(groups[row[:3]])
        tolerance = 0.005 * row.value_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(ordered, estimate) + 1
            max_rank = bisect_right(ordered, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(ordered)
                <= max_rank + tolerance
            )


def test_tenants_owing(spark, data_dir):
    boroughs = {
        p["property_id"]: p["borough"] for p in read_rows(data_dir, "base_properties")
    }
    tenants_owing = defaultdict(list)
    for bill in read_rows(data_dir, "accounts_receivable"):
        has_valid_keys = bill["property_id"] in boroughs and None not in (
            bill["tenant_id"],
            bill["month"],
        )
        if has_valid_keys and (bill["outstanding_balance"] or 0) > 0:
            key = (boroughs[bill["property_id"]], bill["month"].replace(day=1))
            tenants_owing[key].append(bill["tenant_id"])

    estimates = approx_tenants_owing(spark, data_dir).collect()
    assert {row[:2]: row.owing_rows for row in estimates} == {
        k: len(v) for k, v in tenants_owing.items()
    }
    for borough, month, _, monthly_estimate, ytd_estimate in estimates:
        tenants_by_month = [
            tenants_owing[borough, month.replace(month=m)]
            for m in range(1, month.month + 1)
        ]
        assert is_close_count(monthly_estimate, len(set(tenants_by_month[-1])))
        assert is_close_count(ytd_estimate, len(set().union(*tenants_by_month)))
