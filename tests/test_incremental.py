"""Tests that incremental loads match a full recompute over the deduplicated rows, regardless of
batching, ordering or replays."""

import random
from collections import defaultdict

import pytest

from brickledger.incremental.financials import MEASURES, FinancialsStore
from brickledger.incremental.receivables import ReceivablesStore
from brickledger.sources.schemas import SOURCE_SCHEMAS
from brickledger.sources.stored_tables import UpsertTable
from tests.support import assert_same_rows, make_df, read_rows, values


def group_distinct_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in {tuple(row.values()): row for row in rows}.values():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def apply_in_batches(store, spark, table: str, rows: list[dict]) -> None:
    rows = random.Random(0).sample(rows, len(rows))
    for batch in (rows[0::3], rows[1::3], [], rows[2::3], rows[0::3]):
        store.apply(make_df(spark, SOURCE_SCHEMAS[table], batch))


def make_receivables_df(spark, *rows: tuple):
    fields = ("ar_id", "month", "billed_rent")
    return make_df(
        spark,
        SOURCE_SCHEMAS["accounts_receivable"],
        [dict(zip(fields, r)) for r in rows],
    )


def test_receivable_totals_match_full_recompute(spark, messy_dir, tmp_path):
    def compute_totals(group: list[dict]) -> list:
        amounts = [
            [bill[name] for bill in group if bill[name] is not None]
            for name in ("billed_rent", "amount_paid", "outstanding_balance")
        ]
        priorities = [bill["collection_priority"] for bill in group]
        tenants_owing = {
            bill["tenant_id"]
            for bill in group
            if (bill["outstanding_balance"] or 0) > 0
        }
        counts = [
            priorities.count("Critical"),
            priorities.count("High"),
            len(tenants_owing - {None}),
        ]
        return [
            len(group),
            *(sum(non_null) if non_null else None for non_null in amounts),
            *counts,
        ]

    rows = read_rows(messy_dir, "accounts_receivable")
    store = ReceivablesStore(spark, str(tmp_path))
    apply_in_batches(store, spark, "accounts_receivable", rows)
    expected = [
        [*key, *compute_totals(group)]
        for key, group in group_distinct_rows(rows, "month").items()
    ]
    assert_same_rows(store.current().collect(), expected)


def test_late_arriving_bill_updates_only_its_month(spark, tmp_path):
    store = ReceivablesStore(spark, str(tmp_path))
    store.apply(
        make_receivables_df(spark, ("a", "2025-01-01", 1), ("b", "2025-02-01", 2))
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    store.apply(
        make_receivables_df(spark, ("late", "2025-01-01", 4), ("b", "2025-02-01", 2))
    )

    assert values(store.derived.table.read([1]), "billed_rent") == [5]
    assert sorted(values(store.current(), "billed_rent")) == [2, 5]
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before


def test_next_batch_recovers_batch_interrupted_between_writes(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store = ReceivablesStore(spark, str(tmp_path))
    store.apply(make_receivables_df(spark, ("a", "2025-01-01", 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(UpsertTable, "upsert", raise_interrupt)
        store.apply(make_receivables_df(spark, ("b", "2025-01-01", 2)))
    assert values(store.current(), "billed_rent") == [1]

    ReceivablesStore(spark, str(tmp_path)).apply(
        make_receivables_df(spark, ("c", "2025-02-01", 4))
    )
    assert sorted(values(store.current(), "billed_rent")) == [3, 4]


def test_restated_financials_match_full_recompute(spark, messy_dir, tmp_path):
    rows = read_rows(messy_dir, "monthly_financials")
    expected, quarantined_ids = [], []
    for key, versions in group_distinct_rows(rows, "property_id", "month").items():
        if None in key:
            quarantined_ids += [row["financial_id"] for row in versions]
            continue
        versions.sort(key=lambda row: row["financial_id"])
        first_noi, latest_noi = (
            versions[index]["net_operating_income"] for index in (0, -1)
        )
        noi_change = None if None in (first_noi, latest_noi) else latest_noi - first_noi
        current = [versions[-1][name] for name in ("financial_id", *MEASURES)]
        expected.append([*key, *current, len(versions), first_noi, noi_change])

    store = FinancialsStore(spark, str(tmp_path))
    apply_in_batches(store, spark, "monthly_financials", rows)
    assert_same_rows(store.current().collect(), expected)
    assert sorted(values(store.set_aside.table.read(), "financial_id")) == sorted(
        quarantined_ids
    )


def test_small_batch_spanning_all_months_does_not_reaggregate_ledger(spark, tmp_path):
    def make_year_df(prefix: str, rent: int):
        return make_receivables_df(
            spark, *[(f"{prefix}{m}", f"2025-{m:02d}-01", rent) for m in range(1, 13)]
        )

    store = ReceivablesStore(spark, str(tmp_path))
    store.apply(make_year_df("first", 10))
    store.ledger.add(make_year_df("late", 1), 1)
    changes = store.changes(store.ledger.table.read([1]), 1)
    assert not [path for path in changes.inputFiles() if "ledger/batch=0" in path]
    for _ in range(2):
        store.apply(make_year_df("late", 1))
        assert values(store.current(), "bill_count", "billed_rent") == [(2, 11)] * 12
