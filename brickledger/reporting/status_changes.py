"""Detect review status changes between the previous month and the latest month."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from brickledger.analyses.budget import NEEDS_REVIEW_STATUS, WITHIN_RANGE_STATUS
from brickledger.analyses.invoices import VENDOR_STATUSES
from brickledger.analyses.maintenance import BACKLOG_STATUSES
from brickledger.analyses.measures import FACT_SPECS, reporting_day
from brickledger.analyses.receivables import RISK_STATUSES
from brickledger.analyses.results import ANALYSES
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match, ordinal
from brickledger.operators.frames import union_all
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.reporting.workload import (
    WORKLOAD_INPUTS,
    WORKLOAD_TIERS,
    property_manager_workload,
)
from brickledger.session import run_concurrently
from brickledger.sources.parquet import Tables

WORKLOAD_RESULT = "property_manager_workload"


class StatusSpec(NamedTuple):
    status: str
    # Ordered from least to most severe.
    statuses: tuple[str, ...]
    subject: str
    subject_detail: str | None = None


STATUS_SPECS = {
    "budget_variance": StatusSpec(
        "budget_variance_priority",
        (WITHIN_RANGE_STATUS, NEEDS_REVIEW_STATUS),
        "property_id",
    ),
    "ar_aging": StatusSpec("ar_risk_status", RISK_STATUSES, "property_id", "tenant_id"),
    "invoice_exceptions": StatusSpec(
        "vendor_exception_status", VENDOR_STATUSES, "vendor_id", "vendor_name"
    ),
    "work_order_backlog": StatusSpec("backlog_status", BACKLOG_STATUSES, "property_id"),
    WORKLOAD_RESULT: StatusSpec("workload_tier", WORKLOAD_TIERS, "property_manager"),
}


def filter_before_latest_month(tables: Tables) -> Tables:
    """Drop fact rows dated in or after the latest month in ``monthly_financials``.

    Rows with a null date are kept. Stored statuses are not rolled back, since they only
    reflect the current state.
    """
    latest_month = (
        tables["monthly_financials"].agg(F.max("month").cast("string")).first()[0]
    )

    def filter_facts(name: str) -> DataFrame:
        is_recent = reporting_day(name) >= lit(latest_month).cast("date")
        return tables[name].filter(~is_recent.eqNullSafe(True))

    return {
        name: filter_facts(name) if name in FACT_SPECS else tables[name]
        for name in tables
    }


def _compute_statuses(tables: Tables, thresholds: Thresholds, run: str) -> DataFrame:
    """Union the tracked results as subject keys plus a (rank, status) struct named by ``run``."""
    analyses = {*STATUS_SPECS, *WORKLOAD_INPUTS} - {WORKLOAD_RESULT}
    results = {name: ANALYSES[name].compute(tables, thresholds) for name in analyses}
    results[WORKLOAD_RESULT] = property_manager_workload(results, thresholds)
    return union_all(
        results[name].select(
            *alias_columns(analysis=lit(name), subject=subject),
            (col(detail) if detail else lit(None).cast("string")).alias(
                "subject_detail"
            ),
            struct(*alias_columns(rank=ordinal(status, statuses), status=status)).alias(
                run
            ),
        )
        for name, (status, statuses, subject, detail) in STATUS_SPECS.items()
    )


def detect_status_changes(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return properties, tenants, vendors and managers whose status changed in the latest month.

    The analyses run twice: on all facts and on the output of :func:`filter_before_latest_month`.
    If a subject has multiple rows in a run, the most severe status is used. A subject present in
    only one run is labeled ``new`` or ``gone``.
    """
    runs = {"previous": filter_before_latest_month(tables), "current": tables}
    statuses_by_run = run_concurrently(
        tables["monthly_financials"].sparkSession,
        {
            run: partial(_compute_statuses, inputs, thresholds, run)
            for run, inputs in runs.items()
        },
    )
    change_conditions = {
        "new": isnull("previous"),
        "gone": isnull("current"),
        "worse": col("current") > col("previous"),
        "better": col("current") < col("previous"),
    }
    group_keys = ["analysis", "subject", "subject_detail"]
    return (
        union_all(statuses_by_run.values())
        .groupBy(*group_keys)
        .agg(*[F.max(run).alias(run) for run in runs])
        .select(
            *group_keys,
            *alias_columns(
                previous_status="previous.status", current_status="current.status"
            ),
            first_match(change_conditions).alias("status_change"),
        )
        .dropna(subset="status_change")
    )
