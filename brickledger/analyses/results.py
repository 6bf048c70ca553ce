"""Registry of the six analyses delivered by the monthly run, with their output sort orders."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from brickledger.analyses.budget import budget_variance
from brickledger.analyses.compliance import open_findings
from brickledger.analyses.invoices import invoice_exceptions
from brickledger.analyses.maintenance import work_order_backlog
from brickledger.analyses.monthly import monthly_management_report
from brickledger.analyses.receivables import RISK_STATUSES, ar_aging
from brickledger.functions.expressions import ColumnOrName
from brickledger.functions.labels import ordinal
from brickledger.operators.ordering import sort_deterministically
from brickledger.policy import DEFAULT_THRESHOLDS, SEVERITIES, Thresholds
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import SOURCE_SPECS

ANALYSIS_SOURCES = tuple(
    name for name in SOURCE_SPECS if name != "monthly_control_totals"
)


class AnalysisSpec(NamedTuple):
    compute: Callable[[Tables, Thresholds], DataFrame]
    # Sort keys. Nulls sort first in ascending keys and last in descending keys.
    order: Callable[[], list[ColumnOrName]]


ANALYSES: Mapping[str, AnalysisSpec] = {
    "budget_variance": AnalysisSpec(
        lambda tables, _: budget_variance(tables),
        lambda: [
            desc("budget_variance_priority"),
            desc("total_expense_variance"),
            "total_income_variance",
        ],
    ),
    "ar_aging": AnalysisSpec(
        ar_aging,
        lambda: [
            ordinal("ar_risk_status", RISK_STATUSES).desc(),
            desc("latest_outstanding_balance"),
            desc("total_outstanding_balance"),
        ],
    ),
    "invoice_exceptions": AnalysisSpec(
        invoice_exceptions,
        lambda: [
            desc("exception_invoice_count"),
            desc("exception_rate_pct"),
            desc("total_invoice_amount"),
        ],
    ),
    "work_order_backlog": AnalysisSpec(
        work_order_backlog,
        lambda: [
            desc("overdue_active_backlog_count"),
            desc("active_backlog_count"),
            desc("critical_priority_count"),
            desc("estimated_work_order_cost"),
        ],
    ),
    "open_findings": AnalysisSpec(
        lambda tables, _: open_findings(tables),
        lambda: [
            desc("manager_high_severity_open_count"),
            desc("manager_open_finding_count"),
            ordinal("severity", SEVERITIES).desc(),
            desc("month"),
            "property_id",
        ],
    ),
    "monthly_management_report": AnalysisSpec(
        monthly_management_report, lambda: ["month"]
    ),
}


def compute_sorted_result(
    name: str, tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    analysis = ANALYSES[name]
    return sort_deterministically(
        analysis.compute(tables, thresholds), *analysis.order()
    )
