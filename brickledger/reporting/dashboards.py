"""Column selection, sort order and display formatting for the seven BI dashboard tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import FractionalType, StructType

from brickledger.functions.expressions import ColumnOrName, quoted
from brickledger.functions.labels import ordinal
from brickledger.operators.frames import require_columns
from brickledger.operators.ordering import sort_deterministically
from brickledger.policy import DEFAULT_THRESHOLDS, SEVERITIES, Thresholds
from brickledger.reporting.workload import WORKLOAD_INPUTS, property_manager_workload
from brickledger.sources import result_schemas
from brickledger.sources.saved_results import Results

# Display header overrides for column name words. All other words are capitalised.
HEADER_WORDS = {
    "id": "ID",
    "noi": "NOI",
    "ebitda": "EBITDA",
    "ar": "AR",
    "gl": "GL",
    "or": "or",
    "to": "to",
    "pct": "%",
}

# Decimal places by display header substring. The first match is used; the default is 2.
HEADER_DECIMAL_PLACES = {
    "Count": 0,
    "Rank": 0,
    "Score": 0,
    "Properties": 0,
    "Tenants": 0,
    "Months": 0,
    "Work Orders": 0,
    "Findings": 0,
    "Vendors": 0,
    "%": 1,
    "Rate": 4,
    "Average Days": 1,
}


@dataclass(frozen=True)
class Dashboard:
    # Required columns, keyed by analysis result name.
    inputs: Mapping[str, tuple[str, ...]]
    order: Callable[[], list[ColumnOrName]]
    # Control total column, which lets consumers verify that the table is complete.
    control_column: str
    # Combines multiple inputs. If None, the columns are selected from the single input.
    combine: Callable[[Results, Thresholds], DataFrame] | None = None


def _columns_except(schema: StructType, *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in schema.names if name not in excluded)


def _descending(*columns: str) -> Callable[[], list[ColumnOrName]]:
    return lambda: [desc(column) for column in columns]


DASHBOARDS: Mapping[str, Dashboard] = {
    "executive_monthly_kpis": Dashboard(
        {
            "monthly_management_report": _columns_except(
                result_schemas.MONTHLY_MANAGEMENT_REPORT,
                "portfolio_management_fee",
                "billed_rent",
                "amount_paid",
                "average_estimated_work_order_cost",
                "compliance_review_count",
                "expected_monthly_rent",
                "closed_won_count",
                "closed_lost_count",
            )
        },
        lambda: [asc_nulls_last("month")],
        "portfolio_noi",
    ),
    "property_budget_variance": Dashboard(
        {
            "budget_variance": _columns_except(
                result_schemas.BUDGET_VARIANCE,
                "latest_income_variance",
                "latest_income_variance_pct",
                "latest_expense_variance",
                "latest_expense_variance_pct",
                "latest_noi",
                "prior_month_noi",
                "latest_ebitda",
                "prior_month_ebitda",
            )
        },
        _descending("budget_variance_priority", "total_expense_variance"),
        "total_noi",
    ),
    "ar_risk_by_tenant": Dashboard(
        {
            "ar_aging": _columns_except(
                result_schemas.AR_AGING, "total_billed_rent", "total_amount_paid"
            )
        },
        _descending(
            "latest_outstanding_balance",
            "high_or_critical_months",
            "total_outstanding_balance",
        ),
        "latest_outstanding_balance",
    ),
    "invoice_exception_summary": Dashboard(
        {"invoice_exceptions": tuple(result_schemas.INVOICE_EXCEPTIONS.names)},
        _descending("exception_invoice_count", "exception_rate_pct"),
        "exception_invoice_count",
    ),
    "work_order_backlog_summary": Dashboard(
        {"work_order_backlog": tuple(result_schemas.WORK_ORDER_BACKLOG.names)},
        _descending(
            "overdue_active_backlog_count",
            "active_backlog_count",
            "critical_priority_count",
        ),
        "active_backlog_count",
    ),
    "compliance_findings_summary": Dashboard(
        {
            "open_findings": _columns_except(
                result_schemas.OPEN_FINDINGS,
                "manager_open_finding_count",
                "manager_high_severity_open_count",
                "properties_with_open_findings",
                "property_open_finding_count",
                "property_high_severity_open_count",
            )
        },
        lambda: [
            ordinal("severity", SEVERITIES).desc(),
            desc("month"),
            asc_nulls_last("property_manager"),
        ],
        "finding_description",
    ),
    "property_manager_workload": Dashboard(
        WORKLOAD_INPUTS,
        lambda: ["workload_rank", "property_manager"],
        "exception_workload_score",
        combine=property_manager_workload,
    ),
}


def require_inputs(results: Results, dashboard_names: Iterable[str]) -> None:
    """Validate the dashboards' inputs, raising a single error that lists all missing columns."""
    required_columns: dict[str, dict[str, None]] = {}
    for name in dashboard_names:
        for result, columns in DASHBOARDS[name].inputs.items():
            required_columns.setdefault(result, {}).update(dict.fromkeys(columns))
    require_columns(
        {
            result: (results[result], columns)
            for result, columns in required_columns.items()
        }
    )


def build_dashboard_table(
    name: str, results: Results, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build and sort the named table from ``DASHBOARDS``, without applying display headers."""
    require_inputs(results, [name])
    dashboard = DASHBOARDS[name]
    if dashboard.combine:
        df = dashboard.combine(results, thresholds)
    else:
        ((result, columns),) = dashboard.inputs.items()
        df = results[result].select(*columns)
    df = df.withColumnRenamed("property_manager_name", "property_manager")
    return sort_deterministically(df, *dashboard.order())


def display_header(column: str) -> str:
    words = [HEADER_WORDS.get(word, word.capitalize()) for word in column.split("_")]
    return " ".join(words).replace("Follow Up", "Follow-Up")


def display_decimal_places(header: str) -> int:
    return next(
        (
            places
            for substring, places in HEADER_DECIMAL_PLACES.items()
            if substring in header
        ),
        2,
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Apply display headers and round fractional columns (half-even) to each header's precision."""
    select_exprs = []
    for field in df.schema:
        header = display_header(field.name)
        value_expr = quoted(field.name)
        if isinstance(field.dataType, FractionalType):
            places = display_decimal_places(header)
            value_expr = (
                f"bround({value_expr}, {places})"
                if places
                else f"bigint(bround({value_expr}))"
            )
        select_exprs.append(f"{value_expr} AS {quoted(header)}")
    return df.selectExpr(*select_exprs)
