"""Build the monthly management review pack from the saved analysis results."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brickledger.functions.expressions import alias_columns
from brickledger.operators.frames import require_columns, union_all
from brickledger.plans.outputs import build_receipt
from brickledger.reporting import kpis, watchlists
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.csv_files import write_csv
from brickledger.sources.saved_results import SAVED_RESULTS, Results, read_results


class RankedList(NamedTuple):
    make: Callable[[DataFrame], DataFrame]
    result: str
    # Names of the identifier and metric columns shown in the review pack index.
    item: str
    measure: str | None


RANKED_LISTS: Mapping[str, RankedList] = {
    "budget_watchlist": RankedList(
        watchlists.budget_watchlist,
        "budget_variance",
        "property_id",
        "total_expense_variance",
    ),
    "top_expense_overruns": RankedList(
        watchlists.top_expense_overruns,
        "budget_variance",
        "property_id",
        "total_expense_variance",
    ),
    "ar_watchlist": RankedList(
        watchlists.ar_watchlist, "ar_aging", "tenant_id", "latest_outstanding_balance"
    ),
    "top_ar_balances": RankedList(
        watchlists.top_ar_balances,
        "ar_aging",
        "tenant_id",
        "latest_outstanding_balance",
    ),
    "vendor_watchlist": RankedList(
        watchlists.vendor_watchlist,
        "invoice_exceptions",
        "vendor_id",
        "exception_invoice_count",
    ),
    "vendor_exception_mix": RankedList(
        watchlists.vendor_exception_mix,
        "invoice_exceptions",
        "vendor_id",
        "exception_invoice_count",
    ),
    "backlog_watchlist": RankedList(
        watchlists.backlog_watchlist,
        "work_order_backlog",
        "property_id",
        "active_backlog_count",
    ),
    "top_backlogs": RankedList(
        watchlists.top_backlogs,
        "work_order_backlog",
        "property_id",
        "active_backlog_count",
    ),
    "manager_compliance_top": RankedList(
        watchlists.manager_compliance_top,
        "open_findings",
        "property_manager_name",
        "high_severity_open_count",
    ),
    "findings_watchlist": RankedList(
        watchlists.findings_watchlist, "open_findings", "review_id", None
    ),
}

KPI_TABLES = {
    "executive_kpi_card": kpis.executive_kpi_card,
    "monthly_kpi_table": kpis.monthly_kpi_table,
    "monthly_trend_series": kpis.monthly_trend_series,
}


def result_sizes(results: Results) -> DataFrame:
    """Return each result's row and column counts, so reviewers can see what the pack is based on."""
    receipts = (
        build_receipt(
            SAVED_RESULTS[name].output_name, df, SAVED_RESULTS[name].control_column
        )
        for name, df in results.items()
    )
    return union_all(receipts).drop("control_total").orderBy("output_name")


def _build_index_entries(section: str, df: DataFrame) -> DataFrame:
    _, _, item_column, measure_column = RANKED_LISTS[section]
    if "component_no" in df.columns:
        df = df.filter(col("component_no") == 1)
    value = col(measure_column) if measure_column else lit(None)
    return df.select(
        *alias_columns(
            section=lit(section),
            place="place",
            item=item_column,
            measure=value.cast("double"),
        )
    )


def write_review_pack(
    spark: SparkSession, results_dir: str, review_dir: str
) -> DataFrame:
    """Write the ranked lists, the KPI tables and the result sizes as CSV.

    Returns the pack's index: the ``item`` and ``measure`` for each ``section`` and rank (``place``).
    """
    results = read_results(spark, results_dir)
    require_columns(
        {name: (results[name], SAVED_RESULTS[name].schema.names) for name in results}
    )

    report_df = results["monthly_management_report"]
    table_builders = {
        **{
            name: partial(spec.make, results[spec.result])
            for name, spec in RANKED_LISTS.items()
        },
        **{name: partial(builder, report_df) for name, builder in KPI_TABLES.items()},
        "result_sizes": partial(result_sizes, results),
    }

    def write_table(name: str) -> DataFrame:
        df = table_builders[name]()
        return write_csv(df, storage.join(review_dir, name)).read(df.schema)

    outputs = run_concurrently(
        spark, {name: partial(write_table, name) for name in table_builders}
    )
    return union_all(
        _build_index_entries(section, outputs[section]) for section in RANKED_LISTS
    )
