"""Read the analysis results saved by a monthly run."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brickledger.errors import InputError
from brickledger.session import run_concurrently
from brickledger.sources import result_schemas, storage
from brickledger.sources.csv_files import open_csv

# Results keyed by analysis name, either freshly computed or read from storage.
Results = Mapping[str, DataFrame]


class SavedResult(NamedTuple):
    output_name: str
    schema: StructType
    # Column used for the control total, which lets a recipient verify the output is complete.
    control_column: str


SAVED_RESULTS: Mapping[str, SavedResult] = {
    "budget_variance": SavedResult(
        "budget_variance_results", result_schemas.BUDGET_VARIANCE, "total_noi"
    ),
    "ar_aging": SavedResult(
        "ar_aging_results", result_schemas.AR_AGING, "total_outstanding_balance"
    ),
    "invoice_exceptions": SavedResult(
        "invoice_exceptions_results",
        result_schemas.INVOICE_EXCEPTIONS,
        "total_invoice_amount",
    ),
    "work_order_backlog": SavedResult(
        "work_order_backlog_results",
        result_schemas.WORK_ORDER_BACKLOG,
        "estimated_work_order_cost",
    ),
    "open_findings": SavedResult(
        "compliance_reviews_results",
        result_schemas.OPEN_FINDINGS,
        "finding_description",
    ),
    "monthly_management_report": SavedResult(
        "monthly_management_report_results",
        result_schemas.MONTHLY_MANAGEMENT_REPORT,
        "portfolio_noi",
    ),
}


def _find_result_path(spark: SparkSession, results_dir: str, name: str) -> str | None:
    path = storage.join(results_dir, SAVED_RESULTS[name].output_name)
    if storage.is_committed(spark, path):
        return path
    return f"{path}.csv" if storage.exists(spark, f"{path}.csv") else None


def read_results(
    spark: SparkSession, results_dir: str, names: Iterable[str] = tuple(SAVED_RESULTS)
) -> Results:
    """Read saved results with their declared schemas. Each is a folder or a single CSV file.

    Raises ``InputError`` listing all missing results. Uncommitted output from an interrupted run
    counts as missing.
    """
    paths = {name: _find_result_path(spark, results_dir, name) for name in names}
    if missing := [
        SAVED_RESULTS[name].output_name for name, path in paths.items() if not path
    ]:
        raise InputError(f"Missing results in {results_dir}: {', '.join(missing)}")

    def read_result(name: str) -> DataFrame:
        schema = SAVED_RESULTS[name].schema
        return open_csv(spark, paths[name], schema).read(schema)

    return run_concurrently(spark, {name: partial(read_result, name) for name in paths})
