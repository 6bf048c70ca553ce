"""Export the six analyses and the seven dashboard tables derived from them as sorted CSV."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brickledger.analyses.results import ANALYSIS_SOURCES, compute_sorted_result
from brickledger.operators.frames import union_all
from brickledger.plans.inputs import open_sources
from brickledger.plans.outputs import build_receipt
from brickledger.reporting.dashboards import (
    DASHBOARDS,
    build_dashboard_table,
    display_header,
    format_for_display,
    require_inputs,
)
from brickledger.session import run_concurrently
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.csv_files import write_csv
from brickledger.sources.parquet import Tables
from brickledger.sources.saved_results import SAVED_RESULTS, read_results


def export_results(
    spark: SparkSession,
    sources: Tables | str,
    results_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    analyses: Iterable[str] = tuple(SAVED_RESULTS),
) -> DataFrame:
    """Run the analyses on source tables or a source directory, and write each result.

    Returns one receipt (row count, column count and control total) per output, computed lazily
    from the written files.
    """
    if not isinstance(sources, Mapping):
        storage.require_source_outside_output(spark, sources, results_dir)
        with open_sources(spark, sources, settings, only=ANALYSIS_SOURCES) as tables:
            return export_results(spark, tables, results_dir, settings, analyses)

    def export_result(name: str) -> DataFrame:
        output_name, schema, control_column = SAVED_RESULTS[name]
        result_df = compute_sorted_result(name, sources, settings.thresholds)
        csv_output = write_csv(result_df, storage.join(results_dir, output_name))
        return build_receipt(output_name, csv_output.read(schema), control_column)

    with storage.job_scope(spark):
        receipts = run_concurrently(
            spark, {name: partial(export_result, name) for name in analyses}
        )
    return union_all(receipts.values())


def export_dashboards(
    spark: SparkSession,
    results_dir: str,
    dashboard_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the dashboard tables from the saved results, and return one receipt per table.

    All missing results and columns are reported before any table is overwritten.
    """
    results = read_results(spark, results_dir)
    require_inputs(results, DASHBOARDS)

    def export_dashboard(name: str) -> DataFrame:
        dashboard_df = format_for_display(
            build_dashboard_table(name, results, settings.thresholds)
        )
        csv_output = write_csv(dashboard_df, storage.join(dashboard_dir, name))
        control_column = display_header(DASHBOARDS[name].control_column)
        return build_receipt(name, csv_output.read(dashboard_df.schema), control_column)

    receipts = run_concurrently(
        spark, {name: partial(export_dashboard, name) for name in DASHBOARDS}
    )
    return union_all(receipts.values())
