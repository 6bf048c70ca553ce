"""Run the monthly jobs, or any single query, from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from brickledger.catalog import discover_queries
from brickledger.errors import InputError
from brickledger.incremental.financials import FinancialsStore
from brickledger.incremental.receivables import ReceivablesStore
from brickledger.models.forecast import noi_forecast
from brickledger.models.gl_codes import gl_code_suggestions
from brickledger.models.late_payment import late_payment_model
from brickledger.models.tenant_arrears import tenant_arrears_model
from brickledger.operators.frames import create_literal_df
from brickledger.plans.exports import export_dashboards, export_results
from brickledger.plans.inputs import open_sources
from brickledger.plans.outputs import copy_as_single_files
from brickledger.plans.property_base import refresh_property_base
from brickledger.plans.publishing import publish_clean_facts
from brickledger.plans.refresh import run_monthly_refresh
from brickledger.plans.review import write_review_pack
from brickledger.plans.summary import write_summary
from brickledger.plans.validation import validate_folder
from brickledger.quality.checks import validation_summary
from brickledger.session import build_session
from brickledger.settings import DEFAULT_SETTINGS, Settings, read_settings
from brickledger.sources import storage
from brickledger.sources.comparables import load_comparables
from brickledger.sources.csv_files import open_csv, write_csv
from brickledger.sources.csv_folder import find_csv_sources, salvage_csv_sources
from brickledger.sources.csv_staging import StagedCsv
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.text_lines import read_numbered_lines
from brickledger.streaming.comparable_ingest import ComparableIngest
from brickledger.streaming.duplicate_alerts import DuplicateInvoiceAlerts
from brickledger.streaming.invoice_metrics import InvoiceMetrics
from brickledger.streaming.job import read_table_stream
from brickledger.streaming.tenant_arrears import TenantArrears
from brickledger.streaming.work_order_status import WorkOrderStatus

MAX_DISPLAY_ROWS = 50
STORES = {
    "accounts_receivable": ReceivablesStore,
    "monthly_financials": FinancialsStore,
}
STREAMS = {
    "comparable_ingest": ComparableIngest,
    "invoice_metrics": InvoiceMetrics,
    "tenant_arrears": TenantArrears,
    "work_order_status": WorkOrderStatus,
    "duplicate_alerts": DuplicateInvoiceAlerts,
}
MODELS = {
    "late_payment": late_payment_model,
    "tenant_arrears": tenant_arrears_model,
    "noi_forecast": noi_forecast,
    "gl_codes": gl_code_suggestions,
}

ARGUMENTS = {
    "sources": {"help": "folder of source tables, as CSV exports or as <name>.parquet"},
    "results": {"help": "folder of the six analysis results"},
    "output": {"help": "where to save; earlier outputs of the same names are replaced"},
    "tables": {"help": "folder of saved tables, such as the dashboards"},
    "files": {"help": "folder of the assessor's raw CSV files"},
    "source": {"help": "one CSV file, or a folder of its parts"},
    "name": {"help": "a name that the list command shows"},
    "table": {"choices": STORES},
    "job": {"choices": STREAMS},
    "model": {"choices": MODELS},
    "store": {
        "help": "folder in which the job keeps its tables from one run to the next"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "--strict": {"action": "store_true", "help": "fail on any malformed line or file"},
    "--output": {"help": "save all rows as CSV in this folder, under the query's name"},
}


def _call_with_supported_options(
    job: Callable[..., DataFrame], *arguments, **options
) -> DataFrame:
    """Call a job, passing only the keyword options that its signature accepts."""
    accepted = inspect.signature(job).parameters
    return job(
        *arguments,
        **{name: value for name, value in options.items() if name in accepted},
    )


def _run_refresh(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run the full monthly refresh."""
    return run_monthly_refresh(spark, args.sources, args.output, settings=settings)


def _run_validate(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Validate and reconcile the source tables."""
    checks = validate_folder(spark, args.sources, args.output, settings=settings)
    return validation_summary(checks).orderBy("area")


def _run_salvage(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Load malformed CSV exports into Parquet, and record the file and row of every error."""
    paths = find_csv_sources(spark, args.sources, settings.table_names)
    errors = salvage_csv_sources(spark, paths, args.output, args.strict)
    return (
        errors.groupBy("table_name", "problem").count().orderBy("table_name", "problem")
    )


def _run_publish(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Publish the fact rows that pass every check, and quarantine the rest."""
    storage.require_source_outside_output(spark, args.sources, args.output)
    with open_sources(spark, args.sources, settings) as tables:
        outcomes = publish_clean_facts(tables, args.output, settings.expectations)
    return outcomes.filter("row_count > 0").orderBy("table_name", "outcome")


def _run_properties(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Refresh the property base from the assessor's files."""
    storage.require_source_outside_output(spark, args.sources, args.output)
    with open_sources(spark, args.sources, settings) as tables:
        return refresh_property_base(tables, args.output).groupBy("outcome").count()


def _run_analyses(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Export the six analysis results."""
    return export_results(spark, args.sources, args.results, settings)


def _run_dashboards(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Build the seven dashboard tables from saved results."""
    return export_dashboards(spark, args.results, args.output, settings)


def _run_review(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Build the review pack from saved results."""
    index = write_review_pack(spark, args.results, args.output)
    return index.filter("place = 1").orderBy("section")


def _run_summary(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Write a draft summary of the latest month to a single Markdown file."""
    control_table = "monthly_control_totals"
    with open_sources(spark, args.sources, settings, only=[control_table]) as tables:
        summary, failed = write_summary(
            tables[control_table], args.results, args.output, settings
        )
    if failed:
        raise InputError("The summary is blocked until its inputs pass their checks")
    return summary.drop("markdown")


def _run_flatten(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Copy small saved tables to one CSV file each."""
    file_names = copy_as_single_files(spark, args.tables, args.output)
    return create_literal_df(
        spark, [(name,) for name in file_names], "file_name string"
    )


def _run_comparables(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Load the assessor's raw files into a typed table."""
    storage.require_source_outside_output(spark, args.files, args.output)
    df = load_comparables(
        read_numbered_lines(spark, args.files), args.output, args.strict
    )
    return df.groupBy("file_name").count().orderBy("file_name")


def _run_malformed(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Show the malformed records that prevent a CSV source from loading."""
    return StagedCsv.of(open_csv(spark, args.source)).malformed_records()


def _run_merge(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge an incremental load of a table into its store."""
    storage.require_source_outside_output(spark, args.sources, args.store)
    store = STORES[args.table](spark, args.store)
    with open_sources(spark, args.sources, settings, only=[args.table]) as tables:
        store.apply(tables[args.table])
    return store.current()


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Process the files added to a Parquet table since the job last ran."""
    storage.require_source_outside_output(spark, args.sources, args.store)
    job_class = STREAMS[args.job]
    if job_class is TenantArrears:
        job = job_class(
            spark, args.store, ParquetFolder(spark, args.sources), settings.thresholds
        )
    else:
        job = job_class(spark, args.store)
    job.start(
        read_table_stream(spark, args.sources, job.source), args.every
    ).awaitTermination()
    return job.current()


def _run_fit(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Fit a model, and save it with its quality report and its predictions."""
    storage.require_source_outside_output(spark, args.sources, args.output)
    with open_sources(spark, args.sources, settings) as tables:
        predictions = _call_with_supported_options(
            MODELS[args.model], tables, args.output, cutoff=settings.holdout_start
        )
        return storage.save_parquet(
            predictions, storage.join(args.output, "predictions")
        )


def _run_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run one query over a folder of Parquet tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise InputError(f"There is no query named {args.name}")
    df = _call_with_supported_options(
        queries[args.name], spark, args.sources, settings=settings
    )
    if not args.output:
        return df
    storage.require_source_outside_output(spark, args.sources, args.output)
    return write_csv(df, storage.join(args.output, args.name)).read(df.schema)


COMMANDS = {
    "refresh": (_run_refresh, ["sources", "output"]),
    "validate": (_run_validate, ["sources", "output"]),
    "salvage": (_run_salvage, ["sources", "output", "--strict"]),
    "publish": (_run_publish, ["sources", "output"]),
    "properties": (_run_properties, ["sources", "output"]),
    "analyses": (_run_analyses, ["sources", "results"]),
    "dashboards": (_run_dashboards, ["results", "output"]),
    "review": (_run_review, ["results", "output"]),
    "summary": (_run_summary, ["sources", "results", "output"]),
    "flatten": (_run_flatten, ["tables", "output"]),
    "comparables": (_run_comparables, ["files", "output", "--strict"]),
    "malformed": (_run_malformed, ["source"]),
    "merge": (_run_merge, ["table", "sources", "store"]),
    "stream": (_run_stream, ["job", "sources", "store", "--every"]),
    "fit": (_run_fit, ["model", "sources", "output"]),
    "query": (_run_query, ["name", "sources", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("brickledger", description=__doc__)
    parser.add_argument(
        "--settings", metavar="FILE", help="TOML file of limits and expectations"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the name and purpose of every query.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<34}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("brickledger").setLevel(logging.INFO)
    try:
        settings = read_settings(args.settings) if args.settings else DEFAULT_SETTINGS
        spark = build_session()
        with storage.job_scope(spark):
            args.run(spark, args, settings).show(MAX_DISPLAY_ROWS, truncate=60)
    except InputError as error:
        print(f"brickledger: {error}", file=sys.stderr)
        return 1
    return 0
