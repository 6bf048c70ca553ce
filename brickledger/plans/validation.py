"""Run all structure, key, date, business-rule and reconciliation checks as a single job."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from brickledger.errors import InputError
from brickledger.operators.frames import create_literal_df, union_all
from brickledger.plans.inputs import stage_sources
from brickledger.plans.outputs import save_tables
from brickledger.quality import profile, reconciliation, rules, structure
from brickledger.quality.checks import (
    CHECK_COLUMNS,
    can_check,
    check,
    build_check_results,
    validation_exceptions,
    validation_summary,
)
from brickledger.quality.comparable_files import check_comparable_files
from brickledger.quality.coverage import check_month_coverage, get_monthly_tables
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.quality.foreign_keys import (
    check_foreign_keys,
    get_checkable_foreign_keys,
)
from brickledger.session import run_concurrently
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.csv_files import CsvSource
from brickledger.sources.csv_folder import Sources
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import COMPARABLE_LINES, COMPARABLE_LINES_SCHEMA
from brickledger.sources.storage import materialize

MALFORMED_RECORDS_CHECK = "malformed records"


@dataclass(frozen=True)
class ValidationReport:
    """Materialized validation results. Using them does not re-read the sources."""

    checks: DataFrame
    table_profile: DataFrame
    null_profile: DataFrame
    # None if a table required for reconciliation is missing.
    reconciliation: DataFrame | None

    @property
    def summary(self) -> DataFrame:
        return validation_summary(self.checks)

    @property
    def exceptions(self) -> DataFrame:
        return validation_exceptions(self.checks)

    def save(self, folder: str) -> None:
        """Overwrite all report tables, writing an empty reconciliation table if there is none."""
        empty_df = create_literal_df(self.checks.sparkSession, [], "metric string")
        reconciliation_df = (
            empty_df if self.reconciliation is None else self.reconciliation
        )
        tables = {
            "checks": self.checks.orderBy("area", "check_name"),
            "validation_summary": self.summary.orderBy("area"),
            "validation_exceptions": self.exceptions,
            "table_profile": self.table_profile.orderBy("table_name"),
            "null_profile": self.null_profile.orderBy(
                "table_name",
                "missing_rows",
                "column_name",
                ascending=[True, False, True],
            ),
            "reconciliation": reconciliation_df.orderBy("metric"),
        }
        save_tables(tables, folder)


def _plan_validation_passes(
    tables: Tables, expectations: Expectations
) -> dict[str, Callable[[], DataFrame]]:
    """Return the passes that can run on the available tables. Each yields at most a few dozen rows."""

    def compute_stats_with_rules() -> DataFrame:
        expectation_rules = [
            *rules.parse_rules(tables, expectations),
            *rules.identity_rules(expectations),
        ]
        return profile.compute_table_stats(
            tables, [*expectation_rules, *rules.business_rules()]
        )

    passes = {
        "repeats": lambda: profile.count_duplicates(tables, expectations.tables),
        "tallies": compute_stats_with_rules,
    }
    if get_checkable_foreign_keys(tables, expectations):
        passes["foreign keys"] = lambda: check_foreign_keys(tables, expectations)
    if can_check(tables, COMPARABLE_LINES, COMPARABLE_LINES_SCHEMA.names):
        lines = tables[COMPARABLE_LINES]
        passes["comparables"] = lambda: check_comparable_files(lines, expectations)
    if get_monthly_tables(tables, expectations):
        passes["coverage"] = lambda: check_month_coverage(tables, expectations)
    if rules.can_check_duplicate_flag(tables):
        passes["duplicate flag"] = lambda: rules.check_duplicate_flag(tables)
    if reconciliation.can_reconcile(tables):
        passes["reconciliation"] = lambda: reconciliation.reconcile_control_totals(
            reconciliation.reconciliation_differences(tables, expectations),
            expectations,
        )
    return passes


def validate(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> ValidationReport:
    """Validate the raw source tables without aborting on bad values, failed checks or missing tables.

    Each table's row-level rules and profile are computed in a single scan.
    """
    tables = dict(tables)
    if not tables:
        raise InputError("There are no source tables to validate")
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark,
        {
            name: lambda build=build: materialize(build())
            for name, build in _plan_validation_passes(tables, expectations).items()
        },
    )
    table_stats = results.pop("tallies")
    duplicate_counts = results.pop("repeats")
    reconciliation_df = results.pop("reconciliation", None)

    checks = [
        structure.check_table_structure(table_stats, expectations),
        structure.check_duplicates_nulls_keys(
            table_stats, duplicate_counts, expectations
        ),
        rules.build_rule_results(table_stats),
        *results.values(),
    ]
    if reconciliation_df is not None:
        checks.append(reconciliation.check_reconciliation(reconciliation_df))
    return ValidationReport(
        checks=materialize(union_all(df.select(*CHECK_COLUMNS) for df in checks)),
        table_profile=profile.table_profile(table_stats, duplicate_counts),
        null_profile=profile.null_profile(table_stats),
        reconciliation=reconciliation_df,
    )


def validate_delivery(
    sources: Sources, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> ValidationReport:
    """Run :func:`validate` and also check the formatting of the CSV exports.

    An unparseable month or number fails its column's parse check. It is not counted as a missing
    value, and all other checks treat it as null. An export with malformed records gets an
    additional check that reports them.
    """
    validate_tables = partial(
        validate, sources.tables(with_unreadable_cells=True), expectations
    )
    if not sources.exports:
        return validate_tables()
    passes = {
        "tables": validate_tables,
        "files": lambda: materialize(_check_malformed_records(sources)),
    }
    report, malformed_checks = run_concurrently(sources.spark, passes).values()
    return replace(report, checks=report.checks.unionByName(malformed_checks))


def _check_malformed_records(sources: Sources) -> DataFrame:
    malformed = union_all(
        export.malformed_records().withColumn("area", lit(name))
        for name, export in sources.exports.items()
    )
    counts = malformed.groupBy("area").agg(
        count("*").alias("n"), F.min("file_name").alias("file")
    )
    detail = format_string(
        "%s records or files are malformed, such as in %s", "n", "file"
    )
    return build_check_results(
        counts, col("area"), check(MALFORMED_RECORDS_CHECK, col("n"), detail)
    )


def validate_folder(
    spark: SparkSession,
    source_dir: str,
    report_dir: str,
    comparable_lines: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all checks on a source folder, save the report, and return the saved check results."""
    storage.require_source_outside_output(spark, source_dir, report_dir)
    with storage.job_scope(spark):
        sources = stage_sources(spark, source_dir, settings, comparable_lines)
        report = validate_delivery(sources, settings.expectations)
        report.save(report_dir)
    saved_checks = CsvSource(spark, storage.join(report_dir, "checks"), CHECK_COLUMNS)
    return saved_checks.read(report.checks.schema)
