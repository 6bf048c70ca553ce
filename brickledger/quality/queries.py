"""Entry points for running individual profiles and checks on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.analyses.monthly import monthly_management_report
from brickledger.operators.frames import cast_decimals_to_double
from brickledger.quality import (
    comparable_files,
    completeness,
    coverage,
    foreign_keys,
    profile,
    reconciliation,
    rules,
    structure,
)
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources.parquet import (
    ParquetFolder,
    read_with_inferred_schema,
    table_path,
)
from brickledger.sources.schemas import COMPARABLE_LINES, SOURCE_SPECS

LARGEST_TABLES = ("accounts_receivable", "vendor_invoices", "work_orders")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column, duplicate and null counts for each source table."""
    tables = read_with_inferred_schema(spark, data_dir)
    return profile.table_profile(
        profile.compute_table_stats(tables), profile.count_duplicates(tables)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source columns have missing values, and how many."""
    return profile.null_profile(
        profile.compute_table_stats(
            read_with_inferred_schema(spark, data_dir, SOURCE_SPECS)
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the three largest tables."""
    return profile.approx_column_cardinality(
        read_with_inferred_schema(spark, data_dir, LARGEST_TABLES)
    )


def check_table_structure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the expected tables are present, with the expected row counts and columns."""
    table_stats = profile.compute_table_stats(
        read_with_inferred_schema(spark, data_dir)
    )
    return structure.check_table_structure(table_stats, settings.expectations).drop(
        "detail"
    )


def check_duplicates_nulls_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check for duplicate rows, nulls in required columns and primary key violations."""
    tables = read_with_inferred_schema(spark, data_dir, SOURCE_SPECS)
    table_stats = profile.compute_table_stats(tables)
    duplicate_counts = profile.count_duplicates(tables)
    return structure.check_duplicates_nulls_keys(
        table_stats, duplicate_counts, settings.expectations
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the twelve foreign keys and report a sample of orphaned values."""
    return foreign_keys.check_foreign_keys(ParquetFolder(spark, data_dir)).drop(
        "detail"
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphaned foreign key value with its row count."""
    return foreign_keys.orphan_keys(ParquetFolder(spark, data_dir))


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable values in each date or year column."""
    return rules.check_rules(ParquetFolder(spark, data_dir), rules.date_rules()).drop(
        "detail"
    )


def check_month_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each monthly table covers exactly the months of the reporting year."""
    tables = ParquetFolder(spark, data_dir)
    return coverage.check_month_coverage(tables, settings.expectations).drop("detail")


def check_accounting_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check stored variances, NOI, EBITDA, balances and weighted rents against their components."""
    tables = ParquetFolder(spark, data_dir)
    checks = rules.check_rules(tables, rules.identity_rules(settings.expectations))
    return checks.drop("checked_rows", "detail")


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that fractions are in range, leases end after they start, and flags match the data."""
    tables = ParquetFolder(spark, data_dir)
    checks = rules.check_rules(tables, rules.business_rules()).drop("checked_rows")
    return checks.unionByName(rules.check_duplicate_flag(tables)).drop("detail")


def rule_violation_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the records that violate an accounting identity or business rule."""
    return rules.rule_violation_rows(
        ParquetFolder(spark, data_dir), settings.expectations
    )


def check_comparable_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check headers, field counts, duplicates, nulls and report years in the assessor's files."""
    lines = ParquetFolder(spark, data_dir)[COMPARABLE_LINES]
    return comparable_files.check_comparable_files(lines, settings.expectations).drop(
        "detail"
    )


def reconciliation_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute nineteen monthly metrics from the fact tables and compare to the control totals."""
    tables = ParquetFolder(spark, data_dir)
    return reconciliation.reconciliation_differences(tables, settings.expectations)


def reconcile_control_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the reported control totals match the fact tables for each metric."""
    differences = reconciliation_differences(spark, data_dir, settings)
    return reconciliation.reconcile_control_totals(differences, settings.expectations)


def summary_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the control totals and monthly report are valid inputs for the summary."""
    control_totals = spark.read.parquet(table_path(data_dir, "monthly_control_totals"))
    report = monthly_management_report(ParquetFolder(spark, data_dir))
    return coverage.summary_input_gate(control_totals, report)


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact table's rows by monthly report inclusion and exclusion reason."""
    return cast_decimals_to_double(
        completeness.report_coverage(ParquetFolder(spark, data_dir))
    )


def financial_reporting_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find properties missing monthly financials in the reporting year."""
    tables = ParquetFolder(spark, data_dir)
    return completeness.financial_reporting_gaps(tables, settings.reporting_year)


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor name spellings that differ from the vendor master."""
    return completeness.vendor_name_variants(ParquetFolder(spark, data_dir))
