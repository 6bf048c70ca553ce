"""Job entry points that read a Parquet directory and write to a new path in shared storage."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.operators.frames import cast_decimals_to_double
from brickledger.plans import property_base, publishing
from brickledger.plans.exports import export_dashboards, export_results
from brickledger.plans.review import write_review_pack
from brickledger.plans.summary import REPORT_NAME, write_summary
from brickledger.plans.validation import validate
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.parquet import (
    ParquetFolder,
    read_with_inferred_schema,
    table_path,
)


def validate_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run all checks on all sources, write the validation report, and return the check results."""
    report = validate(read_with_inferred_schema(spark, data_dir), settings.expectations)
    report.save(storage.new_temp_path(spark, "validation"))
    return report.checks


def validation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of failed, warning and passed checks in each area."""
    return validate(
        read_with_inferred_schema(spark, data_dir), settings.expectations
    ).summary


def validation_exceptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the checks that failed or raised a warning, failures first."""
    return validate(
        read_with_inferred_schema(spark, data_dir), settings.expectations
    ).exceptions


def export_analysis_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the six analyses as sorted CSV, and return a receipt for each."""
    results_dir = storage.new_temp_path(spark, "results")
    return export_results(spark, ParquetFolder(spark, data_dir), results_dir, settings)


def _export_results_to_dir(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    results_dir = storage.new_temp_path(spark, "results")
    export_results(spark, ParquetFolder(spark, data_dir), results_dir, settings)
    return results_dir


def export_dashboard_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the analyses, then the seven dashboard tables, and return a receipt for each table."""
    results_dir = _export_results_to_dir(spark, data_dir, settings)
    return export_dashboards(
        spark, results_dir, storage.new_temp_path(spark, "dashboards"), settings
    )


def management_review_pack(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the analyses, then the review pack, and return the index of its ranked lists."""
    results_dir = _export_results_to_dir(spark, data_dir, settings)
    return write_review_pack(spark, results_dir, storage.new_temp_path(spark, "review"))


def monthly_summary_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the monthly report, then the Markdown draft. Returns no rows if the quality gate fails."""
    control_totals_df = spark.read.parquet(
        table_path(data_dir, "monthly_control_totals")
    )
    output_dir = storage.new_temp_path(spark, "summary")
    export_results(
        spark,
        ParquetFolder(spark, data_dir),
        output_dir,
        settings,
        analyses=[REPORT_NAME],
    )
    summary_path = storage.join(output_dir, "monthly_summary.md")
    return write_summary(control_totals_df, output_dir, summary_path, settings).summary


def publish_clean_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the valid fact rows, quarantine the rest, and return the totals by outcome."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = storage.new_temp_path(spark, "clean-facts")
    return cast_decimals_to_double(
        publishing.publish_clean_facts(tables, output_dir, settings.expectations)
    )


def refresh_property_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the properties with their latest tax lot assessments, and return each one's outcome."""
    output_dir = storage.new_temp_path(spark, "property-base")
    return cast_decimals_to_double(
        property_base.refresh_property_base(ParquetFolder(spark, data_dir), output_dir)
    )
