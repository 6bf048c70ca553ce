"""Queries over the assessor's raw files, read from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.sources import comparables, storage
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.schemas import COMPARABLE_LINES


def load_comparable_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the assessor's raw lines into a saved, typed table, setting malformed lines aside."""
    lines_df = ParquetFolder(spark, data_dir)[COMPARABLE_LINES]
    return comparables.load_comparables(
        lines_df, storage.new_temp_path(spark, "comparables")
    )


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and lines that would fail a strict load, with the reason for each."""
    lines_df = ParquetFolder(spark, data_dir)[COMPARABLE_LINES]
    return comparables.Delivery.of_whole_files(lines_df).faults()
