"""Write a job's output tables and compute their row counts and control totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from brickledger.errors import InputError
from brickledger.functions.expressions import alias_columns, quoted
from brickledger.functions.numbers import sum_or_zero
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.csv_files import write_csv
from brickledger.sources.schemas import TEXT

MAX_SINGLE_FILE_BYTES = 32 * 2**20


def save_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each table as CSV to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writers = {
        name: partial(write_csv, df, storage.join(output_dir, name))
        for name, df in tables.items()
    }
    run_concurrently(spark, writers)


def build_receipt(
    output_name: str, output_df: DataFrame, control_column: str
) -> DataFrame:
    """Return one row with an output's row count, column count and control total.

    The control total is the sum of ``control_column``, or of its lengths for a string column.
    """
    control_value = col(quoted(control_column))
    if output_df.schema[control_column].dataType == TEXT:
        control_value = length(control_value)
    return output_df.agg(
        *alias_columns(
            output_name=lit(output_name),
            row_count=count("*"),
            column_count=lit(len(output_df.columns)),
            control_total=sum_or_zero(control_value).cast("double"),
        )
    )


def copy_as_single_files(
    spark: SparkSession,
    outputs_dir: str,
    target_dir: str,
    max_bytes: int = MAX_SINGLE_FILE_BYTES,
) -> list[str]:
    """Merge each table's part files into ``<name>.csv``, for desktop tools that need a fixed name.

    Fails before copying anything if a table is uncommitted or larger than ``max_bytes``.
    """
    table_dirs = [
        entry for entry in storage.entries(spark, outputs_dir) if entry.is_folder
    ]
    part_files = {
        table_dir: storage.entries(spark, table_dir.path) for table_dir in table_dirs
    }
    for table_dir, files in part_files.items():
        if not storage.is_committed(spark, table_dir.path):
            raise InputError(f"{table_dir.path} is not a finished table")
        if sum(file.size for file in files) > max_bytes:
            raise InputError(
                f"{table_dir.name} is too large for one file; use its parts"
            )

    for table_dir, files in part_files.items():
        first_part, *other_parts = (
            storage.read_text(spark, file.path) for file in files
        )
        text = first_part + "".join(part.partition("\n")[2] for part in other_parts)
        storage.write_text(
            spark, storage.join(target_dir, f"{table_dir.name}.csv"), text
        )
    return [f"{table_dir.name}.csv" for table_dir in table_dirs]
