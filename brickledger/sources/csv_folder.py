"""Load a folder of CSV exports as named, typed tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brickledger.errors import InputError
from brickledger.functions.expressions import quoted
from brickledger.operators.frames import union_all
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.csv_files import open_csv
from brickledger.sources.csv_staging import StagedCsv
from brickledger.sources.parquet import Tables, table_path
from brickledger.sources.schemas import COMPARABLE_LINES, SOURCE_SCHEMAS
from brickledger.sources.text_lines import read_numbered_lines

ASSESSOR_FILES_DIR = "comparable_rentals"

_CSV_SUFFIX_PATTERN = re.compile(r"\.csv(\.gz|\.bz2)?$")
_UNREADABLE_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\.NO_HINT\] (.*?)\s+SQLSTATE", re.DOTALL
)


@dataclass(frozen=True)
class Sources:
    """An input batch: staged CSVs (``exports``) and tables that need no parsing (``others``)."""

    spark: SparkSession
    exports: Mapping[str, StagedCsv]
    others: Tables

    def tables(self, with_unreadable_cells: bool = False) -> dict[str, DataFrame]:
        """Return all tables by name. The CSV export takes precedence on a name conflict."""
        parsed = {
            name: csv.table(with_unreadable_cells) for name, csv in self.exports.items()
        }
        return {**self.others, **parsed}

    def require_sound(self, exact_values: bool = True) -> None:
        """Raise on malformed records and, if ``exact_values`` is set, on lossy casts."""

        def validate_table(table: str) -> None:
            try:
                self.exports[table].require_whole_records()
                if exact_values:
                    self.exports[table].require_exact_values()
            except InputError as error:
                raise InputError(f"Cannot load {table}: {error}") from None

        run_concurrently(
            self.spark,
            {table: partial(validate_table, table) for table in self.exports},
        )


def find_csv_sources(
    spark: SparkSession, folder: str, table_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map table names to ``<name>.csv`` files and ``<name>`` folders that contain CSV files.

    ``table_names`` maps a source name to its table name where the two differ.
    """

    def is_csv_source(entry: storage.FileEntry) -> bool:
        children = storage.entries(spark, entry.path) if entry.is_folder else []
        return any(_CSV_SUFFIX_PATTERN.search(item.name) for item in [entry, *children])

    sources: dict[str, str] = {}
    for entry in filter(is_csv_source, storage.entries(spark, folder)):
        name = _CSV_SUFFIX_PATTERN.sub("", entry.name)
        table = (table_names or {}).get(name, name)
        if sources.setdefault(table, entry.path) != entry.path:
            raise InputError(
                f"Two sources hold {table}: {sources[table]} and {entry.path}"
            )
    return sources


def stage_csv_sources(spark: SparkSession, paths: Mapping[str, str]) -> Sources:
    """Parse each source once into Parquet, so that later jobs read only the columns they need.

    Staging fails only if a file cannot be split into records: its header is missing, or text
    follows a closing quote. The ``comparable_rentals`` source contains the assessor's raw files,
    which are expected to be malformed, so it is loaded as a table of raw lines.
    """

    def stage_table(table: str) -> StagedCsv:
        schema = SOURCE_SCHEMAS.get(table)
        try:
            return StagedCsv.of(open_csv(spark, paths[table], schema), schema)
        except (Py4JJavaError, PySparkException) as error:
            if cause := _UNREADABLE_FILE_PATTERN.search(str(error)):
                hint = "Check its header and its quotes."
                raise InputError(
                    f"Cannot load {table}: {cause.group(1)} {hint}"
                ) from error
            raise

    tasks = {
        table: partial(stage_table, table)
        for table in paths
        if table != ASSESSOR_FILES_DIR
    }
    raw_tables = {}
    if ASSESSOR_FILES_DIR in paths:
        raw_tables[COMPARABLE_LINES] = read_numbered_lines(
            spark, paths[ASSESSOR_FILES_DIR]
        )
    return Sources(spark, run_concurrently(spark, tasks), raw_tables)


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    table_names: Mapping[str, str] | None = None,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """Load each CSV source in a folder as a typed table and register it as a temporary view.

    Malformed records always fail the load. With ``strict``, so do values that cannot be cast
    losslessly, ignoring floating-point error. Otherwise those values are rounded or set to null.
    """
    paths = find_csv_sources(spark, folder, table_names)
    if not paths:
        raise InputError(f"No CSV sources in {folder}")
    sources = stage_csv_sources(spark, paths)
    sources.require_sound(exact_values=strict)
    tables = sources.tables()
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))
    return tables


def salvage_csv_sources(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write each source's recoverable rows to ``<name>.parquet`` and return the saved ``faults``.

    Records with the wrong field count are dropped. Each dropped record and each rounded or
    unparseable cell is reported in ``faults`` with its file and row. With ``strict``, a malformed
    record raises before any output is overwritten.
    """
    if not paths.keys() - {ASSESSOR_FILES_DIR}:
        raise InputError("There are no CSV sources to load")
    for path in paths.values():
        storage.require_source_outside_output(spark, path, output_dir)
    with storage.job_scope(spark):
        sources = stage_csv_sources(spark, paths)
        if strict:
            sources.require_sound(exact_values=False)
        parse_errors_df = union_all(
            errors_df.select(lit(name).alias("table_name"), "*")
            for name, csv in sources.exports.items()
            for errors_df in (csv.malformed_records(), csv.flawed_cells())
        )
        write_tasks = {
            name: partial(storage.save_parquet, df, table_path(output_dir, name))
            for name, df in {**sources.tables(), "faults": parse_errors_df}.items()
        }
        return run_concurrently(spark, write_tasks)["faults"]
