"""Lossless reading and writing of UTF-8 CSV files with a header row.

A CSV source is a single file or a directory of part files that each start with the header. Empty
fields are read as null; all other text is preserved, including whitespace and ``NA``. Every source
uses Spark's CSV reader with the same options. Quoted fields may contain line breaks, so files are
not splittable and each is read by a single task.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from brickledger.errors import InputError
from brickledger.sources import storage
from brickledger.sources.schemas import TEXT, schema

# Maximum rows per output part file, keeping each small enough for a single task to read.
ROWS_PER_FILE = 500_000

_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class CsvSource:
    """A CSV source with a parsed header."""

    spark: SparkSession
    path: str
    columns: tuple[str, ...]
    # Taken from the header line. Auto-detection would normalize line breaks in quoted fields.
    line_end: str = "\n"

    def read(self, declared_schema: StructType | None = None) -> DataFrame:
        """Read a saved output in header order. Columns not in ``declared_schema`` are strings."""
        types = {field.name: field.dataType for field in declared_schema or []}
        return self._parse(
            {name: types.get(name, TEXT) for name in self.columns}, mode="FAILFAST"
        )

    def records(self, corrupt_record_col: str) -> DataFrame:
        """Read all fields as strings.

        Records with the wrong field count also store their raw text in ``corrupt_record_col``.
        """
        types = dict.fromkeys([*self.columns, corrupt_record_col], TEXT)
        return self._parse(
            types, mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt_record_col
        )

    def lines(self) -> DataFrame:
        return self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)

    def files(self) -> DataFrame:
        """Return one row per file. File content is only read if that column is selected."""
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)

    def _parse(self, types: Mapping[str, DataType], **options: str) -> DataFrame:
        reader = self.spark.read.schema(schema(**types))
        return reader.options(**_READ_OPTIONS, **options).csv(
            self.path, lineSep=self.line_end
        )


def open_csv(
    spark: SparkSession, path: str, declared_schema: StructType | None = None
) -> CsvSource:
    """Read the header, raising ``InputError`` if the source is empty or has no valid header row."""
    files = storage.list_files_recursive(spark, path)
    if not files or not all(file.size for file in files):
        empty_paths = ", ".join(file.path for file in files if not file.size) or path
        raise InputError(f"Empty CSV source: {empty_paths}")

    first_line = spark.read.text(files[0].path, lineSep="\n").first()
    header = first_line.value if first_line else ""
    columns = tuple(next(csv.reader(header.split("\r")[:1]), []))
    overlaps_schema = not declared_schema or not set(declared_schema.names).isdisjoint(
        columns
    )
    if not (
        columns
        and all(columns)
        and len(set(columns)) == len(columns)
        and overlaps_schema
    ):
        raise InputError(f"No header row in {files[0].path}")
    return CsvSource(spark, path, columns, "\r\n" if header.endswith("\r") else "\n")


def write_csv(rows: DataFrame, path: str) -> CsvSource:
    """Overwrite ``path`` with CSV part files with headers. File name order preserves row order."""
    storage.require_safe_overwrite(rows.sparkSession, path)
    rows.write.options(
        **storage.STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return CsvSource(rows.sparkSession, path, tuple(rows.columns))
