"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from brickledger import plain_sql
from brickledger.sources.schemas import SOURCE_SCHEMAS, SOURCE_SPECS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _coerce_value(value, data_type):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling omitted columns with null.

    Decimals may be passed as numbers and dates as ISO strings.
    """
    typed_rows = [
        {name: _coerce_value(v, schema[name].dataType) for name, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema=to_arrow_schema(schema))


def make_source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a source table, generating sequential ids for rows that omit the key column."""
    key = SOURCE_SPECS[name].key if name in SOURCE_SPECS else None
    keyed_rows = [
        {key: f"row-{i:06d}", **row} if key else row for i, row in enumerate(rows)
    ]
    return make_arrow_table(SOURCE_SCHEMAS[name], keyed_rows)


def make_rows(columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def portfolio(spark: SparkSession, **rows: Iterable[dict]) -> dict[str, DataFrame]:
    """Build a DataFrame for every source table. Tables default to empty."""
    return {
        name: spark.createDataFrame(make_source_table(name, rows.get(name, [])), schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write every source table as a Parquet file. Tables default to empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_source_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, forcing evaluation of every column."""
    grouped = rows.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS content"
    ).groupBy("task")
    counts = [row[1] for row in grouped.agg(count("*"), F.max("content")).collect()]
    return max(counts) / sum(counts)


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read the part files of a CSV output in name order, using Python's csv module."""
    rows = []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def write_csv_exports(
    data_dir: str, folder: Path, line_end: str = "\n", bom: bool = False
) -> str:
    """Export each typed Parquet table to a single CSV file, using Python's csv module."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in SOURCE_SPECS.items():
        encoding = "utf-8-sig" if bom else "utf-8"
        with (folder / f"{name}.csv").open("w", newline="", encoding=encoding) as file:
            writer = csv.DictWriter(file, spec.schema.names, lineterminator=line_end)
            writer.writeheader()
            writer.writerows(read_rows(data_dir, name))
    return str(folder)


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def _normalize_row(row: Sequence) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, float(f"{v:.10g}") if isinstance(v, float) else v) for v in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-13)
    return left == right


def sort_rows(
    rows: Iterable, keys: str, get_value=lambda row, column: row[column]
) -> list:
    """Stable-sort rows by space-separated column names. A leading minus means descending."""
    rows = list(rows)
    for key in reversed(keys.split()):
        rows.sort(
            key=lambda row: get_value(row, key.lstrip("-")), reverse=key.startswith("-")
        )
    return rows


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n{got}\n!=\n{want}"
    assert len(actual) == len(expected)


def assert_matches_named_sql(
    df: DataFrame, name: str, data_dir: str, free_text_columns: Sequence[str] = ()
) -> None:
    """Assert that columns, types and rows match the named SQL, excluding free-text columns."""
    assert_matches_sql_text(
        df.drop(*free_text_columns), plain_sql.load_statement(name), data_dir
    )


def assert_matches_sql_text(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(data_dir, sql)
    types = [
        SPARK_TYPES.get(str(dtype).split("(")[0], str(dtype))
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())
