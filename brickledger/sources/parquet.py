"""Read source tables from a folder of ``<name>.parquet`` files or datasets."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brickledger.errors import MissingTableError
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.schemas import SOURCE_SCHEMAS

# The input to every analysis: source tables keyed by name. A plain dict of DataFrames works.
Tables = Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return storage.join(folder, f"{name}.parquet")


class ParquetFolder(Tables):
    """A mapping of the source tables in a folder, each loaded lazily with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(f"No source table {name} in {self._folder}")
        if name not in self._opened:
            reader = self._spark.read.schema(SOURCE_SCHEMAS[name])
            self._opened[name] = reader.parquet(table_path(self._folder, name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._opened or (
            name in SOURCE_SCHEMAS
            and storage.exists(self._spark, table_path(self._folder, name))
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in SOURCE_SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def read_with_inferred_schema(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(SOURCE_SCHEMAS)
) -> Tables:
    """Read the tables that exist, inferring each schema from its Parquet files."""
    paths = {name: table_path(folder, name) for name in names}
    existing_paths = {
        name: path for name, path in paths.items() if storage.exists(spark, path)
    }
    return run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, path)
            for name, path in existing_paths.items()
        },
    )
