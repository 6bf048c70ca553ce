"""Stage and load a directory of source tables for the duration of a job."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from brickledger.errors import InputError
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.csv_folder import Sources, find_csv_sources, stage_csv_sources
from brickledger.sources.parquet import Tables, read_with_inferred_schema
from brickledger.sources.schemas import COMPARABLE_LINES, SOURCE_SCHEMAS


def require_tables(tables: Tables, names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in tables]:
        raise InputError(f"Missing sources: {', '.join(missing)}")


def stage_sources(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    comparable_lines: DataFrame | None = None,
    only: Collection[str] = (),
) -> Sources:
    """Load the Parquet tables and stage the CSV exports in ``folder`` without validating the data.

    ``comparable_lines`` supplies the assessor's files from another location. If ``only`` is given,
    just those tables are loaded, and all of them are required.
    """
    csv_paths = find_csv_sources(spark, folder, settings.table_names)
    staged = stage_csv_sources(
        spark, {n: p for n, p in csv_paths.items() if not only or n in only}
    )
    other_tables = {
        **read_with_inferred_schema(spark, folder, only or SOURCE_SCHEMAS),
        **staged.others,
    }
    if comparable_lines is not None:
        other_tables[COMPARABLE_LINES] = comparable_lines
    require_tables({**other_tables, **staged.exports}, only)
    if not (other_tables or staged.exports):
        raise InputError(f"No CSV or Parquet sources in {folder}")
    return replace(staged, others=other_tables)


@contextmanager
def open_sources(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    only: Collection[str] = (),
) -> Iterator[Tables]:
    """Yield the tables in ``folder`` if they load without data loss. Staged data is deleted on exit."""
    with storage.job_scope(spark):
        sources = stage_sources(spark, folder, settings, only=only)
        sources.require_sound(exact_values=settings.strict_values)
        yield sources.tables()
