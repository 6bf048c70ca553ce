"""The common schema for check results, with helpers to build and summarize them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count_if,
    inline,
    lit,
    when,
)

from brickledger.functions.expressions import ColumnOrName, as_column, records
from brickledger.functions.labels import ordinal
from brickledger.operators.frames import missing_columns
from brickledger.operators.ordering import with_row_number
from brickledger.sources.parquet import Tables

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
CHECK_COLUMNS = ("area", "check_name", "status", "failures", "detail")

Check = dict[str, object]


def can_check(tables: Tables, table: str, columns: Iterable[str]) -> bool:
    return table in tables and not missing_columns(tables[table], columns)


def verdict(failures: ColumnOrName, severity: str = FAIL) -> Column:
    return when(as_column(failures) == 0, PASS).otherwise(severity)


def check(
    name: str | Column,
    failures: Column,
    detail: Column,
    severity: str = FAIL,
    **figures: Column,
) -> Check:
    """Define a check as column expressions evaluated against a row of metrics."""
    return {
        "check_name": name,
        "status": verdict(failures, severity),
        "failures": failures.cast("long"),
        **figures,
        "detail": detail,
    }


def build_check_results(
    metrics_df: DataFrame, area: str | Column, *checks: Check
) -> DataFrame:
    """Evaluate each check against each row of metrics, returning one result row per pair."""
    return metrics_df.select(lit(area).alias("area"), inline(records(checks)))


def format_list(items: Column) -> Column:
    """Format an array as comma-separated text for a ``detail`` message, or "none" if empty."""
    return when(array_size(items) > 0, array_join(items, ", ")).otherwise("none")


def validation_summary(checks: DataFrame) -> DataFrame:
    """Count the checks in each area by status."""
    counts = [
        count_if(col("status") == status).alias(f"{status.lower()}_count")
        for status in (FAIL, WARN, PASS)
    ]
    return checks.groupBy("area").agg(*counts)


def validation_exceptions(checks: DataFrame) -> DataFrame:
    """Return the checks that did not pass, numbered with failures before warnings."""
    sort_keys = [ordinal("status", (FAIL, WARN)), "area", "check_name"]
    return with_row_number(checks.filter(col("status") != PASS), sort_keys)
