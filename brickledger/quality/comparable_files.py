"""Data quality checks for the assessor's raw comparable rental files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    greatest,
    lit,
    when,
)

from brickledger.functions.expressions import alias_columns
from brickledger.functions.numbers import sum_or_zero
from brickledger.functions.parsing import whole_number
from brickledger.quality.checks import FAIL, WARN, Check, check, build_check_results
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.quality.structure import (
    DOCUMENTED_NULLS_CHECK,
    filter_applicable_checks,
    row_count_check,
)
from brickledger.sources.comparables import ACCEPTED, COLUMNS, Delivery

CHECK_AREA = "comparable_rentals"
# The assessor is known to omit these values occasionally.
NULLABLE_COLUMNS = ("year_built", "estimated_expense", "full_market_value")


def _count_check(
    name: str, count_column: str, description: str, severity: str = FAIL
) -> Check:
    return check(
        name,
        col(count_column),
        format_string(f"%s {description}", count_column),
        severity,
    )


def _count_null_cells(columns: Iterable[str]) -> Column:
    nulls_per_line = " + ".join(f"int({column} IS NULL)" for column in columns)
    return sum_or_zero(expr(f"copies * ({nulls_per_line})"))


def check_comparable_files(
    lines: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Check file headers and field counts, plus duplicates, nulls and years in accepted lines."""
    delivery = Delivery.of_whole_files(lines)
    year = col("report_year")
    is_invalid_year = year.isNotNull() & ~whole_number(year).between(
        1000, 9999
    ).eqNullSafe(True)
    counts = alias_columns(
        copies=count_if(col("outcome") == ACCEPTED), bad=count_if("is_malformed")
    )
    distinct_lines = delivery.judged_lines().groupBy(*COLUMNS).agg(*counts)
    bad_file_count = delivery.bad_files.agg(count("*")).scalar()
    metrics = alias_columns(
        lines=sum_or_zero("bad"),
        rows=sum_or_zero("copies"),
        repeats=sum_or_zero(greatest(col("copies") - 1, lit(0))),
        forbidden=_count_null_cells(
            column for column in COLUMNS if column not in NULLABLE_COLUMNS
        ),
        allowed=_count_null_cells(NULLABLE_COLUMNS),
        years=sum_or_zero(when(is_invalid_year, col("copies"))),
    )
    checks = build_check_results(
        distinct_lines.agg(*metrics).withColumn("files", bad_file_count),
        CHECK_AREA,
        _count_check(
            "column order and names", "files", "files have a missing or wrong header"
        ),
        _count_check(
            "malformed lines",
            "lines",
            "lines have bad quoting or a wrong number of fields",
        ),
        row_count_check(
            col("rows"), lit(expectations.row_counts.get(CHECK_AREA)).cast("long")
        ),
        _count_check(
            "duplicate full rows", "repeats", "lines are copies of another line", WARN
        ),
        _count_check("unexpected null values", "forbidden", "required cells are empty"),
        _count_check(
            DOCUMENTED_NULLS_CHECK, "allowed", "optional cells are empty", WARN
        ),
        _count_check(
            "date parse: Report Year", "years", "report years are not four-digit years"
        ),
    )
    return filter_applicable_checks(checks)
