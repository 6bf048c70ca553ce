"""Checks that the monthly tables cover the expected months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    transform,
)

from brickledger.functions.expressions import alias_columns, records
from brickledger.functions.numbers import sum_or_zero
from brickledger.functions.parsing import month_start
from brickledger.functions.text import month_label
from brickledger.operators.frames import require_columns, union_all
from brickledger.quality.checks import (
    can_check,
    check,
    format_list,
    build_check_results,
)
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.reporting.narrative import SUMMARY_INPUT_COLUMNS
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import SOURCE_SCHEMAS


def get_monthly_tables(tables: Tables, expectations: Expectations) -> list[str]:
    return [
        name
        for name, spec in expectations.tables.items()
        if "month" in spec.schema.names and can_check(tables, name, ["month"])
    ]


def check_month_coverage(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Check each monthly table for missing months, months outside the period and null months."""
    first_month = expectations.first_month
    last_month = expectations.last_month
    observed_months = union_all(
        tables[name].agg(
            *alias_columns(
                table_name=lit(name),
                # The set holds only distinct calendar months, so it does not grow with row count.
                months=sort_array(collect_set(month_start("month"))),
                undated=count_if(col("month").isNull()),
            )
        )
        for name in get_monthly_tables(tables, expectations)
    )

    def diff_months(left: Column, right: Column) -> Column:
        return transform(
            array_except(left, right), lambda month: month_label(month, "iso")
        )

    def format_months(months: Column) -> Column:
        return nullif(array_join(months, ","), lit(""))

    expected = sequence(
        month_start(lit(first_month)), lit(last_month), expr("INTERVAL 1 MONTH")
    )
    missing = diff_months(expected, col("months"))
    extra = diff_months(col("months"), expected)
    null_count = col("undated")
    period = (
        f"{first_month.year}"
        if first_month.year == last_month.year
        else f"{first_month.year}-{last_month.year}"
    )
    coverage_check = check(
        f"{period} month coverage",
        size(missing) + size(extra) + (null_count > 0).cast("int"),
        format_string(
            "missing: %s; extra: %s; undated rows: %s",
            format_list(missing),
            format_list(extra),
            null_count,
        ),
        missing_months=format_months(missing),
        extra_months=format_months(extra),
        null_month_rows=null_count,
    )
    return build_check_results(observed_months, col("table_name"), coverage_check)


def summary_input_gate(control_totals: DataFrame, report: DataFrame) -> DataFrame:
    """Run the five checks that the control totals and monthly report must pass before a summary.

    Raises an error listing all missing columns if either input lacks required columns. In the
    check names, "AI input" refers to the control totals.
    """
    require_columns(
        {
            "control totals": (
                control_totals,
                SOURCE_SCHEMAS["monthly_control_totals"].names,
            ),
            "monthly report": (report, SUMMARY_INPUT_COLUMNS),
        }
    )
    month_counts = (
        control_totals.selectExpr("month", "1 AS control", "0 AS report")
        .union(report.selectExpr("month", "0", "1"))
        .groupBy("month")
        .agg(*alias_columns(control=F.sum("control"), report=F.sum("report")))
    )
    failures_per_month = {
        "AI input month values are unique": "greatest(control - 1, 0)",
        "Monthly report month values are unique": "greatest(report - 1, 0)",
        "AI input has no null month values": "if(month IS NULL, control, 0)",
        "Monthly report has no null month values": "if(month IS NULL, report, 0)",
        "Both files cover the same month set": "if(control = 0 OR report = 0, 1, 0)",
    }
    failures = {
        name: sum_or_zero(expr(count_sql))
        for name, count_sql in failures_per_month.items()
    }
    checks = records(
        {
            "check_no": number,
            "check_name": name,
            "passed": count == 0,
            "failures": count,
        }
        for number, (name, count) in enumerate(failures.items(), 1)
    )
    return month_counts.agg(checks.alias("checks")).select(inline("checks"))
