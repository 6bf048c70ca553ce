"""Structural checks: table inventory, row counts, columns, duplicates, nulls and primary keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    size,
    sort_array,
)

from brickledger.operators.frames import create_literal_df
from brickledger.quality.checks import (
    FAIL,
    WARN,
    Check,
    check,
    format_list,
    build_check_results,
)
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.quality.profile import with_duplicate_counts

DOCUMENTED_NULLS_CHECK = "documented nullable fields"


def _with_expectations(stats_df: DataFrame, expectations: Expectations) -> DataFrame:
    expectations_df = create_literal_df(
        stats_df.sparkSession,
        [
            (
                name,
                expectations.row_counts.get(name),
                spec.schema.names,
                spec.key,
                spec.nullable,
            )
            for name, spec in expectations.tables.items()
        ],
        "table_name string, expected_rows long, expected_columns array<string>, key string,"
        " nullable array<string>",
    )
    return stats_df.join(expectations_df, "table_name")


def filter_applicable_checks(checks_df: DataFrame) -> DataFrame:
    """Drop checks with a null failure count, and documented-null checks that found no nulls."""
    no_allowed_nulls = (col("check_name") == DOCUMENTED_NULLS_CHECK) & (
        col("failures") == 0
    )
    return checks_df.filter(col("failures").isNotNull() & ~no_allowed_nulls)


def row_count_check(row_count: Column, expected: Column, **metrics: Column) -> Check:
    detail = format_string("%s rows; expected %s", row_count, expected)
    return check("row count", F.abs(row_count - expected), detail, WARN, **metrics)


def check_table_structure(
    stats_df: DataFrame, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Check the table inventory, row counts, and column names and order against expectations."""
    expected_tables = lit([*expectations.tables, *expectations.raw_tables])
    actual_tables = col("delivered")

    def inventory_check(name: str, tables: Column, label: str, severity: str) -> Check:
        detail = concat(lit(f"{label} tables: "), format_list(tables))
        return check(
            name,
            size(tables),
            detail,
            severity,
            actual=size(actual_tables).cast("long"),
        )

    missing = array_except(expected_tables, actual_tables)
    extra = array_except(actual_tables, expected_tables)
    inventory_checks_df = build_check_results(
        stats_df.agg(sort_array(collect_list("table_name")).alias("delivered")),
        "inventory",
        inventory_check("expected CSV files present", missing, "missing", FAIL),
        inventory_check("no unexpected CSV files", extra, "unexpected", WARN),
    )

    column_mismatches = expr(
        "array_compact(zip_with(column_names, expected_columns, (found, due) -> if(found <=> due,"
        " NULL, format_string('%s instead of %s', nvl(found, 'nothing'), nvl(due, 'nothing')))))"
    )
    table_checks_df = build_check_results(
        _with_expectations(stats_df, expectations),
        col("table_name"),
        row_count_check(
            col("row_count"), col("expected_rows"), actual=col("row_count")
        ),
        check(
            "column order and names",
            size(column_mismatches),
            concat(lit("differences: "), format_list(column_mismatches)),
            actual=size("column_names").cast("long"),
        ),
    )
    return inventory_checks_df.union(filter_applicable_checks(table_checks_df))


def check_duplicates_nulls_keys(
    stats_df: DataFrame,
    duplicates_df: DataFrame,
    expectations: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Check each table for duplicate rows, unexpected nulls and primary key violations."""
    null_long = lit(None).cast("long")
    null_key_metrics = {"duplicate_keys": null_long, "missing_keys": null_long}

    def null_check(name: str, is_nullable: bool, severity: str) -> Check:
        columns_expr = (
            "filter(arrays_zip(column_names, null_counts),"
            f" c -> c.null_counts > 0 AND array_contains(nullable, c.column_names) = {is_nullable})"
        )
        total_nulls = expr(
            f"aggregate({columns_expr}, 0L, (total, c) -> total + c.null_counts)"
        )
        nulls_by_column = expr(
            f"transform({columns_expr}, c -> c.column_names || ': ' || c.null_counts)"
        )
        detail = concat(lit("nulls by column: "), format_list(nulls_by_column))
        return check(name, total_nulls, detail, severity, **null_key_metrics)

    duplicate_rows = col("duplicate_rows")
    duplicate_keys = col("duplicate_keys")
    null_keys = expr("get(null_counts, int(array_position(column_names, key)) - 1)")
    checks_df = build_check_results(
        _with_expectations(
            with_duplicate_counts(stats_df, duplicates_df), expectations
        ),
        col("table_name"),
        check(
            "duplicate full rows",
            duplicate_rows,
            format_string("%s rows are copies of another row", duplicate_rows),
            **null_key_metrics,
        ),
        null_check("unexpected null values", False, FAIL),
        null_check(DOCUMENTED_NULLS_CHECK, True, WARN),
        check(
            concat(lit("primary key "), "key"),
            duplicate_keys + null_keys,
            format_string(
                "%s rows repeat a key and %s have none", duplicate_keys, null_keys
            ),
            duplicate_keys=duplicate_keys,
            missing_keys=null_keys,
        ),
    )
    return filter_applicable_checks(checks_df)
