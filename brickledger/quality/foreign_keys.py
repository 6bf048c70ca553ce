"""Referential integrity checks that detect orphaned foreign keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, expr, format_string, lit

from brickledger.functions.expressions import alias_columns, records
from brickledger.operators.frames import create_literal_df, union_all
from brickledger.operators.ordering import top_k_per_group
from brickledger.quality.checks import can_check, check, build_check_results
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.sources.parquet import Tables

SAMPLE_SIZE = 10


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


def get_checkable_foreign_keys(
    tables: Tables, expectations: Expectations
) -> list[ForeignKey]:
    """Return the expected foreign keys whose child and parent columns are both present."""
    return [
        ForeignKey(table, column, parent)
        for table, spec in expectations.tables.items()
        for column, parent in spec.references.items()
        if can_check(tables, table, [column]) and can_check(tables, parent, [column])
    ]


def orphan_keys(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count.

    Each key column is read separately and reduced to distinct values before the table and column
    names are attached. A single anti-join covers all foreign keys.
    """
    foreign_keys = get_checkable_foreign_keys(tables, expectations)
    child_keys = union_all(
        tables[table].select(
            *alias_columns(key_no=lit(key_index), key_value=col(column).cast("string"))
        )
        for key_index, (table, column, _) in enumerate(foreign_keys)
    )
    references = records(
        {"table_name": key.table, "column_name": key.column, "parent": key.parent}
        for key in foreign_keys
    )
    child_key_counts = (
        child_keys.filter(col("key_value").isNotNull())
        .groupBy("key_no", "key_value")
        .agg(count("*").alias("row_count"))
        .withColumn("reference", references[col("key_no")])
        .select("reference.*", "key_value", "row_count")
    )
    parent_keys = union_all(
        tables[parent].select(
            *alias_columns(parent=lit(parent), key_value=col(column).cast("string"))
        )
        for parent, column in sorted({(key.parent, key.column) for key in foreign_keys})
    )
    return child_key_counts.join(
        parent_keys, ["parent", "key_value"], "left_anti"
    ).select("table_name", "column_name", "key_value", "row_count")


def check_foreign_keys(
    tables: Tables, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Count the distinct orphaned values for each foreign key and list the first ten."""
    orphans = orphan_keys(tables, expectations)
    group_keys = ["table_name", "column_name"]
    counts = orphans.groupBy(*group_keys).agg(count("*").alias("orphans"))
    samples = top_k_per_group(orphans, SAMPLE_SIZE, group_keys, ["key_value"])
    foreign_keys_df = create_literal_df(
        orphans.sparkSession,
        get_checkable_foreign_keys(tables, expectations),
        "table_name string, column_name string, parent string",
    )
    metrics_df = (
        union_all([foreign_keys_df, counts, samples.select(*group_keys, "key_value")])
        .groupBy(*group_keys)
        .agg(
            expr("max(parent) AS parent"),
            expr("coalesce(max(orphans), 0) AS orphans"),
            expr("listagg(key_value, ',') WITHIN GROUP (ORDER BY key_value) AS sample"),
        )
    )
    sample_suffix = coalesce(concat(lit(", such as "), "sample"), lit(""))
    foreign_key_check = check(
        format_string("foreign key %1$s -> %1$s", "column_name"),
        col("orphans"),
        format_string("%s values are not in %s%s", "orphans", "parent", sample_suffix),
        orphan_sample=col("sample"),
    )
    return build_check_results(metrics_df, col("table_name"), foreign_key_check)
