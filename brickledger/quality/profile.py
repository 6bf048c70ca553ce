"""Source table profiling: row counts, nulls, duplicates and cardinality.

Two passes feed the profiles and most checks. :func:`compute_table_stats` scans each table once
without shuffling its rows; only :func:`count_duplicates` needs a shuffle to group identical rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    posexplode,
    when,
    xxhash64,
)

from brickledger.functions.expressions import alias_columns, quoted, records
from brickledger.functions.numbers import distinct_sketch
from brickledger.operators.dealing import repartition_for_aggregation
from brickledger.operators.frames import (
    create_literal_df,
    union_all,
    fill_nulls_with_zero,
)
from brickledger.operators.joins import find_duplicate_keys
from brickledger.operators.key_filter import build_bloom_filter
from brickledger.quality.checks import can_check
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import SOURCE_SPECS, UNREADABLE_CELLS_COLUMN, TableSpec

_EMPTY_RULES_SQL = "CAST(array() AS array<struct<check_name: string, failures: long, checked_rows: long>>)"


class RowRule(NamedTuple):
    """A row-level validation rule. Rows matching ``violated`` fail it."""

    table: str
    name: str
    # The columns the rule reads. The first is the column being validated.
    columns: Sequence[str]
    violated: Column


def unreadable_columns(table: DataFrame) -> list[str]:
    """Return the columns for which unparseable values are tracked separately from nulls."""
    has_unreadable_column = UNREADABLE_CELLS_COLUMN in table.columns
    return (
        table.schema[UNREADABLE_CELLS_COLUMN].dataType.names
        if has_unreadable_column
        else []
    )


def compute_table_stats(tables: Tables, rules: Iterable[RowRule] = ()) -> DataFrame:
    """Compute ``row_count``, ``column_names``, ``null_counts`` and ``rules`` results per table.

    Spark prunes any of these the caller does not use, along with the source columns they read.
    Unparseable values are not counted as nulls, since the source cell was not empty.
    """
    rules = [rule for rule in rules if can_check(tables, rule.table, rule.columns)]

    def aggregate_table(name: str, table: DataFrame) -> DataFrame:
        columns = [
            column for column in table.columns if column != UNREADABLE_CELLS_COLUMN
        ]
        non_null_counts = {column: f"count({quoted(column)})" for column in columns}
        for column in unreadable_columns(table):
            non_null_counts[
                column
            ] += f" + count({UNREADABLE_CELLS_COLUMN}.{quoted(column)})"
        null_counts_sql = ", ".join(
            f"count(*) - ({count})" for count in non_null_counts.values()
        )
        rule_results = [
            {
                "check_name": rule.name,
                "failures": count_if(rule.violated),
                "checked_rows": F.count(rule.columns[0]),
            }
            for rule in rules
            if rule.table == name
        ]
        return table.agg(
            *alias_columns(
                table_name=lit(name),
                row_count=F.count("*"),
                column_names=lit(columns),
                null_counts=expr(f"array({null_counts_sql})"),
                rules=records(rule_results) if rule_results else expr(_EMPTY_RULES_SQL),
            )
        )

    return union_all(aggregate_table(name, table) for name, table in tables.items())


def _row_as_string_array(table: DataFrame) -> Column:
    """Convert a row to an array of strings, keeping distinct values distinct and preserving nulls."""
    return expr(
        "array(" + ", ".join(f"string({quoted(c)})" for c in table.columns) + ")"
    )


def _row_digest(table: DataFrame) -> list[Column]:
    """Build a 128-bit row digest from two hashes. Includes null flags, as xxhash64 skips nulls."""
    hash_inputs = ", ".join(f"{quoted(c)} IS NULL, {quoted(c)}" for c in table.columns)
    return [
        expr(f"xxhash64({salt}, {hash_inputs}) AS digest_{salt}") for salt in (1, 2)
    ]


def count_duplicates(
    tables: Tables, specs: Mapping[str, TableSpec] = SOURCE_SPECS
) -> DataFrame:
    """Count ``duplicate_rows`` and ``duplicate_keys`` per table, excluding first occurrences.

    Rows are compared by key and digest, using null-safe equality. No other source data is
    shuffled, and duplicates are combined map-side first. Tables without a key use a row hash
    instead.

    Unique keys contribute to neither count, so key hashes are counted first and a Bloom filter
    limits digest comparison to candidate duplicates. A table without duplicates may therefore be
    absent from the result; :func:`with_duplicate_counts` fills in zeros for it.
    """

    def get_key(name: str) -> Column:
        key = specs[name].key if name in specs else None
        columns = tables[name].columns
        return (col(key) if key in columns else xxhash64(*map(quoted, columns))).cast(
            "string"
        )

    def hash_key(name: str) -> Column:
        return xxhash64(lit(name), get_key(name))

    hashes = union_all(
        table.select(hash_key(name).alias("hash")) for name, table in tables.items()
    )
    might_be_duplicate = build_bloom_filter(
        find_duplicate_keys(
            repartition_for_aggregation(hashes, "hash"), ["hash"]
        ).select("hash")
    )

    def select_candidates(name: str, table: DataFrame) -> DataFrame:
        key_columns = alias_columns(table_name=lit(name), key=get_key(name))
        return table.filter(might_be_duplicate(hash_key(name))).select(
            *key_columns, *_row_digest(table)
        )

    candidates = union_all(
        select_candidates(name, table) for name, table in tables.items()
    )
    group_keys = ["table_name", "key"]
    return (
        candidates.groupBy(*group_keys, "digest_1", "digest_2")
        .agg(F.count("*").alias("rows"))
        .groupBy(*group_keys)
        .agg(*alias_columns(rows=F.sum("rows"), distinct_rows=F.count("*")))
        .groupBy("table_name")
        .agg(
            expr("sum(rows - distinct_rows) AS duplicate_rows"),
            expr("sum(rows - 1) AS duplicate_keys"),
        )
    )


def with_duplicate_counts(tallies: DataFrame, repeats: DataFrame) -> DataFrame:
    joined = tallies.join(repeats, "table_name", "left")
    return fill_nulls_with_zero(joined, ["duplicate_rows", "duplicate_keys"])


def table_profile(tallies: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return row, column, duplicate and null counts for each table."""
    return with_duplicate_counts(tallies, repeats).selectExpr(
        "table_name",
        "row_count",
        "size(column_names) AS column_count",
        "duplicate_rows",
        "aggregate(null_counts, 0L, (total, nulls) -> total + nulls) AS missing_cells",
        "size(filter(null_counts, nulls -> nulls > 0)) AS missing_columns",
    )


def null_profile(tallies: DataFrame) -> DataFrame:
    """Return the null count and null fraction for each column that contains nulls."""
    return (
        tallies.selectExpr(
            "table_name",
            "row_count",
            "inline(arrays_zip(column_names, null_counts)) AS (column_name, missing_rows)",
        )
        .filter("missing_rows > 0")
        .selectExpr(
            "table_name",
            "column_name",
            "missing_rows",
            "missing_rows / row_count AS missing_pct",
        )
    )


def column_profile(tables: Tables) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total length for strings.

    Two copies of a table with the same profile very likely hold the same values, so the profile
    can be used to verify a load or transfer.
    """
    unpivoted = union_all(
        table.select(
            lit(table_index).alias("table_no"), posexplode(_row_as_string_array(table))
        )
        for table_index, table in enumerate(tables.values())
    )
    column_metadata = create_literal_df(
        unpivoted.sparkSession,
        [
            (table_index, position, name, column, data_type == "string")
            for table_index, (name, table) in enumerate(tables.items())
            for position, (column, data_type) in enumerate(table.dtypes)
        ],
        "table_no int, pos int, table_name string, column_name string, is_text boolean",
    )
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(col("col").isNull(), col("count"))),
        "distinct_count": F.count("col"),
        "text_length": F.sum(length("col") * col("count")),
    }
    group_keys = ["table_no", "pos"]
    column_stats = (
        unpivoted.groupBy(*group_keys, "col")
        .count()
        .groupBy(*group_keys)
        .agg(*alias_columns(**metrics))
    )
    return fill_nulls_with_zero(
        column_metadata.join(column_stats, group_keys, "left"), metrics
    ).selectExpr(
        "table_name",
        "column_name",
        "pos + 1 AS column_no",
        "row_count",
        "null_count",
        "distinct_count",
        "if(is_text, text_length, NULL) AS text_length",
    )


def approx_column_cardinality(tables: Tables) -> DataFrame:
    """Compute row, null and HyperLogLog distinct counts per column, without shuffling rows."""

    def build_metrics(column: str) -> dict[str, object]:
        value = col(quoted(column))
        row_count = F.count("*")
        non_null_count = F.count(value)
        return {
            "column_name": column,
            "row_count": row_count,
            "null_count": row_count - non_null_count,
            "distinct_estimate": least(
                hll_sketch_estimate(distinct_sketch(value)), non_null_count
            ),
        }

    return union_all(
        table.agg(
            *alias_columns(
                table_name=lit(name), columns=records(map(build_metrics, table.columns))
            )
        )
        for name, table in tables.items()
    ).select("table_name", inline("columns"))
