"""Publish the fact rows that pass validation and quarantine the rest."""

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.numbers import sum_or_zero
from brickledger.operators.frames import create_literal_df, union_all
from brickledger.operators.joins import (
    find_duplicate_keys,
    join_dimensions_salted,
    join_group_aggregates,
)
from brickledger.operators.key_filter import split_by_key
from brickledger.operators.sequences import explode_duplicates
from brickledger.plans.inputs import require_tables
from brickledger.quality import rules
from brickledger.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from brickledger.quality.foreign_keys import orphan_keys
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.parquet import Tables, table_path
from brickledger.sources.schemas import MONEY

PUBLISHED, COPY = "published", "copy"
OUTCOMES = (
    COPY,
    "bad key",
    "missing value",
    "orphan",
    "bad date",
    "broken rule",
    PUBLISHED,
)

# Maps each fact table to the amount column used to measure how much of it is quarantined.
AMOUNT_COLUMNS = {
    "monthly_financials": "net_operating_income",
    "accounts_receivable": "outstanding_balance",
    "vendor_invoices": "invoice_amount",
    "work_orders": "estimated_cost",
    "compliance_reviews": None,
    "leasing_opportunities": "expected_monthly_rent",
}


def publish_clean_facts(
    tables: Tables, output_dir: str, expectations: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Write each fact table's valid rows to ``published`` and the rest to ``quarantine``.

    Each row gets the first of the ``OUTCOMES`` that applies; no data is repaired. ``copy`` marks
    exact duplicates after the first occurrence, and ``bad key`` marks a key that is null or shared
    with a different row. Returns the ``row_count`` and ``amount`` per table and outcome, computed
    from the written files.
    """
    require_tables(
        tables, [*AMOUNT_COLUMNS, "base_properties", "tenants", "vendor_master"]
    )
    spark = tables["base_properties"].sparkSession

    def publish_table(name: str, orphans_df: DataFrame) -> DataFrame:
        def write_table(df: DataFrame, subdir: str) -> DataFrame:
            return storage.save_parquet(
                df, table_path(storage.join(output_dir, subdir), name)
            )

        columns = tables[name].columns
        classified_df = storage.materialize(
            _classify_rows(name, tables[name], orphans_df, expectations)
        )
        is_valid = col("outcome") == PUBLISHED
        duplicates_df = explode_duplicates(classified_df).select(
            *columns, lit(COPY).alias("outcome")
        )
        quarantined_df = write_table(
            duplicates_df.union(classified_df.filter(~is_valid).drop("_copies")),
            "quarantine",
        )
        published_df = write_table(
            classified_df.filter(is_valid).select(columns), PUBLISHED
        )
        amount = (
            col(AMOUNT_COLUMNS[name]) if AMOUNT_COLUMNS[name] else lit(0).cast(MONEY)
        )
        written_df = quarantined_df.union(
            published_df.withColumn("outcome", lit(PUBLISHED))
        )
        return written_df.select(
            "outcome", *alias_columns(table_name=lit(name), rows=lit(1), amount=amount)
        )

    with storage.job_scope(spark):
        orphans_df = storage.materialize(orphan_keys(tables, expectations))
        outputs = run_concurrently(
            spark,
            {name: partial(publish_table, name, orphans_df) for name in AMOUNT_COLUMNS},
        )
    table_outcome_pairs = [
        (name, outcome) for name in AMOUNT_COLUMNS for outcome in OUTCOMES
    ]
    spine_df = create_literal_df(
        spark, table_outcome_pairs, "table_name string, outcome string"
    )
    totals = alias_columns(row_count=count("rows"), amount=sum_or_zero("amount"))
    return (
        union_all([spine_df, *outputs.values()]).groupBy(*spine_df.columns).agg(*totals)
    )


def _deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, adding ``_copies`` (occurrences) and ``_variants`` (distinct rows per key).

    Only rows with a duplicate key are shuffled.
    """
    duplicate_key_df, unique_key_df = split_by_key(
        df, col(key), find_duplicate_keys(df, [key])
    )
    distinct_df = storage.materialize(
        duplicate_key_df.groupBy(df.columns).agg(count("*").alias("_copies"))
    )
    variants_df = distinct_df.groupBy(key).agg(count("*").alias("_variants"))
    default_counts = dict.fromkeys(["_copies", "_variants"], lit(1))
    return join_group_aggregates(distinct_df, variants_df, [key]).unionByName(
        unique_key_df.withColumns(default_counts)
    )


def _classify_rows(
    name: str, df: DataFrame, orphans_df: DataFrame, expectations: Expectations
) -> DataFrame:
    """Return the distinct rows with their ``outcome`` and occurrence count (``_copies``)."""
    spec = expectations.tables[name]

    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(or_, conditions, lit(False))

    def violates_any(*row_rules: rules.RowRule) -> Column:
        return any_of(rule.violated for rule in row_rules if rule.table == name)

    def build_orphan_lookup(column: str) -> DataFrame:
        keys_df = orphans_df.filter(
            (col("table_name") == name) & (col("column_name") == column)
        )
        return keys_df.select(
            col("key_value").alias(column), lit(True).alias(f"_lost_{column}")
        )

    failure_conditions = {
        "bad key": isnull(spec.key) | (col("_variants") > 1),
        "missing value": any_of(
            isnull(c) for c in df.columns if c not in spec.nullable
        ),
        "orphan": any_of(col(f"_lost_{column}") for column in spec.references),
        "bad date": violates_any(*rules.date_rules(expectations)),
        "broken rule": violates_any(
            *rules.identity_rules(expectations), *rules.business_rules()
        ),
    }
    orphan_lookups = {column: build_orphan_lookup(column) for column in spec.references}
    flagged_df = join_dimensions_salted(
        _deduplicate_with_counts(df, spec.key), orphan_lookups, counted_in=df
    )
    return flagged_df.select(
        *df.columns,
        first_match(failure_conditions, PUBLISHED).alias("outcome"),
        "_copies",
    )
