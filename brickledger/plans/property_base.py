"""Update the ``base_properties`` table from the assessor's raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.operators.joins import join_group_aggregates
from brickledger.plans.inputs import require_tables
from brickledger.sources import storage
from brickledger.sources.comparables import Delivery
from brickledger.sources.parquet import Tables, table_path
from brickledger.sources.schemas import COMPARABLE_LINES, MONEY

# The assessor's amount columns, stored in base_properties with a base_ prefix.
AMOUNT_COLUMNS = (
    "estimated_gross_income",
    "estimated_expense",
    "net_operating_income",
    "full_market_value",
)
SIZE_COLUMNS = ("total_units", "gross_sqft")
LINEAGE_COLUMNS = ("file_name", "line_no")
TAX_LOT_KEY = "source_boro_block_lot"


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record with no null amounts for each tax lot, as the struct ``newest``.

    Ties on report year are broken by the greatest file name, then line number.
    """
    complete_df = records_df.dropna(subset=["boro_block_lot", *AMOUNT_COLUMNS])
    return (
        complete_df.filter(col("report_year").between(1000, 9999))
        .groupBy(col("boro_block_lot").alias(TAX_LOT_KEY))
        .agg(
            F.max(
                struct("report_year", *LINEAGE_COLUMNS, *SIZE_COLUMNS, *AMOUNT_COLUMNS)
            ).alias("newest")
        )
    )


def apply_property_updates(
    properties_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Update the properties, adding ``outcome``, ``previous_report_year`` and ``LINEAGE_COLUMNS``.

    A property is updated when its tax lot has a record with a later report year. The update sets
    the year, the amounts rounded to cents, and any size columns that are non-null in the record.
    """
    source_year = col("source_report_year")
    is_newer = source_year.isNull() | (source_year < col("newest.report_year"))
    newer_record = when(is_newer, col("newest"))
    outcome_conditions = {"no record": isnull("newest"), "updated": is_newer}
    amount_updates = {
        f"base_{name}": when(newer_record.isNull(), col(f"base_{name}")).otherwise(
            newer_record[name].try_cast(MONEY)
        )
        for name in AMOUNT_COLUMNS
    }
    year_update = {
        "source_report_year": coalesce(newer_record.report_year, source_year)
    }
    size_updates = {name: coalesce(newer_record[name], name) for name in SIZE_COLUMNS}
    audit_columns = alias_columns(
        outcome=first_match(outcome_conditions, "kept"),
        previous_report_year=source_year,
    )
    return (
        join_group_aggregates(
            properties_df, get_latest_records(records_df), [TAX_LOT_KEY], "left"
        )
        .select(
            "*",
            *audit_columns,
            *[newer_record[name].alias(name) for name in LINEAGE_COLUMNS],
        )
        .withColumns(year_update | size_updates | amount_updates)
        .drop("newest")
    )


def refresh_property_base(tables: Tables, output_dir: str) -> DataFrame:
    """Write the refreshed ``base_properties``, then write and return ``property_updates``."""
    require_tables(tables, ["base_properties", COMPARABLE_LINES])
    properties_df = tables["base_properties"]
    with storage.job_scope(properties_df.sparkSession):
        records_df = Delivery.of_whole_files(tables[COMPARABLE_LINES]).accepted_rows()
        refreshed_df = storage.materialize(
            apply_property_updates(properties_df, records_df)
        )
        base_df = refreshed_df.select(properties_df.columns)
        storage.save_parquet(base_df, table_path(output_dir, "base_properties"))
        updates_df = refreshed_df.select(
            "property_id",
            "outcome",
            "previous_report_year",
            "source_report_year",
            *SIZE_COLUMNS,
            *[f"base_{name}" for name in AMOUNT_COLUMNS],
            *LINEAGE_COLUMNS,
        )
        return storage.save_parquet(
            updates_df, table_path(output_dir, "property_updates")
        )
