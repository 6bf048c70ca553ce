"""Lookups against the property and property manager dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickledger.functions.expressions import alias_columns
from brickledger.operators.joins import semi_join_dimension, join_dimension
from brickledger.sources.parquet import Tables

PROPERTY_COLUMNS = (
    "property_id",
    "property_address",
    "borough",
    "neighborhood",
    "asset_type",
    "property_manager_name",
)


def with_property_columns(
    df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add ``PROPERTY_COLUMNS``. The manager name is null if the manager is unknown.

    The two dimensions are joined sequentially, so that Spark plans each join from the actual table
    size rather than a size estimate for the pre-joined dimensions.
    """
    properties_df = tables["base_properties"].withColumnRenamed(
        "address", "property_address"
    )
    *attribute_cols, manager_name_col = PROPERTY_COLUMNS[1:]
    manager_key = "property_manager_id"
    df = join_dimension(
        df, properties_df, "property_id", [*attribute_cols, manager_key], how
    )
    return join_dimension(
        df, tables["property_managers"], manager_key, [manager_name_col]
    ).drop(manager_key)


def select_property_columns(tables: Tables, *columns: str) -> DataFrame:
    """Return ``property_id`` and the requested ``PROPERTY_COLUMNS`` for every property."""
    properties_df = tables["base_properties"].withColumnRenamed(
        "address", "property_address"
    )
    managers_df = tables["property_managers"]
    manager_name_col = PROPERTY_COLUMNS[-1]
    joined_df = join_dimension(
        properties_df, managers_df, "property_manager_id", [manager_name_col]
    )
    return joined_df.select("property_id", *columns)


def filter_known_properties(df: DataFrame, tables: Tables) -> DataFrame:
    return semi_join_dimension(df, tables["base_properties"], "property_id")


def aggregate_by_manager(
    df: DataFrame, tables: Tables, extra_key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate additive measures by manager name and ``extra_key``.

    Rows are pre-aggregated by property before the dimension joins.
    """
    property_totals_df = df.groupBy("property_id", extra_key).agg(
        *alias_columns(**measures)
    )
    return (
        with_property_columns(property_totals_df, tables)
        .groupBy("property_manager_name", extra_key)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
