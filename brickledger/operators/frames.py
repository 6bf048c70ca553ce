"""DataFrame helpers for column validation, null filling, casting, unions and literal data."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, DecimalType, StructType

from brickledger.errors import InputError
from brickledger.functions.expressions import quoted


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    return [name for name in required if name not in df.columns]


def require_columns(inputs: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Raise a single ``InputError`` listing every required column missing from the named inputs."""
    errors = [
        f"{name} lacks {', '.join(missing)}"
        for name, (df, required) in inputs.items()
        if (missing := missing_columns(df, required))
    ]
    if errors:
        raise InputError("Missing required columns: " + "; ".join(errors))


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 and keep each column's type."""
    return df.fillna(0, subset=list(columns))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, after all aggregation and rounding."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"double({quoted(name)})") for name in decimal_cols}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
