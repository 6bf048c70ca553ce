"""Helpers for aliasing and combining column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name read from a file, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def records(items: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs from mappings. Non-column values become literals."""
    structs = [
        struct(*[lit(value).alias(field) for field, value in item.items()])
        for item in items
    ]
    return array(*structs)
