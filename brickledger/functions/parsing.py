"""Parse flags, dates, numbers and CSV fields from raw strings. Invalid input never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trunc,
    when,
)

from brickledger.functions.expressions import ColumnOrName, as_column

# Lowercase strings that parse as true.
TRUTHY_VALUES = ("true", "1", "yes")

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_NUMBER_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_INTEGER_PATTERN = r"\A-?\d++(?:\.0++)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def is_set(flag: ColumnOrName) -> Column:
    """Parse true, 1 or yes (case-insensitive) as true. Padded, other and null values are false."""
    return coalesce(lower(flag).isin(*TRUTHY_VALUES), lit(False))


def valid_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format, or return null."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double, or return null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a whole number such as ``1999.0`` as an int; null if invalid or out of range."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def has_valid_quoting(line: Column) -> Column:
    """Check that every quoted field in a CSV line ends with its closing quote."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; an empty array if empty, null if quoting is invalid.

    ``from_csv`` is unsuitable because it repairs invalid quoting and pads short lines, hiding
    the errors that callers need to detect.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    return (
        when(line == "", array().cast("array<string>"))
        .when(~line.contains('"'), split(line, ",", -1))
        .when(has_valid_quoting(line), transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
