"""Ingest the assessor's annual comparable rental income files.

The files come from a third party and are often malformed, so they are processed as numbered lines
(``file_name``, ``line_no``, ``line_text``) and each line is validated independently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    when,
)

from brickledger.errors import InputError
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.parsing import (
    csv_fields,
    plain_number,
    whole_number,
    strip_carriage_return,
)
from brickledger.sources import storage

# Expected header fields in file order, each mapped to its target column name and type.
FIELDS = {
    "Boro-Block-Lot": ("boro_block_lot", "string"),
    "Address": ("address", "string"),
    "Neighborhood": ("neighborhood", "string"),
    "Building Classification": ("building_classification", "string"),
    "Total Units": ("total_units", "int"),
    "Year Built": ("year_built", "int"),
    "Gross SqFt": ("gross_sqft", "int"),
    "Estimated Gross Income": ("estimated_gross_income", "double"),
    "Estimated Expense": ("estimated_expense", "double"),
    "Net Operating Income": ("net_operating_income", "double"),
    "Full Market Value": ("full_market_value", "double"),
    "Report Year": ("report_year", "int"),
}
COLUMNS = tuple(column for column, _ in FIELDS.values())

TABLE_NAME = "comparable_rentals"
ACCEPTED, REJECTED = "accepted", "rejected"
MISSING_HEADER = "missing header"
WRONG_HEADER = "wrong header"

_PARSERS = {"int": whole_number, "double": plain_number}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return header validity and field count for each file whose first line can be parsed."""
    header_text = strip_carriage_return(regexp_replace("line_text", r"\A\uFEFF", ""))
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", csv_fields(header_text).alias("names"))
        .select(
            "file_name",
            *alias_columns(
                header_ok=col("names") == lit(list(FIELDS)),
                header_count=array_size("names"),
            ),
        )
        .filter(col("header_count") > 0)
    )


def find_header_errors(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the files with a missing or invalid header, with the reason in ``header_fault``."""
    reason = when(col("header_count").isNull(), MISSING_HEADER).otherwise(WRONG_HEADER)
    return (
        lines.select("file_name")
        .distinct()
        .join(headers, "file_name", "left")
        .filter("header_ok IS NOT TRUE")
        .select("file_name", reason.alias("header_fault"), "header_count")
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of input lines and the :func:`find_header_errors` result for their files."""

    lines: DataFrame
    bad_files: DataFrame

    @classmethod
    def of_whole_files(cls, lines: DataFrame) -> "Delivery":
        # List only the files with header errors, and materialize the list so Spark knows its size.
        # As long as it is small enough to broadcast, joining it to the lines needs no shuffle.
        return cls(
            lines,
            storage.materialize(find_header_errors(lines, parse_file_headers(lines))),
        )

    def accepted_text(self) -> DataFrame:
        """Return well-formed data lines from files with a valid header as twelve string columns."""
        valid_file_lines = self.lines.join(self.bad_files, "file_name", "left_anti")
        field_exprs = [
            f"nullif(fields[{index}], '') AS {name}"
            for index, name in enumerate(COLUMNS)
        ]
        return (
            _with_parsed_fields(valid_file_lines.filter(col("line_no") > 1))
            .filter(array_size("fields") == len(FIELDS))
            .selectExpr("file_name", "line_no", *field_exprs)
        )

    def accepted_rows(self) -> DataFrame:
        """Cast the numeric columns of :meth:`accepted_text`.

        Values that are not plain numbers become null.
        """
        return _cast_numeric_columns(self.accepted_text())

    def rejected_lines(self) -> DataFrame:
        """Return raw rejected lines with their ``reason``. A bad header rejects the whole file."""
        reason = _rejection_reason().alias("reason")
        return (
            self._checked_lines()
            .select("file_name", "line_no", "line_text", reason)
            .dropna()
        )

    def judged_lines(self) -> DataFrame:
        """Compute :meth:`accepted_text` and :meth:`rejected_lines` in a single pass.

        ``outcome`` distinguishes the two, and ``is_malformed`` flags the data lines reported by
        :meth:`faults`.
        """
        is_accepted = col("reason").isNull()
        field_exprs = {
            c: F.expr(f"nullif(get(fields, {i}), '')") for i, c in enumerate(COLUMNS)
        }
        output_cols = alias_columns(
            **{column: when(is_accepted, expr) for column, expr in field_exprs.items()},
            line_text=when(~is_accepted, col("line_text")),
            is_malformed=_is_malformed(),
            outcome=when(is_accepted, ACCEPTED).otherwise(REJECTED),
        )
        return (
            self._checked_lines()
            .withColumn("reason", _rejection_reason())
            .filter(~is_accepted | (col("line_no") > 1))
            .select("file_name", "line_no", "reason", *output_cols)
        )

    def faults(self) -> DataFrame:
        """Return the errors the provider must fix: one row per bad header or malformed line.

        Field counts are validated against each file's own header, even if that header is invalid.
        A file without a parseable header is reported as a single error.
        """
        header_errors = self.bad_files.selectExpr(
            "file_name",
            "1L AS line_no",
            "header_fault AS reason",
            "coalesce(header_count, 0) AS field_count",
            f"{len(FIELDS)} AS expected_count",
        )
        line_errors = (
            self._checked_lines()
            .filter(_is_malformed())
            .select(
                "file_name", "line_no", "line_fault", "field_count", "expected_count"
            )
        )
        return header_errors.union(line_errors)

    def _checked_lines(self) -> DataFrame:
        count = array_size("fields")
        expected = coalesce("header_count", lit(len(FIELDS)))
        error_conditions = {
            "bad quoting": count.isNull(),
            "too few fields": count < expected,
            "too many fields": count > expected,
        }
        return _with_parsed_fields(
            self.lines.join(self.bad_files, "file_name", "left")
        ).withColumns(
            {
                "field_count": count,
                "expected_count": expected,
                "line_fault": first_match(error_conditions),
            }
        )


def _rejection_reason() -> Column:
    line_number_error = when(col("line_no") < 1, "bad line number")
    return coalesce(line_number_error, "header_fault", "line_fault")


def _is_malformed() -> Column:
    has_header = ~col("header_fault").eqNullSafe(MISSING_HEADER)
    return (col("line_no") > 1) & has_header & col("line_fault").isNotNull()


def _cast_numeric_columns(df: DataFrame) -> DataFrame:
    casts = {
        c: _PARSERS[dtype](col(c)) for c, dtype in FIELDS.values() if dtype in _PARSERS
    }
    return df.withColumns(casts)


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    stripped_df = lines.withColumn("body", strip_carriage_return(col("line_text")))
    # The explode blocks predicate pushdown, which would repeat the split for each filtered field.
    return stripped_df.withColumn("fields", explode(array(csv_fields(col("body")))))


def load_comparables(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the lines once, overwrite the table partitioned by outcome and return accepted rows.

    ``comparable_rentals/outcome=accepted`` holds the typed rows, and ``outcome=rejected`` holds
    the rejected lines with their ``reason``. With ``strict``, any bad header or malformed line
    fails the load before anything is overwritten.
    """
    with storage.job_scope(lines.sparkSession):
        batch = Delivery.of_whole_files(lines)
        if strict and (error := batch.faults().orderBy("file_name", "line_no").first()):
            raise InputError(f"{error.file_name}, line {error.line_no}: {error.reason}")
        parsed_df = _cast_numeric_columns(batch.judged_lines().drop("is_malformed"))
        saved_df = storage.save_parquet(
            parsed_df, storage.join(output_dir, TABLE_NAME), ["outcome"]
        )
    return saved_df.filter(col("outcome") == ACCEPTED).select(
        "file_name", "line_no", *COLUMNS
    )
