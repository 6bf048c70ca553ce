"""Stage a CSV source as Parquet, parsing it once and tracking all parse errors."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from brickledger.errors import InputError
from brickledger.functions.expressions import alias_columns, quoted, records
from brickledger.functions.labels import first_match
from brickledger.functions.parsing import (
    csv_fields,
    has_valid_quoting,
    valid_day,
    strip_carriage_return,
)
from brickledger.operators.frames import create_literal_df, union_all
from brickledger.operators.joins import join_group_aggregates
from brickledger.sources import storage
from brickledger.sources.csv_files import CsvSource
from brickledger.sources.schemas import DATE, TEXT, UNREADABLE_CELLS_COLUMN

# Differences up to this size between a raw and a cast value are treated as floating-point error.
FLOAT_TOLERANCE = Decimal("0.000001")

PARSE_ERRORS_SCHEMA = (
    "file_name string, row_no long, record_id string, problem string, column_name string,"
    " text string, loaded_amount double, field_count int, expected_count int"
)


@dataclass(frozen=True)
class StagedCsv:
    """A source's typed records, with their file positions and the raw text of invalid cells."""

    source: CsvSource
    typed: list[StructField]
    records: DataFrame

    @classmethod
    def of(cls, source: CsvSource, schema: StructType | None = None) -> "StagedCsv":
        """Cast a source to its declared schema and materialize it.

        ``7.0`` is a valid int, decimals are rounded to their scale, and invalid values become null.
        """
        fields = [
            f for f in schema or [] if f.name in source.columns and f.dataType != TEXT
        ]
        record_text = coalesce("_ragged", concat_ws(",", *map(quoted, source.columns)))
        cast_errors = [
            when(~_is_lossless_cast(f), _raw_value(f)).alias(f.name) for f in fields
        ]
        columns = {
            "_file": _file_id(),
            "_position": monotonically_increasing_id(),
            "_line_breaks": _line_breaks(record_text, "\n"),
            "_windows_breaks": _line_breaks(record_text, "\r\n"),
            **({"_flawed": struct(*cast_errors)} if fields else {}),
            # Precomputed because optimizing a filter on many struct fields takes exponential time.
            # Reusing the expressions also gives each a codegen method small enough to compile.
            "_has_flaw": greatest(*cast_errors, lit(None), lit(None)).isNotNull(),
            **{field.name: _cast_value(field) for field in fields},
        }
        return cls(
            source,
            fields,
            storage.materialize(source.records("_ragged").withColumns(columns)),
        )

    def table(self, with_unreadable_cells: bool = False) -> DataFrame:
        """Return the records whose field count matches the header."""
        columns = list(map(quoted, self.source.columns))
        if with_unreadable_cells and self.typed:
            unparsed = {
                f.name: when(_raw_value(f).isNull(), _invalid_value(f))
                for f in self.typed
            }
            columns.append(
                struct(*alias_columns(**unparsed)).alias(UNREADABLE_CELLS_COLUMN)
            )
        return self.records.filter("_ragged IS NULL").select(*columns)

    def malformed_records(self) -> DataFrame:
        """Return structural errors as ``PARSE_ERRORS_SCHEMA`` rows.

        Covers wrong field counts, blank lines, mixed line endings and unclosed quotes.
        """
        actual = array_size(csv_fields(col("_ragged")))
        expected = len(self.source.columns)
        ragged_df = self._located(col("_ragged").isNotNull()).withColumns(
            {
                "problem": when(actual > expected, "too many fields").otherwise(
                    "too few fields"
                ),
                "text": col("_ragged"),
                "field_count": actual,
                "expected_count": lit(expected),
            }
        )
        return self._as_faults(ragged_df, self._file_faults())

    def flawed_cells(self) -> DataFrame:
        """Return ``rounded`` and ``unreadable`` (nulled) cells as ``PARSE_ERRORS_SCHEMA`` rows."""
        if not self.typed:
            return self._as_faults()
        cells = records(
            {
                "column_name": field.name,
                "text": col("record._flawed")[field.name],
                "problem": when(value.isNull(), "unreadable").otherwise("rounded"),
                "loaded_amount": lit(None if field.dataType == DATE else value).cast(
                    "double"
                ),
            }
            for field, value in (
                (field, col("record")[field.name]) for field in self.typed
            )
        )
        has_cast_error = col("_ragged").isNull() & col("_has_flaw")
        cells_df = self._located(has_cast_error).select("*", inline(cells))
        return self._as_faults(cells_df.dropna(subset="text"))

    def require_whole_records(self) -> None:
        """Raise on the first malformed record, reporting its file and row."""
        if error := self.malformed_records().orderBy("file_name", "row_no").first():
            detail = f", row {error.row_no}: {error.field_count} fields, not {error.expected_count}"
            raise InputError(
                error.file_name + (detail if error.row_no else f": {error.problem}")
            )

    def require_exact_values(self) -> None:
        """Raise on the first cell that is unparseable or rounded beyond ``FLOAT_TOLERANCE``."""
        abs_diff = F.abs(col("text").try_cast("double") - col("loaded_amount"))
        lossy_df = self.flawed_cells().filter(
            abs_diff.isNull() | (abs_diff > FLOAT_TOLERANCE)
        )
        if error := lossy_df.orderBy("file_name", "row_no", "column_name").first():
            location = f"{error.file_name}, row {error.row_no}"
            raise InputError(
                f"{location}: {error.column_name} cannot hold {error.text}"
            )

    def _located(self, condition: Column) -> DataFrame:
        """Return matching records with their file name and row number. The header is row 1."""
        offsets_df = self.records.groupBy("_file").agg(
            F.min("_position").alias("_first")
        )
        files_df = self._with_file_name(offsets_df)
        return join_group_aggregates(
            self.records.filter(condition), files_df, ["_file"]
        ).select(
            "_ragged",
            "file_name",
            *alias_columns(
                row_no=col("_position") - col("_first") + 2,
                record_id=col(quoted(self.source.columns[0])).cast("string"),
                record=struct("*"),
            ),
        )

    def _file_faults(self) -> DataFrame:
        """Find errors that Spark's reader silently ignores by reconciling per-file line counts."""
        line = strip_carriage_return(col("value"))
        # A valid last line is either a complete record or the end of a multiline quoted record.
        flags = {
            "is_record": has_valid_quoting(line),
            "is_end": line.contains('"') & has_valid_quoting(concat(lit('"'), line)),
        }
        last_line_flags = struct(
            *[max_by(flag, "position").alias(flag) for flag in flags]
        )
        keys = alias_columns(_file=_file_id(), block="_metadata.file_block_start")
        counts = {
            "lines": count("*"),
            "windows_lines": count_if(col("value").endswith("\r")),
        }
        block_stats_df = (
            self.source.lines()
            .select(
                "value",
                *keys,
                *alias_columns(position=monotonically_increasing_id(), **flags),
            )
            .groupBy("_file", "block")
            .agg(*alias_columns(**counts, last=last_line_flags))
        )
        file_stats_df = block_stats_df.groupBy("_file").agg(
            *[F.sum(name).alias(name) for name in counts],
            max_by("last", "block").alias("last"),
        )
        record_stats_df = self.records.groupBy("_file").agg(
            F.sum(col("_line_breaks") + 1).alias("record_lines"),
            F.sum("_windows_breaks").alias("windows_breaks"),
            max_by("_line_breaks", "_position").alias("last_breaks"),
        )
        extra_lines = col("lines") - 1 - zeroifnull("record_lines")
        is_closed = expr("if(last_breaks > 0, last.is_end, last.is_record)")
        checks = {
            "unclosed quote": ~is_closed | (extra_lines < 0),
            "blank line": extra_lines > 0,
        }
        if self.source.line_end == "\n":
            checks["mixed line ends"] = col("windows_lines") > col("windows_breaks")
        joined_df = self._with_file_name(
            file_stats_df.join(record_stats_df, "_file", "left")
        )
        return joined_df.select(
            "file_name", first_match(checks).alias("problem")
        ).dropna()

    def _with_file_name(self, df: DataFrame) -> DataFrame:
        file_columns = alias_columns(_file=_file_id(), file_name="_metadata.file_path")
        return df.join(self.source.files().select(*file_columns), "_file")

    def _as_faults(self, *error_dfs: DataFrame) -> DataFrame:
        empty_df = create_literal_df(self.source.spark, [], PARSE_ERRORS_SCHEMA).limit(
            0
        )
        return union_all([empty_df, *error_dfs]).select(empty_df.columns)


def _file_id() -> Column:
    """Hash the file path into a compact key, since the path is often longer than the row itself."""
    return xxhash64("_metadata.file_path")


def _line_breaks(text: Column, line_end: str) -> Column:
    return when(text.contains("\n"), regexp_count(text, lit(line_end))).otherwise(0)


def _raw_value(field: StructField) -> Column:
    return col(quoted(field.name))


def _invalid_value(field: StructField) -> Column:
    return col("_flawed")[field.name]


def _as_wide_decimal(field: StructField) -> Column:
    return _raw_value(field).try_cast("decimal(38,18)")


def _fits_scale(field: StructField) -> Column:
    """Check if the raw text clearly fits the type's scale, to skip the wide decimal cast."""
    if not isinstance(field.dataType, DecimalType):
        return _raw_value(field).rlike(r"\A\d++\z")
    suffix_length = field.dataType.scale + 1
    suffix = substring(_raw_value(field), -suffix_length, suffix_length)
    return suffix.startswith(".") & ~suffix.contains("-")


def _cast_value(field: StructField) -> Column:
    if field.dataType == DATE:
        return valid_day(_raw_value(field))
    number = _as_wide_decimal(field)
    fast_path = when(_fits_scale(field), _raw_value(field).try_cast(field.dataType))
    if isinstance(field.dataType, DecimalType):
        return fast_path.otherwise(number.try_cast(field.dataType))
    rounded = F.round(number)
    return fast_path.when(
        F.abs(number - rounded) <= FLOAT_TOLERANCE, rounded.try_cast(field.dataType)
    )


def _is_lossless_cast(field: StructField) -> Column:
    value = _cast_value(field)
    if field.dataType == DATE:
        return value.isNotNull()
    return value.isNotNull() & (_fits_scale(field) | (value == _as_wide_decimal(field)))
