"""Test loading the assessor's comparables. All lines are synthetic, some deliberately malformed."""

import pytest

from brickledger.errors import InputError
from brickledger.operators.frames import create_literal_df
from brickledger.sources import comparables
from brickledger.sources.text_lines import read_numbered_lines
from tests.messy_data import HEADER
from tests.support import assert_same_rows, spark_settings, values

VALID_LINE = '1-1,"5 ROW, ""REAR""", QUAY ,NA,1999.0,NA,"12,400",-1.5,"",7,,2023'


def make_lines_df(spark, **files: list[str]):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return create_literal_df(
        spark, rows, "file_name string, line_no long, line_text string"
    )


def test_valid_line_is_parsed_without_normalizing_strings(spark):
    lines_df = make_lines_df(spark, a=["\ufeff" + HEADER + "\r", VALID_LINE + "\r"])
    (row,) = comparables.Delivery.of_whole_files(lines_df).accepted_rows().collect()
    assert row[:6] == ("a", 2, "1-1", '5 ROW, "REAR"', " QUAY ", "NA")
    assert row[6:] == (1999, None, None, -1.5, None, 7.0, None, 2023)


def test_lines_are_validated_against_their_file_header(spark):
    lines_df = make_lines_df(
        spark,
        right=[HEADER, VALID_LINE, "", VALID_LINE + ",", '"open'],
        wrong=["a,b", "1,2", "1"],
        blank=["", VALID_LINE, "1"],
    )
    assert_same_rows(
        comparables.Delivery.of_whole_files(lines_df).faults().collect(),
        [
            ("right", 3, "too few fields", 0, 12),
            ("right", 4, "too many fields", 13, 12),
            ("right", 5, "bad quoting", None, 12),
            ("wrong", 1, "wrong header", 2, 12),
            ("wrong", 3, "too few fields", 1, 2),
            ("blank", 1, "missing header", 0, 12),
        ],
    )


def test_load_overwrites_previous_output_and_quarantines_rejected_lines(
    spark, tmp_path
):
    comparables.load_comparables(
        make_lines_df(spark, old=[HEADER, VALID_LINE, "x"]), str(tmp_path)
    )
    lines_df = make_lines_df(
        spark, new=[HEADER, "1,2", VALID_LINE], lower=[HEADER.lower(), VALID_LINE]
    )
    assert values(comparables.load_comparables(lines_df, str(tmp_path)), "line_no") == [
        3
    ]
    rejected_df = spark.read.parquet(
        str(tmp_path / "comparable_rentals/outcome=rejected")
    )
    assert_same_rows(
        values(rejected_df, "file_name", "line_no", "line_text", "reason"),
        [
            ("new", 2, "1,2", "too few fields"),
            ("lower", 1, HEADER.lower(), "wrong header"),
            ("lower", 2, VALID_LINE, "wrong header"),
        ],
    )


def test_strict_load_fails_before_overwriting_output(spark, tmp_path):
    comparables.load_comparables(
        make_lines_df(spark, old=[HEADER, VALID_LINE]), str(tmp_path), strict=True
    )
    with pytest.raises(InputError, match="new, line 3: too few fields"):
        comparables.load_comparables(
            make_lines_df(spark, new=[HEADER, VALID_LINE, "x"]), str(tmp_path), True
        )
    assert values(
        spark.read.parquet(str(tmp_path / "comparable_rentals")), "file_name"
    ) == ["old"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    long_file = [f"line {n}" + "\r" * (n % 2) if n % 7 else "" for n in range(1, 2000)]
    (tmp_path / "long + é.csv").write_bytes("\n".join(long_file).encode())
    (tmp_path / "short.csv").write_text("only\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "ignored.txt").write_text("other\n")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [("long + é.csv", n, text) for n, text in enumerate(long_file, 1)]
    assert_same_rows(lines, [*expected, ("short.csv", 1, "only"), ("empty.csv", 1, "")])
