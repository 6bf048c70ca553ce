import csv
import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat

from brickledger.functions import labels, numbers, parsing, text
from brickledger.operators.frames import create_literal_df
from tests.support import values


@pytest.fixture
def assert_maps(spark):
    def check(function, data_type: str, cases: dict) -> None:
        df = create_literal_df(
            spark, [(value,) for value in cases], f"given {data_type}"
        )
        results = values(df.withColumn("result", function(col("given"))), "result")
        assert dict(zip(cases, results)) == cases

    return check


def test_is_set_accepts_only_true_1_and_yes(assert_maps):
    cases = dict.fromkeys(["true", "TRUE", "1", "Yes"], True)
    cases |= dict.fromkeys(["y", "1.0", " true", "true\n", "", "False", None], False)
    assert_maps(parsing.is_set, "string", cases)


def test_date_parsing_requires_valid_iso_dates(assert_maps):
    invalid = [
        "2025-02-29",
        "2025-2-01",
        "2025-02-01 ",
        "2025-02-01\n",
        "2025-02-01T00",
        "2025-02",
    ]
    invalid += ["0000-01-01", "２０２５-02-01", "+2025-02-01", "01/02/2025", "", None]
    cases = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_maps(parsing.valid_day, "string", cases | dict.fromkeys(invalid))


def test_number_parsing_requires_plain_decimal_notation(assert_maps):
    invalid = dict.fromkeys(
        ["1e3", "+1", ".5", "5.", " 5", "5\n", "12,400", "NaN", "٣", "", None]
    )
    assert_maps(parsing.plain_number, "string", {"-1.50": -1.5, "007": 7.0} | invalid)
    integers = {
        "1999.00": 1999,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.01": None,
    }
    assert_maps(parsing.whole_number, "string", integers | invalid)


def test_csv_fields_matches_python_csv_reader_on_short_lines(assert_maps):
    def parse_with_stdlib(line: str) -> list | None:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    assert_maps(
        parsing.csv_fields, "string", {line: parse_with_stdlib(line) for line in lines}
    )


def test_csv_fields_parses_very_long_quoted_field(spark):
    line = concat(lit('"'), repeat(lit('a,""'), 200_000), lit('",b'))
    field = parsing.csv_fields(line)[0]
    assert spark.range(1).select(length(field)).first()[0] == 600_000


def test_labels(assert_maps):
    ranks = {"Low": 1, "High": 2, "high": 0, None: 0}
    assert_maps(lambda value: labels.ordinal(value, ["Low", "High"]), "string", ranks)
    signs = {-1: "down", 1: "up", 0: "flat", None: "flat"}
    assert_maps(
        lambda value: labels.sign_label(value, "down", "up", "flat"), "int", signs
    )
    tiers = {3: "a", 4: "b", 7: "b", 8: "c"}
    assert_maps(lambda value: labels.bucket(value, {"a": 3, "b": 7}, "c"), "int", tiers)
    directions = {-1: "decreased", 1: "increased", 0: "was flat", None: None}
    assert_maps(labels.direction, "int", directions)


def test_ratios_round_half_away_from_zero(assert_maps):
    cases = {
        "10050000.00": Decimal("1.01"),
        "-10050000.00": Decimal("-1.01"),
        "10049999.99": Decimal("1.00"),
    }
    assert_maps(
        lambda total: numbers.rounded_ratio(total, lit(10**7), 2),
        "decimal(38,2)",
        cases,
    )
    assert_maps(
        lambda count: numbers.exact_ratio(lit(1), count), "int", {0: None, None: None}
    )


def test_tolerance_is_inclusive(assert_maps):
    def within(expected):
        return lambda value: numbers.within(value, lit(expected), Decimal("0.02"))

    assert_maps(within(1), "decimal(18,2)", {"1.02": True, "0.97": False, None: False})
    assert_maps(within(None), "decimal(18,2)", {"1.00": False, None: True})


def test_deterministic_sum_is_order_independent(spark):
    def compute_sum(addends: list[float]) -> float:
        df = create_literal_df(spark, [(addend,) for addend in addends], "x double")
        return df.agg(numbers.deterministic_sum("x")).first()[0]

    assert compute_sum([0.1, 0.2, 0.3]) == compute_sum([0.3, 0.2, 0.1]) == 0.6
    assert compute_sum([1e30, 1e30]) == 2e30
    assert compute_sum([]) == 0


def test_money_formatting(assert_maps):
    dollars = {"1234.50": "$1,234", "1235.50": "$1,236", "-0.40": "-$0", None: "n/a"}
    assert_maps(text.money_text, "decimal(18,2)", dollars)
    compact = {
        "999.50": "$1,000",
        "1000.00": "$1K",
        "-2500.00": "$-2K",
        "999999.99": "$1,000K",
        "1250000.00": "$1.2M",
        "1250000.01": "$1.3M",
        "1204500000.00": "$1,204.5M",
    }
    assert_maps(text.compact_money_text, "decimal(38,2)", compact)


def test_percent_count_label_and_bullet_formatting(assert_maps):
    percents = {"0.9145": "91.4%", "0.9155": "91.6%", "0": "0.0%", None: "n/a"}
    assert_maps(text.percent_text, "decimal(12,4)", percents)
    assert_maps(text.count_text, "long", {2145: "2,145", None: "n/a"})
    short_labels = {"😀" * 42: "😀" * 42, "😀" * 43: "😀" * 39 + "...", None: None}
    assert_maps(text.short_label, "string", short_labels)
    assert_maps(text.bullets, "array<string>", {("a", None, "b"): "- a\n- b"})
    for style, label in {
        "iso": "2025-09",
        "short": "Sep 2025",
        "long": "September 2025",
    }.items():
        assert_maps(
            lambda day: text.month_label(day, style), "date", {"2025-09-01": label}
        )
