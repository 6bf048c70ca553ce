"""Test reading and writing CSV. The malformed files are synthetic."""

import gzip
from decimal import Decimal

import pytest

from brickledger.errors import InputError
from brickledger.operators.frames import create_literal_df
from brickledger.plans.inputs import open_sources
from brickledger.plans.outputs import copy_as_single_files
from brickledger.quality.profile import column_profile
from brickledger.sources.csv_files import open_csv, write_csv
from brickledger.sources.csv_folder import load_csv_folder, salvage_csv_sources
from brickledger.sources.csv_staging import StagedCsv
from brickledger.sources.schemas import SOURCE_SPECS
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_rows,
    spark_settings,
    values,
    write_csv_exports,
    write_tables,
)

EDGE_CASE_STRINGS = [
    " pad ",
    " ",
    "NA",
    "null",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "#x",
    "\t",
    "😀",
    "\0",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "x" * 50_000]


@pytest.mark.parametrize("line_end, bom", [("\n", False), ("\r\n", True)])
def test_loaded_tables_match_parquet_originals(
    spark, messy_dir, tmp_path, line_end, bom
):
    tables = load_csv_folder(
        spark, write_csv_exports(messy_dir, tmp_path, line_end, bom)
    )
    assert set(tables) == set(SOURCE_SPECS)
    for name, df in tables.items():
        rows = read_rows(messy_dir, name)
        expected = [
            [None if cell == "" else cell for cell in row.values()] for row in rows
        ]
        assert df.schema == SOURCE_SPECS[name].schema
        assert_same_rows(df.collect(), expected)


def test_strings_round_trip_through_spark_and_python_readers(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_STRINGS]
    write_csv(
        create_literal_df(spark, [*rows, ("", None)], "a string, b string"),
        str(tmp_path),
    )
    assert values(open_csv(spark, str(tmp_path)).read(), "a", "b") == [
        *rows,
        (None, None),
    ]
    assert [tuple(row.values()) for row in read_csv_rows(tmp_path)] == [*rows, ("", "")]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(InputError, match="holds notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_small_tables_can_be_copied_to_single_files(spark, tmp_path):
    write_csv(spark.range(0, 4, 1, 3), str(tmp_path / "saved/ids"))
    with pytest.raises(InputError, match="ids is too large"):
        copy_as_single_files(spark, str(tmp_path / "saved"), str(tmp_path), max_bytes=5)
    copy_as_single_files(spark, str(tmp_path / "saved"), str(tmp_path))
    assert (tmp_path / "ids.csv").read_text() == "id\n0\n1\n2\n3\n"


def test_columns_are_cast_by_name_and_keep_header_order(spark, tmp_path):
    (tmp_path / "tenants.csv").write_text("unit_count,Own.Note,tenant_id\n7.0,007,t1\n")
    tenants_df = load_csv_folder(spark, str(tmp_path))["tenants"]
    assert tenants_df.dtypes == [
        ("unit_count", "int"),
        ("Own.Note", "string"),
        ("tenant_id", "string"),
    ]
    assert tuple(tenants_df.first()) == (7, "007", "t1")
    profile_df = column_profile({"tenants": tenants_df}).orderBy("column_no")
    lengths = values(profile_df, "column_name", "text_length")
    assert lengths == [("unit_count", None), ("Own.Note", 3), ("tenant_id", 2)]


def test_load_replaces_existing_view(spark, tmp_path):
    for vendor in ("old", "new"):
        with gzip.open(tmp_path / "suppliers.csv.gz", "wt") as file:
            file.write(f"vendor_id\n{vendor}\n")
        load_csv_folder(spark, str(tmp_path), {"suppliers": "vendor_master"})
    assert values(spark.sql("SELECT * FROM vendor_master"), "vendor_id") == ["new"]


def test_malformed_comparables_files_load_as_raw_lines(spark, tmp_path):
    (tmp_path / "comparable_rentals").mkdir()
    (tmp_path / "comparable_rentals/empty.csv").write_text("")
    (tmp_path / "comparable_rentals/ragged.csv.gz").write_bytes(
        gzip.compress(b"a,b\n1\n")
    )
    assert_same_rows(
        load_csv_folder(spark, str(tmp_path))["comparable_rental_lines"].collect(),
        [("empty.csv", 1, ""), ("ragged.csv.gz", 1, "a,b"), ("ragged.csv.gz", 2, "1")],
    )


def test_folder_can_mix_parquet_and_csv(spark, tmp_path):
    write_tables(tmp_path, vendor_master=[{"vendor_id": "v"}])
    (tmp_path / "tenants.csv").write_text("tenant_id\nt\n")
    with open_sources(spark, str(tmp_path)) as tables:
        assert (tables["vendor_master"].first()[0], tables["tenants"].first()[0]) == (
            "v",
            "t",
        )


def test_folder_without_sources_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(InputError, match="No CSV sources"):
        load_csv_folder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("", "Empty CSV source"),
        ("\ufeff", "No header row"),
        ("\ntenant_id\n", "No header row"),
        ("t1,7\nt2,8\n", "No header row"),
        ("tenant_id,unit_count\nt1,7\nt2\n", "Cannot load tenants"),
        ("tenant_id,unit_count\nt1,7,8\n", "Cannot load tenants"),
        ("tenant_id,unit_count\nt1,7.5\n", "unit_count cannot hold 7.5"),
        ("tenant_id,monthly_rent\nt1,1.005\n", "monthly_rent cannot hold 1.005"),
        ("tenant_id,monthly_rent\nt1,NA\n", "monthly_rent cannot hold NA"),
    ],
)
def test_invalid_source_error_includes_file_name(spark, tmp_path, content, complaint):
    (tmp_path / "tenants.csv").write_text(content, encoding="utf-8")
    with pytest.raises(InputError, match=complaint) as exc_info:
        load_csv_folder(spark, str(tmp_path))
    assert "tenants.csv" in str(exc_info.value)


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "tenants").mkdir()
    (tmp_path / "tenants/1.csv").write_text("tenant_id,tenant_name\nt1,A\n")
    (tmp_path / "tenants/2.csv").write_text("tenant_name,tenant_id\nB,t2\n")
    with pytest.raises(InputError, match="2.csv"):
        load_csv_folder(spark, str(tmp_path))


def test_non_strict_load_rounds_or_nulls_invalid_values(spark, tmp_path):
    (tmp_path / "tenants.csv").write_text("tenant_id,monthly_rent\nt1,1.005\nt2,NA\n")
    tenants_df = load_csv_folder(spark, str(tmp_path), strict=False)["tenants"]
    assert values(tenants_df, "monthly_rent") == [Decimal("1.01"), None]


@pytest.mark.parametrize(
    "rows, loaded",
    [
        ("1,lone\rCR\n", ["lone\rCR"]),
        ('1,6" main\n2,"a\n\n""b"""', ['6" main', 'a\n\n"b"']),
        ('1,"ends in a break\n"\n', ["ends in a break\n"]),
    ],
)
def test_valid_edge_case_rows_load_unchanged(spark, tmp_path, rows, loaded):
    (tmp_path / "t.csv").write_bytes(f"a,b\n{rows}".encode())
    assert (
        values(load_csv_folder(spark, str(tmp_path))["t"].orderBy("a"), "b") == loaded
    )


def test_multiline_records_load_from_file_larger_than_split_size(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "a,b\n" + "".join(f'{n},"x\n\ny"\n' for n in range(3000))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 8000}):
        assert (
            values(load_csv_folder(spark, str(tmp_path))["t"], "b") == ["x\n\ny"] * 3000
        )


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ('1,"two\nlines"\n   \n', ", row 3: 1 fields, not 2"),
        ('1,"shut"x\n', ". Check its header and its quotes"),
        ('1,"open\n2,x\n3,y\n', ": unclosed quote"),
        ('1,"open\n2,x\n3,y', ": unclosed quote"),
        ('1,x\n2,"open', ": unclosed quote"),
        ('\n1,"open\n2,x\n', ": unclosed quote"),
        ("1,x\n\n2,y\n", ": blank line"),
        ("\n", ": blank line"),
        ("1,x\r\n2,y\r\n", ": mixed line ends"),
    ],
)
def test_malformed_rows_are_never_silently_dropped(spark, tmp_path, rows, complaint):
    (tmp_path / "t.csv").write_bytes(f"a,b\n{rows}".encode())
    with pytest.raises(InputError, match=f"t.csv{complaint}"):
        load_csv_folder(spark, str(tmp_path), strict=False)


def test_load_tolerates_floating_point_error(spark, tmp_path):
    text = "tenant_id,monthly_rent,unit_count\nt1,1234.5600000000002,6.99999999999\n"
    (tmp_path / "tenants.csv").write_text(text)
    (row,) = load_csv_folder(spark, str(tmp_path))["tenants"].collect()
    assert tuple(row) == ("t1", Decimal("1234.56"), 7)


def test_salvage_loads_well_formed_rows_and_reports_error_locations(spark, tmp_path):
    header = "tenant_id,tenant_name,monthly_rent\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        f'{header}t1,"two\nlines",NA\nt2\nt3,c,9.9999999999\n'
    )
    (tmp_path / "in/2.csv").write_text(f'{header}t4,"d,\ne",NA,x\nt5,e,\n')
    paths = {"tenants": str(tmp_path / "in")}
    output_dir = str(tmp_path / "out")
    with pytest.raises(InputError, match="1.csv, row 3: 1 fields, not 3"):
        salvage_csv_sources(spark, paths, output_dir, strict=True)

    errors = (
        salvage_csv_sources(spark, paths, output_dir)
        .drop("table_name", "text")
        .collect()
    )
    assert_same_rows(
        [(error.file_name[-5:], *error[1:]) for error in errors],
        [
            ("1.csv", 2, "t1", "unreadable", "monthly_rent", None, None, None),
            ("1.csv", 3, "t2", "too few fields", None, None, 1, 3),
            ("1.csv", 4, "t3", "rounded", "monthly_rent", 10.0, None, None),
            ("2.csv", 2, "t4", "too many fields", None, None, 4, 3),
        ],
    )
    loaded = values(
        spark.read.parquet(f"{output_dir}/tenants.parquet"), "tenant_id", "monthly_rent"
    )
    assert_same_rows(loaded, [("t1", None), ("t3", 10.0), ("t5", None)])


def test_staged_records_do_not_store_file_path(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("a,b\n1,x\n2\n")
    staged = StagedCsv.of(open_csv(spark, str(tmp_path)))
    assert tmp_path.name not in str(staged.records.collect())
    ((file_name, row_no),) = values(staged.malformed_records(), "file_name", "row_no")
    assert file_name.endswith(f"{tmp_path.name}/a%20b.csv") and row_no == 3


@pytest.mark.parametrize(
    "column, exact, rounded, unreadable",
    [
        (
            "expected_monthly_rent",
            ["-1.25", "1.e2", "1.5 "],
            ["1.255"],
            ["x.25", "9" * 17 + ".00"],
        ),
        (
            "probability",
            ["0.250000", ".25", "2.5000e1"],
            ["1.55e-10"],
            ["1000000.000000"],
        ),
        ("space_sqft", ["007", "-7", "7.0"], ["6.9999999"], ["7.5", "2147483648"]),
    ],
)
def test_numeric_validation_is_consistent_across_formats(
    spark, tmp_path, column, exact, rounded, unreadable
):
    (tmp_path / "t.csv").write_text("\n".join([column, *exact, *rounded, *unreadable]))
    schema = SOURCE_SPECS["leasing_opportunities"].schema
    cast_issues_df = StagedCsv.of(open_csv(spark, str(tmp_path)), schema).flawed_cells()
    expected = dict.fromkeys(rounded, "rounded") | dict.fromkeys(
        unreadable, "unreadable"
    )
    assert dict(values(cast_issues_df, "text", "problem")) == expected
