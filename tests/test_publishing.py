"""Tests for publishing and quarantining fact rows, and for refreshing the property base."""

from collections import Counter
from decimal import Decimal

from brickledger.plans.property_base import refresh_property_base
from brickledger.plans.publishing import AMOUNT_COLUMNS, publish_clean_facts
from brickledger.sources.parquet import ParquetFolder
from tests.messy_data import HEADER
from tests.support import assert_same_rows, portfolio, read_rows, make_rows, values


def test_each_row_gets_first_matching_outcome(spark, tmp_path):
    def make_lead(key: str | None, rent: int, **overrides) -> dict:
        text_fields = dict.fromkeys(
            ["prospect_name", "stage", "source", "synthetic_record"], "x"
        )
        rent_fields = {
            "probability": 1,
            "expected_monthly_rent": rent,
            "weighted_monthly_rent": rent,
        }
        other_fields = {
            "property_id": "p",
            "expected_lease_start": "2025-01-01",
            "space_sqft": 1,
        }
        return {
            "opportunity_id": key,
            **text_fields,
            **rent_fields,
            **other_fields,
            **overrides,
        }

    leads = [make_lead("a", 1)] * 3 + [
        make_lead("b", 2),
        make_lead("b", 2),
        make_lead("b", 3),
        make_lead(None, 4),
    ]
    leads += [
        make_lead("c", 5, stage=None, property_id="gone"),
        make_lead("d", 6, property_id="gone", expected_lease_start="TBD"),
        make_lead("e", 7, expected_lease_start="TBD", probability=50),
        make_lead("f", 8, weighted_monthly_rent=9),
        make_lead("g", 10),
    ]
    tables = portfolio(
        spark, base_properties=[{"property_id": "p"}], leasing_opportunities=leads
    )
    summary = publish_clean_facts(tables, str(tmp_path)).collect()
    assert len(summary) == 42
    assert {row.outcome: row[2:] for row in summary if row.row_count} == {
        "copy": (3, 4),
        "bad key": (3, 9),
        "missing value": (1, 5),
        "orphan": (1, 6),
        "bad date": (1, 7),
        "broken rule": (1, 8),
        "published": (2, 11),
    }
    published = read_rows(tmp_path / "published", "leasing_opportunities")
    assert sorted(published, key=lambda row: row["opportunity_id"]) == [
        leads[0],
        leads[-1],
    ]


def test_publish_loses_no_rows_and_published_rows_pass_revalidation(
    spark, small_dir, tmp_path
):
    tables = ParquetFolder(spark, small_dir)
    publish_clean_facts(tables, str(tmp_path / "first"))
    for name in AMOUNT_COLUMNS:
        published, quarantined = (
            read_rows(tmp_path / "first" / p, name) for p in ("published", "quarantine")
        )
        output_rows = [
            tuple(row[column] for column in tables[name].columns)
            for row in published + quarantined
        ]
        assert Counter(output_rows) == Counter(
            tuple(row.values()) for row in read_rows(small_dir, name)
        )

    clean_tables = {**tables, **ParquetFolder(spark, str(tmp_path / "first/published"))}
    rerun_df = publish_clean_facts(clean_tables, str(tmp_path / "second"))
    assert set(values(rerun_df.filter("row_count > 0"), "outcome")) == {"published"}


def test_property_refresh_uses_latest_complete_lot_record_and_is_idempotent(
    spark, tmp_path
):
    # Synthetic assessor records. The third is missing an amount and the second a unit count.
    records = [
        "1,1990,100,1,1,1,1,2023",
        ",1990,200,2.005,2,-2.005,2,2023",
        "3,1990,3,3,,3,3,2024",
    ]
    lines = enumerate([HEADER, *(f"lot,x,x,x,{record}" for record in records)], 1)
    tables = portfolio(
        spark,
        base_properties=make_rows(
            "property_id source_boro_block_lot source_report_year total_units",
            *[
                ("old", "lot", 2020, 9),
                ("new", "lot", 2023, 9),
                ("none", None, None, 9),
            ],
        ),
        comparable_rental_lines=make_rows(
            "file_name line_no line_text", *[("f", *line) for line in lines]
        ),
    )
    amounts = Decimal("2.01"), 2, Decimal("-2.01"), 2
    assert_same_rows(
        refresh_property_base(tables, str(tmp_path / "first")).collect(),
        [
            ("old", "updated", 2020, 2023, 9, 200, *amounts, "f", 3),
            ("new", "kept", 2023, 2023, 9, *[None] * 7),
            ("none", "no record", None, None, 9, *[None] * 7),
        ],
    )
    refreshed_df = spark.read.parquet(str(tmp_path / "first/base_properties.parquet"))
    assert refreshed_df.schema == tables["base_properties"].schema
    rerun_df = refresh_property_base(
        tables | {"base_properties": refreshed_df}, str(tmp_path / "second")
    )
    assert "updated" not in values(rerun_df, "outcome")
