"""Tests that the narrative summary text is consistent with the reported figures."""

import pytest

from brickledger.analyses.monthly import monthly_management_report
from brickledger.reporting import kpis, narrative
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.result_schemas import MONTHLY_MANAGEMENT_REPORT
from brickledger.sources.storage import materialize
from tests.support import make_df, values


@pytest.fixture(scope="module")
def report(spark, messy_dir):
    return materialize(monthly_management_report(ParquetFolder(spark, messy_dir)))


def test_notes_are_single_line_and_include_figures_and_direction(report):
    notes = narrative.monthly_notes(report).collect()
    assert {"n/a"} < {note.figures for note in notes}
    for note in notes:
        assert "\n" not in note.note and "null" not in note.note
        assert all(figure in note.note for figure in note.figures.split("; "))
        assert (note.direction or "") in note.note
        assert note.note.count("duplicate") == note.note.count("potential duplicate")


def test_follow_up_questions_start_with_management_focus_when_present(spark):
    rows = [
        {"month": "2025-01-01", "primary_management_focus": "Roofs"},
        {"month": "2025-02-01"},
    ]
    questions_df = narrative.follow_up_questions(
        make_df(spark, MONTHLY_MANAGEMENT_REPORT, rows)
    )
    questions = questions_df.orderBy("month", "place").collect()
    assert [row.place for row in questions] == [*range(1, 8), *range(1, 7)]
    assert "Roofs" in questions[0].question
    assert all(row.question.endswith("?") for row in questions)


def test_summary_markdown_contains_sections_in_order(report):
    summaries_df = narrative.monthly_summaries(
        report.select(*narrative.SUMMARY_INPUT_COLUMNS)
    )
    summary = kpis.latest(summaries_df).first()
    month_filter = f"month = '{summary.month}'"
    cards = kpis.summary_kpi_cards(report).collect()
    notes_df = narrative.monthly_notes(report).filter(month_filter)
    questions_df = narrative.follow_up_questions(report).filter(month_filter)
    bullets = [
        f"- {line}"
        for line in values(notes_df, "note") + values(questions_df, "question")
    ]

    assert [
        line for line in summary.markdown.splitlines() if line.startswith("- ")
    ] == bullets
    assert summary.bullet_count == len(bullets) == 26
    position = 0
    for fragment in [
        "November 2025",
        "rules wrote this draft",
        *(card.kpi_value for card in cards[1:4]),
        summary.primary_management_focus,
        summary.risk_level,
        *(
            f"| {card.kpi} | {card.kpi_value} |"
            for card in cards
            if card.card == "snapshot"
        ),
        *bullets,
        "must review",
    ]:
        position = summary.markdown.index(fragment, position) + len(fragment)


def test_summary_renders_first_month_with_null_metrics(spark):
    report = make_df(
        spark, MONTHLY_MANAGEMENT_REPORT, [{"month": "2025-01-01", "invoice_count": 0}]
    )
    markdown = narrative.monthly_summaries(report).first().markdown
    assert "n/a" in markdown and "a share of 0.0%" in markdown
    assert "null" not in markdown and "month before" not in markdown
