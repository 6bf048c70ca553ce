"""Render the monthly narrative summary from fixed templates and the management report.

The text is built from column expressions, so a single job renders every month. No language model
or external service is involved.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    posexplode,
    when,
)

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.numbers import exact_ratio
from brickledger.functions.text import bullets, count_text, money_text, percent_text
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.reporting.kpis import (
    change_direction,
    drop_null_months,
    headline_kpis,
    risk_level,
    snapshot_kpis,
    with_monthly_changes,
)
from brickledger.sources.result_schemas import MONTHLY_MANAGEMENT_REPORT
from brickledger.sources.schemas import LONG


class Note(NamedTuple):
    """A sentence template with placeholders for metrics or ``{direction}``.

    Metrics are formatted by :func:`_format_metric`.
    """

    topic: str
    sentence: str
    direction: Callable[[], Column] | None = None
    # Fallback template used when the direction is null.
    unknown: str = ""


def _change(topic: str, subject: str, metric: str) -> Note:
    return Note(
        topic,
        f"Since the month before, {subject} {{direction}} (a difference of {{{metric}_change}}).",
        partial(change_direction, metric),
        f"The change in {subject} since the month before is {{{metric}_change}}.",
    )


def _income_direction() -> Column:
    variance = col("portfolio_income_variance")
    return first_match({"behind": variance < 0, "ahead": variance >= 0})


def _expense_direction() -> Column:
    variance = col("portfolio_expense_variance")
    return first_match({"over": variance > 0, "under": variance <= 0})


NOTE_TEMPLATES: Mapping[str, Sequence[Note]] = {
    "financial": [
        Note(
            "income",
            "Measured against budget, income is {portfolio_income_variance} {direction}.",
            _income_direction,
            "The gap between income and its budget is {portfolio_income_variance}.",
        ),
        Note(
            "expenses",
            "Spending is {portfolio_expense_variance} {direction} budget.",
            _expense_direction,
            "The gap between spending and its budget is {portfolio_expense_variance}.",
        ),
        _change("noi_change", "NOI", "portfolio_noi"),
        _change("ebitda_change", "EBITDA", "portfolio_ebitda"),
        Note(
            "occupancy",
            "Across the buildings, mean occupancy is {average_occupancy_rate}.",
        ),
    ],
    "ar": [
        Note(
            "balance",
            "Unpaid rent on this month's bills stands at {ar_outstanding_balance}.",
        ),
        Note(
            "priority",
            "Bills by collection priority: {critical_ar_count} Critical and {high_ar_count} High.",
        ),
        Note(
            "tenants",
            "The number of tenants who owe rent is {tenants_with_ar_balance}.",
        ),
        _change("balance_change", "unpaid rent", "ar_outstanding_balance"),
    ],
    "vendor": [
        Note(
            "volume",
            "Invoices received: {invoice_count}, worth {invoice_amount} in all.",
        ),
        Note(
            "exceptions",
            "Marked as exceptions: {invoice_exception_count}, a share of {exception_share}.",
        ),
        Note(
            "flags",
            "By flag: {late_invoice_count} paid late, {potential_duplicate_review_count} to review"
            " as potential duplicates and {missing_gl_code_count} without a GL code.",
        ),
        Note(
            "approvals",
            "By approval: {pending_invoice_count} pending and {rejected_invoice_count} rejected.",
        ),
        _change(
            "exceptions_change",
            "the number of invoice exceptions",
            "invoice_exception_count",
        ),
    ],
    "operations": [
        Note(
            "work",
            "Work orders opened: {work_order_count}, with {active_work_order_count} still active"
            " and {overdue_work_order_count} overdue.",
        ),
        Note(
            "critical",
            "Critical jobs: {critical_work_order_count}. The mean estimate for a job is"
            " {average_estimated_work_order_cost}.",
        ),
        Note(
            "reviews",
            "Audit findings raised: {compliance_review_count}, with {open_compliance_finding_count}"
            " still open and {open_high_severity_finding_count} of those High.",
        ),
        _change(
            "overdue_change", "the number of overdue jobs", "overdue_work_order_count"
        ),
        _change(
            "findings_change",
            "the number of open findings",
            "open_compliance_finding_count",
        ),
    ],
}

FOCUS_QUESTION = (
    "This month's focus is {primary_management_focus}: what is planned for it?"
)
STANDING_QUESTIONS = {
    "variance": "At which properties did the income and expense variances arise?",
    "collections": "Who are the tenants behind the Critical and High balances?",
    "vendors": "To which vendors or categories do most invoice exceptions trace back?",
    "duplicates": "Has every potential duplicate invoice been documented?",
    "overdue_work": "Of the overdue work, which jobs matter most?",
    "escalation": "Which High findings should be taken to the client?",
}

SUMMARY_TEMPLATE = """\
# Portfolio summary{owner} for {month}

> Fixed rules wrote this draft from the monthly report; no model or outside service was used.

## The month in brief

The portfolio earned {noi} of NOI and {ebitda} of EBITDA, at {occupancy} occupancy. \
Management's focus is **{focus}**. Operating risk is {risk}.

## Key figures

| Figure | {month} |
|:--|--:|
{snapshot}

## Financial results

{financial}

## Accounts receivable (AR)

{ar}

## Vendor invoices

{vendor}

## Operations

{operations}

## Questions for managers

{questions}

> A person must review this draft before it is delivered.
"""

_UNUSED_COLUMNS = (
    "portfolio_management_fee",
    "billed_rent",
    "amount_paid",
    "leasing_opportunity_count",
    "expected_monthly_rent",
    "weighted_monthly_rent",
    "closed_won_count",
    "closed_lost_count",
)
SUMMARY_INPUT_COLUMNS = tuple(
    n for n in MONTHLY_MANAGEMENT_REPORT.names if n not in _UNUSED_COLUMNS
)


def _parse_placeholders(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def _render_template(template: str, values: Mapping[str, Column]) -> Column:
    names = _parse_placeholders(template)
    printf_format = template.format(**dict.fromkeys(names, "%s"))
    return format_string(printf_format, *[values[name] for name in names])


def _format_metric(name: str) -> Column:
    """Format a report metric for display.

    Variances and changes use the absolute value because the sentence states the direction.
    """
    if name == "average_occupancy_rate":
        return percent_text(name)
    if name == "exception_share":
        share = exact_ratio("invoice_exception_count", "invoice_count")
        return percent_text(when(col("invoice_count") == 0, 0).otherwise(share))
    value = F.abs(name) if name.endswith(("_variance", "_change")) else col(name)
    is_count = MONTHLY_MANAGEMENT_REPORT[name.removesuffix("_change")].dataType == LONG
    return count_text(value) if is_count else money_text(value)


def _render_note(note: Note) -> Column:
    """Render a note as a struct. Month-over-month notes are null when there is no prior month."""
    metrics = {
        name: _format_metric(name)
        for name in _parse_placeholders(note.sentence)
        if name != "direction"
    }
    direction = note.direction() if note.direction else lit(None).cast("string")
    sentence = _render_template(note.sentence, {**metrics, "direction": direction})
    if note.direction:
        sentence = when(
            direction.isNull(), _render_template(note.unknown, metrics)
        ).otherwise(sentence)
    struct = F.struct(
        *alias_columns(
            topic=lit(note.topic),
            direction=direction,
            figures=concat_ws("; ", *metrics.values()),
            note=sentence,
        )
    )
    return (
        when(col("has_prior_month"), struct)
        if note.topic.endswith("_change")
        else struct
    )


def _with_notes(monthly_df: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Add an array column of rendered notes for each section."""
    return monthly_df.withColumns(
        {
            name: array_compact(array(*map(_render_note, NOTE_TEMPLATES[name])))
            for name in sections
        }
    )


def monthly_notes(
    report: DataFrame, sections: Sequence[str] = tuple(NOTE_TEMPLATES)
) -> DataFrame:
    """Return the formatted metrics, direction and sentence for each month, section and topic."""
    return (
        _with_notes(with_monthly_changes(report), sections)
        .unpivot("month", list(sections), "section", "notes")
        .select("month", "section", posexplode("notes"))
        .selectExpr("month", "section", "pos + 1 AS place", "col.*")
    )


def _build_questions() -> Column:
    """Build a topic-to-question map, omitting the focus question if the focus is null or empty."""
    focus = col("primary_management_focus")
    focus_question = when(
        focus != "",
        _render_template(FOCUS_QUESTION, {"primary_management_focus": focus}),
    )
    questions = map_from_arrays(
        lit(["focus", *STANDING_QUESTIONS]),
        array(focus_question, *map(lit, STANDING_QUESTIONS.values())),
    )
    return map_filter(questions, lambda _, question: question.isNotNull())


def follow_up_questions(report: DataFrame) -> DataFrame:
    """Return each month's review questions for managers, starting with the focus question."""
    return (
        drop_null_months(report)
        .select("*", posexplode(_build_questions()).alias("pos", "topic", "question"))
        .selectExpr(
            "month", "pos + 1 AS place", "topic", "primary_management_focus", "question"
        )
    )


def monthly_summaries(
    report: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scope: Sequence[str] = (),
    latest_only: bool = False,
) -> DataFrame:
    """Render a Markdown draft per non-null month, with its focus, risk level and bullet count.

    ``scope`` lists the partition columns that identify each report, such as the client. Their
    values are included in the title.
    """
    monthly_df = with_monthly_changes(report, scope)
    if latest_only:
        monthly_df = monthly_df.filter("is_latest_month")
    headline = headline_kpis()
    snapshot_rows = [
        format_string(f"| {kpi} | %s |", text) for kpi, text in snapshot_kpis().items()
    ]
    bullet_lists = {section: col(f"{section}.note") for section in NOTE_TEMPLATES}
    bullet_lists["questions"] = map_values(_build_questions())
    template_values = {
        "owner": concat(lit(" of "), concat_ws(", ", *scope)) if scope else lit(""),
        "month": headline["Reporting Month"],
        "noi": headline["Portfolio NOI"],
        "ebitda": headline["Portfolio EBITDA"],
        "occupancy": headline["Average Occupancy"],
        "focus": headline["Primary Management Focus"],
        "risk": risk_level(thresholds),
        "snapshot": concat_ws("\n", *snapshot_rows),
        **{name: bullets(lines) for name, lines in bullet_lists.items()},
    }
    return _with_notes(monthly_df, tuple(NOTE_TEMPLATES)).select(
        *scope,
        "month",
        *alias_columns(
            month_label=template_values["month"],
            primary_management_focus="primary_management_focus",
            risk_level=template_values["risk"],
            bullet_count=array_size(concat(*bullet_lists.values())),
            markdown=_render_template(SUMMARY_TEMPLATE, template_values),
        ),
    )
