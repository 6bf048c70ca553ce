"""Write the draft Markdown summary of the latest month, provided its inputs pass validation."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from brickledger.operators.frames import create_literal_df
from brickledger.quality.coverage import summary_input_gate
from brickledger.reporting.narrative import monthly_summaries
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.saved_results import read_results

REPORT_NAME = "monthly_management_report"
NO_SUMMARY_MESSAGE = (
    "No summary was written: the last run was stopped, or its inputs failed a check.\n"
)

log = logging.getLogger(__name__)


class SummaryOutcome(NamedTuple):
    # A single row, or empty if the quality gate failed or the report has no months.
    summary: DataFrame
    failed_checks: list[str]


def write_summary(
    control_totals_df: DataFrame,
    results_dir: str,
    summary_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> SummaryOutcome:
    """Validate the saved monthly report against the control totals, then write the draft to one file.

    If a check fails, no draft is written and the outcome lists the failed checks. Any existing draft
    is overwritten with a placeholder message, so that it cannot be mistaken for the current month's.
    """
    spark = control_totals_df.sparkSession
    report_df = read_results(spark, results_dir, [REPORT_NAME])[REPORT_NAME]
    check_results = summary_input_gate(control_totals_df, report_df).collect()
    failed_checks = [check.check_name for check in check_results if not check.passed]
    if failed_checks:
        log.warning(
            "No summary was written. Failed checks: %s", "; ".join(failed_checks)
        )

    summary_df = monthly_summaries(report_df, settings.thresholds, latest_only=True)
    summary_row = None if failed_checks else summary_df.first()
    if summary_row:
        storage.write_text(spark, summary_path, summary_row.markdown)
    elif storage.exists(spark, summary_path):
        storage.write_text(spark, summary_path, NO_SUMMARY_MESSAGE)
    result_df = create_literal_df(
        spark, [summary_row] if summary_row else [], summary_df.schema.toDDL()
    )
    return SummaryOutcome(result_df, failed_checks)
