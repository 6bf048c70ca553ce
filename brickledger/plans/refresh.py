"""The end-to-end monthly pipeline, from a directory of source exports to the final outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.operators.frames import create_literal_df
from brickledger.plans.exports import export_dashboards, export_results
from brickledger.plans.inputs import require_tables, stage_sources
from brickledger.plans.review import write_review_pack
from brickledger.plans.summary import NO_SUMMARY_MESSAGE, write_summary
from brickledger.plans.validation import MALFORMED_RECORDS_CHECK, validate_delivery
from brickledger.quality.rules import NUMBER_PARSE_PREFIX
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.schemas import SOURCE_SPECS


def _total_row_count(receipts_df: DataFrame) -> int:
    return receipts_df.agg(F.sum("row_count")).first()[0]


def run_monthly_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    comparable_lines: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the five stages in order, and return the ``status`` and ``row_count`` of each.

    Writes ``validation``, ``results``, ``dashboards``, ``review`` and ``monthly_summary.md`` to
    ``output_dir``; the last three are derived from the saved results. Failed checks are reported
    but non-blocking, and unparseable values become nulls. Only the summary has its own quality
    gate; until that passes, the file contains a placeholder message. A missing source or a
    malformed record aborts the run after the validation report is written.

    The validation row count excludes the number parse checks, which only apply to CSV sources.
    """

    def output_path(name: str) -> str:
        return storage.join(output_dir, name)

    storage.require_source_outside_output(spark, source_dir, output_dir)
    with storage.job_scope(spark):
        sources = stage_sources(spark, source_dir, settings, comparable_lines)
        validation = validate_delivery(sources, settings.expectations)
        storage.write_text(spark, output_path("monthly_summary.md"), NO_SUMMARY_MESSAGE)
        validation.save(output_path("validation"))
        check_names = [
            row.check_name for row in validation.checks.select("check_name").collect()
        ]
        if MALFORMED_RECORDS_CHECK in check_names:
            sources.require_sound(exact_values=False)
        tables = sources.tables()
        require_tables(tables, SOURCE_SPECS)

        result_receipts_df = export_results(
            spark, tables, output_path("results"), settings
        )
        dashboard_receipts_df = export_dashboards(
            spark, output_path("results"), output_path("dashboards"), settings
        )
        review_index_df = write_review_pack(
            spark, output_path("results"), output_path("review")
        )
        control_totals_df = tables["monthly_control_totals"]
        summary_df, failed_checks = write_summary(
            control_totals_df,
            output_path("results"),
            output_path("monthly_summary.md"),
            settings,
        )
    return create_literal_df(
        spark,
        [
            (
                1,
                "validation",
                "done",
                sum(not name.startswith(NUMBER_PARSE_PREFIX) for name in check_names),
            ),
            (2, "analyses", "done", _total_row_count(result_receipts_df)),
            (3, "dashboards", "done", _total_row_count(dashboard_receipts_df)),
            (4, "review", "done", review_index_df.count()),
            (5, "summary", "blocked" if failed_checks else "done", summary_df.count()),
        ],
        "stage_no int, stage string, status string, row_count long",
    )
