"""End-to-end tests that run the jobs through the CLI and verify their output files in Python."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brickledger.analyses.results import compute_sorted_result
from brickledger.catalog import discover_queries
from brickledger.cli import main
from brickledger.errors import InputError
from brickledger.plans.exports import export_dashboards
from brickledger.plans.review import KPI_TABLES, RANKED_LISTS, write_review_pack
from brickledger.reporting.dashboards import DASHBOARDS
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.saved_results import SAVED_RESULTS, read_results
from brickledger.sources.schemas import SOURCE_SCHEMAS
from tests.messy_data import HEADER
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_source_table,
    write_csv_exports,
)


def run(*arguments) -> int:
    return main([str(argument) for argument in arguments])


def read_outputs(folder: Path) -> dict:
    """Return the contents of every CSV table and Markdown file, keyed by relative path.

    Tables are keyed by directory because part file names change between runs.
    """
    table_dirs = {part.parent for part in folder.rglob("part-*.csv")}
    outputs = {table_dir: read_csv_rows(table_dir) for table_dir in table_dirs}
    outputs |= {document: document.read_text() for document in folder.rglob("*.md")}
    return {str(path.relative_to(folder)): content for path, content in outputs.items()}


@pytest.fixture(scope="module")
def sources(small_dir, tmp_path_factory) -> Path:
    folder = Path(write_csv_exports(small_dir, tmp_path_factory.mktemp("sources")))
    # Synthetic assessor file with one valid line and one malformed line.
    lines = [HEADER, ",".join(["2024"] * 12), "too,short"]
    (folder / "comparable_rentals.csv").write_text("\n".join(lines))
    return folder


@pytest.fixture(scope="module")
def clean_run(spark, sources, tmp_path_factory) -> Path:
    output = tmp_path_factory.mktemp("output")
    assert run("refresh", sources, output) == 0
    return output


@pytest.fixture
def results(clean_run, tmp_path) -> Path:
    ignored = shutil.ignore_patterns("*.crc")
    return Path(
        shutil.copytree(clean_run / "results", tmp_path / "results", ignore=ignored)
    )


def test_refresh_writes_all_outputs(clean_run):
    outputs = read_outputs(clean_run)
    expected = [
        "monthly_summary.md",
        "validation/checks",
        *(f"results/{result.output_name}" for result in SAVED_RESULTS.values()),
        *(f"dashboards/{name}" for name in DASHBOARDS),
        *(f"review/{name}" for name in [*RANKED_LISTS, *KPI_TABLES, "result_sizes"]),
    ]
    assert all(outputs[name] for name in expected)
    assert outputs["monthly_summary.md"].startswith(
        "# Portfolio summary for December 2025"
    )
    assert outputs["dashboards/property_manager_workload"][0]["Workload Rank"] == "1"
    failures = {
        row["check_name"]: row["failures"] for row in outputs["validation/checks"]
    }
    assert (failures["malformed lines"], failures["expected CSV files present"]) == (
        "1",
        "0",
    )


@pytest.mark.parametrize("name", SAVED_RESULTS)
def test_saved_results_match_sorted_analysis_rows(spark, small_dir, clean_run, name):
    rows = compute_sorted_result(name, ParquetFolder(spark, small_dir)).collect()
    csv_rows = [
        {k: "" if v is None else str(v) for k, v in row.asDict().items()}
        for row in rows
    ]
    assert (
        read_csv_rows(clean_run / "results" / SAVED_RESULTS[name].output_name)
        == csv_rows
    )
    assert_same_rows(
        read_results(spark, str(clean_run / "results"), [name])[name].collect(), rows
    )


def test_rerun_after_interruption_matches_clean_run(sources, clean_run, results):
    sources_before = {path: path.read_bytes() for path in sources.iterdir()}
    (results / "ar_aging_results/_SUCCESS").unlink()
    (results / "ar_aging_results/part-99999.csv").write_text("half,written\n")
    (results / "budget_variance_results/_temporary/0").mkdir(parents=True)
    (results.parent / "monthly_summary.md").write_text("stale " * 5000)

    assert run("refresh", sources, results.parent) == 0
    assert read_outputs(results.parent) == read_outputs(clean_run)
    assert {path: path.read_bytes() for path in sources.iterdir()} == sources_before


@pytest.mark.parametrize("job", [export_dashboards, write_review_pack])
def test_error_lists_all_missing_or_incomplete_results(spark, results, tmp_path, job):
    (results / "ar_aging_results/_SUCCESS").unlink()
    shutil.rmtree(results / "compliance_reviews_results")
    with pytest.raises(
        InputError, match="ar_aging_results, compliance_reviews_results"
    ):
        job(spark, str(results), str(tmp_path / "out"))


def test_dashboard_export_fails_on_missing_columns_before_writing(
    spark, results, tmp_path
):
    shutil.rmtree(results / "invoice_exceptions_results")
    columns = SAVED_RESULTS["invoice_exceptions"].schema.names
    (results / "invoice_exceptions_results.csv").write_text(
        ",".join(columns[2:]) + "\n"
    )
    with pytest.raises(
        InputError, match="invoice_exceptions lacks vendor_id, vendor_name"
    ):
        export_dashboards(spark, str(results), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_summary_is_not_written_when_quality_gate_fails(
    sources, results, tmp_path, caplog
):
    lines = (
        (sources / "monthly_control_totals.csv").read_text().splitlines(keepends=True)
    )
    (tmp_path / "monthly_control_totals.csv").write_text("".join(lines[:-1]))
    assert run("summary", tmp_path, results, tmp_path / "summary.md") == 1
    assert "Both files cover the same month set" in caplog.text
    assert not (tmp_path / "summary.md").exists()


def test_rejects_output_dir_overlapping_sources(spark, sources, capsys):
    assert run("refresh", sources, sources.parent) == 1
    assert "must lie outside" in capsys.readouterr().err


def test_settings_file_overrides_thresholds_and_table_names(spark, sources, tmp_path):
    renamed_sources = Path(shutil.copytree(sources, tmp_path / "sources"))
    (renamed_sources / "vendor_master.csv").rename(renamed_sources / "suppliers.csv")
    (tmp_path / "firm.toml").write_text(
        'table_names = {suppliers = "vendor_master"}\n[thresholds]\nvendor_high_exceptions = 0\n'
    )
    assert (
        run(
            "--settings",
            tmp_path / "firm.toml",
            "analyses",
            renamed_sources,
            tmp_path / "out",
        )
        == 0
    )
    vendors = read_csv_rows(tmp_path / "out/invoice_exceptions_results")
    assert {row["vendor_exception_status"] for row in vendors} == {
        "High vendor exception workload"
    }


def test_rejects_unknown_setting(tmp_path, capsys):
    (tmp_path / "firm.toml").write_text("[thresholds]\nvendor_limit = 1\n")
    assert run("--settings", tmp_path / "firm.toml", "analyses", "in", "out") == 1
    assert "vendor_limit" in capsys.readouterr().err


def test_listed_query_can_be_run_and_saved(spark, small_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "vendor_watchlist" in capsys.readouterr().out
    assert run("query", "vendor_watchlist", small_dir, "--output", tmp_path) == 0
    assert len(read_csv_rows(tmp_path / "vendor_watchlist")) == 10


def test_individual_steps_match_full_refresh(sources, clean_run, results):
    output = results.parent
    assert run("validate", sources, output / "validation") == 0
    assert run("dashboards", results, output / "dashboards") == 0
    assert run("review", results, output / "review") == 0
    assert run("summary", sources, results, output / "monthly_summary.md") == 0
    assert read_outputs(output) == read_outputs(clean_run)


def test_flatten_comparables_and_malformed_commands(
    sources, clean_run, tmp_path, capsys
):
    assessor_files = sources / "comparable_rentals.csv"
    assert run("flatten", clean_run / "dashboards", tmp_path / "bi") == 0
    assert {path.stem for path in (tmp_path / "bi").glob("*.csv")} == set(DASHBOARDS)
    assert run("comparables", assessor_files, tmp_path / "loaded") == 0
    assert run("comparables", assessor_files, tmp_path / "loaded", "--strict") == 1
    assert run("malformed", assessor_files) == 0
    assert "too,short" in capsys.readouterr().out


def test_merge_is_idempotent(spark, sources, tmp_path, capsys):
    outputs = []
    for _ in range(2):
        assert run("merge", "accounts_receivable", sources, tmp_path) == 0
        outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert outputs[0] == outputs[1] and any("2025-12-01" in line for line in outputs[0])


def test_stream_processes_files_added_since_last_run(spark, tmp_path, capsys):
    table_dir = tmp_path / "tables/work_orders.parquet"
    table_dir.mkdir(parents=True)
    for status in ("Open", "Closed"):
        pq.write_table(
            make_source_table("work_orders", [{"status": status}]), table_dir / status
        )
        assert (
            run("stream", "work_order_status", table_dir.parent, tmp_path / "store")
            == 0
        )
        assert status in capsys.readouterr().out


def test_fit_saves_model_and_predictions(spark, small_dir, tmp_path):
    assert run("fit", "gl_codes", small_dir, tmp_path) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "rules",
        "quality",
        "predictions",
    }


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_validation_completes_on_dirty_input(spark, tmp_path):
    # Synthetic bills: invalid month, unparseable amounts, floating-point noise, truncated record.
    header = ",".join(SOURCE_SCHEMAS["accounts_receivable"].names)
    dirty_fields = [
        "2025-13-01,5,5,0",
        "2025-01-01,NA,NA,NA",
        "2025-01-01,5.0000000000002,5,0",
    ]
    rows = [
        f"a{n},p,t,{fields},Current,Low,True" for n, fields in enumerate(dirty_fields)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/accounts_receivable.csv").write_text(
        "\n".join([header, *rows, "a9,p"])
    )
    (tmp_path / "out/reconciliation").mkdir(parents=True)
    (tmp_path / "out/reconciliation/part-0.csv").write_text("metric\nstale\n")

    assert run("validate", tmp_path / "in", tmp_path / "out") == 0
    report = read_outputs(tmp_path / "out")
    failures = {row["check_name"]: row["failures"] for row in report["checks"]}
    assert failures["date parse: month"] == failures["number parse: billed_rent"] == "1"
    assert failures["malformed records"] == "1"
    assert failures["unexpected null values"] == "0"
    assert failures["outstanding_balance = billed_rent - amount_paid"] == "0"
    assert report["reconciliation"] == []


def test_rerun_matches_clean_run_when_quality_gate_fails(sources, clean_run, tmp_path):
    invalid_sources = Path(shutil.copytree(sources, tmp_path / "sources"))
    control_file = invalid_sources / "monthly_control_totals.csv"
    control_file.write_text(
        "".join(control_file.read_text().splitlines(keepends=True)[:-1])
    )
    rerun_dir = Path(shutil.copytree(clean_run, tmp_path / "rerun"))
    assert (
        run("refresh", invalid_sources, rerun_dir)
        == run("refresh", invalid_sources, tmp_path / "clean")
        == 0
    )
    assert read_outputs(rerun_dir) == read_outputs(tmp_path / "clean")
    assert read_outputs(rerun_dir)["monthly_summary.md"].startswith(
        "No summary was written"
    )


def test_settings_propagate_to_queries_and_models(spark, small_dir, tmp_path):
    settings_file = tmp_path / "firm.toml"
    settings_file.write_text(
        "reporting_year = 2026\n[thresholds]\nvendor_high_exceptions = 0\n"
    )
    for name in ("month_end_backlog", "vendor_watchlist", "check_month_coverage"):
        assert (
            run(
                "--settings",
                settings_file,
                "query",
                name,
                small_dir,
                "--output",
                tmp_path / "out",
            )
            == 0
        )
    outputs = read_outputs(tmp_path / "out")
    assert {row["month_end"][:4] for row in outputs["month_end_backlog"]} == {"2026"}
    assert {
        row["vendor_exception_status"][:4] for row in outputs["vendor_watchlist"]
    } == {"High"}
    assert {row["check_name"] for row in outputs["check_month_coverage"]} == {
        "2026 month coverage"
    }

    settings_file.write_text("holdout_start = 2025-12-01\n")
    assert (
        run(
            "--settings",
            settings_file,
            "fit",
            "late_payment",
            small_dir,
            tmp_path / "model",
        )
        == 0
    )
    scored_dates = pq.read_table(tmp_path / "model/predictions")[
        "invoice_date"
    ].to_pylist()
    assert str(min(scored_dates)).startswith("2025-12")
