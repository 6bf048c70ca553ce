"""Tests that streaming results are unaffected by batching, order, redelivery, restarts and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brickledger.operators.frames import cast_decimals_to_double
from brickledger.sources.parquet import ParquetFolder
from brickledger.sources.schemas import COMPARABLE_LINES
from brickledger.sources.stored_tables import AppendTable
from brickledger.streaming.comparable_ingest import ComparableIngest
from brickledger.streaming.duplicate_alerts import DuplicateInvoiceAlerts
from brickledger.streaming.invoice_metrics import InvoiceMetrics
from brickledger.streaming.job import STATE_STORE_DEFAULTS, read_stream
from brickledger.streaming.tenant_arrears import TenantArrears
from brickledger.streaming.work_order_status import WorkOrderStatus
from tests.messy_data import HEADER
from tests.support import assert_matches_named_sql, read_rows, make_source_table, values

JOBS = {
    "stream_comparable_ingest": ComparableIngest,
    "stream_invoice_monthly_metrics": InvoiceMetrics,
    "stream_tenant_arrears": TenantArrears,
    "stream_work_order_status": WorkOrderStatus,
    "stream_duplicate_invoice_alerts": DuplicateInvoiceAlerts,
}


class FileStreamSource:
    """A file stream source that reads each delivered file as a separate micro-batch."""

    def __init__(self, spark, folder, table: str):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_stream(spark, table, str(folder), max_batch_bytes=1)

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_source_table(self.table, rows), self.folder / ".unfinished")
        (self.folder / ".unfinished").rename(self.folder / f"{file_index}.parquet")


def inject_batch_failure(patch, failing_batch: int, after_write: bool) -> None:
    original_append = AppendTable.append

    def failing_append(table, rows, batch):
        if batch != failing_batch or after_write:
            original_append(table, rows, batch)
        if batch == failing_batch:
            raise RuntimeError("crash staged by the test")

    patch.setattr(AppendTable, "append", failing_append)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_redelivery_and_failures(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    job_class, table = JOBS[name], JOBS[name].source
    lookups = [ParquetFolder(spark, messy_dir)] if job_class is TenantArrears else []
    source = FileStreamSource(spark, tmp_path / "inbox", table)

    def run_job():
        return job_class(spark, str(tmp_path / "job"), *lookups).catch_up(source.stream)

    rows = read_rows(messy_dir, table)
    random.Random(0).shuffle(rows)
    redelivered = [] if table == COMPARABLE_LINES else rows[::5]
    for batch_rows in (rows[0::3], rows[1::3] + redelivered, rows[2::3] + redelivered):
        source.deliver(batch_rows)

    for batch_id, after_write in [(1, False), (1, True)]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            inject_batch_failure(patch, batch_id, after_write)
            run_job()
    assert_matches_named_sql(cast_decimals_to_double(run_job()), name, messy_dir)
    assert not any(spark.conf.get(setting, None) for setting in STATE_STORE_DEFAULTS)


def test_deduplicates_across_files_and_keeps_only_ids_in_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "vendor_invoices")
    stream = read_stream(spark, source.table, str(source.folder))
    job = InvoiceMetrics(spark, str(tmp_path / "job"))
    for ids in ("ab", "bc"):
        for _ in range(4):
            source.deliver(
                [
                    {"invoice_id": invoice_id, "invoice_date": "2025-03-05"}
                    for invoice_id in ids * 3
                ]
            )
        job.catch_up(stream)
    assert values(job.current(), "invoice_count") == [3]

    state_reader = spark.read.format("statestore").option(
        "path", str(tmp_path / "job" / "checkpoint")
    )
    state_keys = [
        state_reader.load(operatorId=operator_id).select("key.*").columns
        for operator_id in (0, 1)
    ]
    assert sorted(state_keys) == [["invoice_id"], ["invoice_id", "_salt"]]


def test_lines_are_quarantined_until_header_arrives(spark, tmp_path):
    def make_line(line_no: int, text: str) -> dict:
        return {"file_name": "f", "line_no": line_no, "line_text": text}

    source = FileStreamSource(spark, tmp_path / "inbox", COMPARABLE_LINES)
    job = ComparableIngest(spark, str(tmp_path / "job"))
    source.deliver([make_line(2, ",".join(["5"] * 12)), make_line(3, "too,short")])
    assert tuple(job.catch_up(source.stream).first()) == ("f", False, 2, 0, 2, 0)
    assert values(job.quarantine(), "reason") == ["missing header"] * 2

    source.deliver([make_line(1, HEADER)])
    assert tuple(job.catch_up(source.stream).first()) == ("f", True, 2, 1, 1, 5)
    assert values(job.quarantine(), "line_no", "reason") == [(3, "too few fields")]
    assert values(job.rentals.read(), "line_no", "gross_sqft") == [(2, 5)]


def test_running_job_does_not_reopen_closed_work_order(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "work_orders")
    job = WorkOrderStatus(spark, str(tmp_path / "job"))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for status, expected in [
            ("Open", "Open"),
            ("Closed", "Closed"),
            ("In Progress", "Closed"),
        ]:
            source.deliver([{"work_order_id": "w", "status": status}])
            query.processAllAvailable()
            assert values(job.current(), "status") == [expected]
    finally:
        query.stop()
