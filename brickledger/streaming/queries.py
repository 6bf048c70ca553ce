"""Entry points that run the streaming jobs to completion over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.operators.frames import cast_decimals_to_double
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.parquet import ParquetFolder
from brickledger.streaming.comparable_ingest import ComparableIngest
from brickledger.streaming.duplicate_alerts import DuplicateInvoiceAlerts
from brickledger.streaming.invoice_metrics import InvoiceMetrics
from brickledger.streaming.job import StreamJob, read_table_stream
from brickledger.streaming.tenant_arrears import TenantArrears
from brickledger.streaming.work_order_status import WorkOrderStatus


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, *job_args
) -> DataFrame:
    job = job_class(spark, storage.new_temp_path(spark, "stream"), *job_args)
    return cast_decimals_to_double(
        job.catch_up(read_table_stream(spark, data_dir, job.source))
    )


def stream_comparable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the assessor's lines to a typed table or to quarantine, and summarize each file."""
    return _run_stream_job(ComparableIngest, spark, data_dir)


def stream_invoice_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly invoice and exception metrics as invoices arrive."""
    return _run_stream_job(InvoiceMetrics, spark, data_dir)


def stream_tenant_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update each tenant's collection risk as rent bills arrive."""
    return _run_stream_job(
        TenantArrears,
        spark,
        data_dir,
        ParquetFolder(spark, data_dir),
        settings.thresholds,
    )


def stream_work_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per work order as status updates arrive."""
    return _run_stream_job(WorkOrderStatus, spark, data_dir)


def stream_duplicate_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a vendor bills a property the same amount twice within a week."""
    return _run_stream_job(DuplicateInvoiceAlerts, spark, data_dir)
