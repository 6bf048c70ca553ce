"""Run the models on a directory of Parquet tables, saving each to a new shared temp path."""

from pyspark.sql import DataFrame, SparkSession

from brickledger.models import (
    forecast,
    gl_codes,
    late_payment,
    risk_segments,
    tenant_arrears,
)
from brickledger.operators.frames import cast_decimals_to_double
from brickledger.settings import DEFAULT_SETTINGS, Settings
from brickledger.sources import storage
from brickledger.sources.parquet import ParquetFolder


def late_payment_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on paid invoices and predict which of the last quarter's invoices will be paid late."""
    model_dir = storage.new_temp_path(spark, "late-payment-model")
    tables = ParquetFolder(spark, data_dir)
    return late_payment.late_payment_model(tables, model_dir, settings.holdout_start)


def tenant_arrears_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on payment history and predict which tenants will be in arrears in the latest month."""
    model_dir = storage.new_temp_path(spark, "tenant-arrears-model")
    return tenant_arrears.tenant_arrears_model(
        ParquetFolder(spark, data_dir), model_dir
    )


def noi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each property's NOI for the closing month from its budget and history."""
    model_dir = storage.new_temp_path(spark, "noi-forecast")
    return cast_decimals_to_double(
        forecast.noi_forecast(ParquetFolder(spark, data_dir), model_dir)
    )


def gl_code_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on coded invoices and suggest a GL code for each uncoded invoice."""
    model_dir = storage.new_temp_path(spark, "gl-code-model")
    tables = ParquetFolder(spark, data_dir)
    return gl_codes.gl_code_suggestions(tables, model_dir, settings.holdout_start)


def property_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties by their budget, arrears, invoice, backlog and audit risk signals."""
    return risk_segments.property_risk_segments(ParquetFolder(spark, data_dir))
