"""Collection risk per tenant, updated incrementally as rent bills arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    collect_set,
    flatten,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from brickledger.analyses.properties import filter_known_properties
from brickledger.analyses.receivables import (
    ACCOUNT_KEY,
    is_urgent,
    month_if_outstanding,
    risk_status,
)
from brickledger.functions.expressions import alias_columns
from brickledger.operators.frames import union_all
from brickledger.operators.joins import semi_join_dimension
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.sources.parquet import Tables
from brickledger.sources.schemas import DATE, LONG, MONEY, MONEY_TOTAL, TEXT, schema
from brickledger.streaming.job import UpsertJob, deduplicate_stream

# Output-to-source column mapping for an account's latest bill. The sort keys must come first.
LATEST_BILL_COLUMNS = {
    "latest_ar_month": "month",
    "latest_ar_id": "ar_id",
    "latest_outstanding_balance": "outstanding_balance",
    "latest_aging_bucket": "aging_bucket",
    "latest_collection_priority": "collection_priority",
}


class TenantArrears(UpsertJob):
    """Maintains one row per account, with risk rated as of that account's latest bill.

    Tenants that are no longer billed therefore stay in the result. A late-arriving bill adds to the
    totals but never replaces a bill from a later month. ``tables`` provides the tenant and property
    dimension tables.
    """

    source = "accounts_receivable"
    key = ACCOUNT_KEY
    schema = schema(
        property_id=TEXT,
        tenant_id=TEXT,
        latest_ar_month=DATE,
        latest_ar_id=TEXT,
        latest_outstanding_balance=MONEY,
        latest_aging_bucket=TEXT,
        latest_collection_priority=TEXT,
        total_outstanding_balance=MONEY_TOTAL,
        months_owing=ArrayType(DATE),
        months_with_balance=LONG,
        high_or_critical_months=LONG,
        ar_risk_status=TEXT,
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        tables: Tables,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, job_dir)
        self.tables = tables
        self.thresholds = thresholds

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bills_df = stream_df.select(*ACCOUNT_KEY, *LATEST_BILL_COLUMNS.values())
        return deduplicate_stream(
            bills_df.dropna(subset=[*ACCOUNT_KEY, "month"]), "ar_id"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Treat each new bill as a single-bill account, so one aggregation merges it with stored rows.
        bills_df = batch_df.select(
            *ACCOUNT_KEY,
            *alias_columns(
                **LATEST_BILL_COLUMNS,
                total_outstanding_balance="outstanding_balance",
                months_owing=array(month_if_outstanding()),
                high_or_critical_months=when(is_urgent(), 1).otherwise(0),
            ),
        )
        existing_df = self.stored.read(only=batch_df.select(*ACCOUNT_KEY).distinct())
        latest_bill = F.max(struct(*LATEST_BILL_COLUMNS))
        # The set is bounded by one stored array plus one entry per month, regardless of bill count.
        distinct_months = array_compact(
            array_distinct(flatten(collect_set("months_owing")))
        )
        accounts_df = (
            union_all([bills_df, existing_df])
            .groupBy(*ACCOUNT_KEY)
            .agg(
                *alias_columns(
                    **{name: latest_bill[name] for name in LATEST_BILL_COLUMNS},
                    total_outstanding_balance=F.sum("total_outstanding_balance"),
                    months_owing=sort_array(distinct_months),
                    high_or_critical_months=F.sum("high_or_critical_months"),
                )
            )
            .withColumn("months_with_balance", size("months_owing"))
            .withColumn("ar_risk_status", risk_status(self.thresholds))
        )
        return filter_known_properties(
            semi_join_dimension(accounts_df, self.tables["tenants"], "tenant_id"),
            self.tables,
        )

    def current(self) -> DataFrame:
        return self.stored.read().drop("latest_ar_id", "months_owing")
