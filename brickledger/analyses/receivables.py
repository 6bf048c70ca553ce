"""Accounts receivable (AR) analyses: outstanding balances, aging and collection risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from brickledger.analyses.properties import (
    filter_known_properties,
    with_property_columns,
)
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match, ordinal
from brickledger.functions.numbers import sum_or_zero
from brickledger.operators.dealing import repartition_for_aggregation
from brickledger.operators.joins import (
    semi_join_dimension,
    latest_month,
    join_dimension,
    join_group_aggregates,
)
from brickledger.policy import AGING_BUCKETS, DEFAULT_THRESHOLDS, PRIORITIES, Thresholds
from brickledger.sources.parquet import Tables

# Accounts are keyed by tenant and billed property, which may differ from the lease's property.
ACCOUNT_KEY = ("property_id", "tenant_id")

# Collection risk statuses, in ascending order of severity.
RISK_STATUSES = ("Current", "Monitor", "High AR risk", "Critical AR risk")
HIGH_RISK_STATUSES = RISK_STATUSES[2:]

# Column name suffix for each entry in AGING_BUCKETS.
BUCKET_SUFFIXES = ("current", "1_30", "31_60", "61_90", "90_plus")


def is_urgent() -> Column:
    return col("collection_priority").isin("High", "Critical")


def month_if_outstanding() -> Column:
    return when(col("outstanding_balance") > 0, col("month"))


def risk_status(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify an account's collection risk from its latest bill and billing history."""
    current, monitor, high, critical = RISK_STATUSES
    priority = col("latest_collection_priority")
    is_often_urgent = col("high_or_critical_months") >= thresholds.tenant_urgent_bills
    is_often_in_arrears = col("months_with_balance") >= thresholds.tenant_months_owing
    rules = {
        critical: (priority == "Critical")
        | (col("latest_aging_bucket") == "90+")
        | is_often_urgent,
        high: (priority == "High") | is_often_in_arrears,
        monitor: col("latest_outstanding_balance") > 0,
    }
    return first_match(rules, current)


def _get_latest_bills(tables: Tables) -> DataFrame:
    bills_df = tables["accounts_receivable"]
    return bills_df.filter(col("month") == latest_month(bills_df))


def get_bills_with_risk_status(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return bills from the portfolio's latest month with account totals and ``ar_risk_status``.

    Despite its name, ``high_or_critical_months`` counts bills.
    """
    account_totals_df = (
        repartition_for_aggregation(tables["accounts_receivable"], "tenant_id")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *alias_columns(
                total_billed_rent=F.sum("billed_rent"),
                total_amount_paid=F.sum("amount_paid"),
                total_outstanding_balance=F.sum("outstanding_balance"),
                months_with_balance=count_distinct(month_if_outstanding()),
                high_or_critical_months=count_if(is_urgent()),
            )
        )
    )
    latest_bills_df = _get_latest_bills(tables).select(
        *ACCOUNT_KEY,
        *alias_columns(
            latest_ar_month="month",
            latest_outstanding_balance="outstanding_balance",
            latest_aging_bucket="aging_bucket",
            latest_collection_priority="collection_priority",
        ),
    )
    joined_df = join_group_aggregates(latest_bills_df, account_totals_df, ACCOUNT_KEY)
    return joined_df.withColumn("ar_risk_status", risk_status(thresholds))


def ar_aging(tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return account exposure to date and risk for each bill in the portfolio's latest month.

    Bills for unknown tenants or properties are excluded. Bills are aggregated by account before
    the tenant and property dimensions are joined.
    """
    tenant_cols = ["tenant_name", "tenant_category", "tenant_status", "monthly_rent"]
    bills_df = join_dimension(
        get_bills_with_risk_status(tables, thresholds),
        tables["tenants"],
        "tenant_id",
        tenant_cols,
        "inner",
    )
    return with_property_columns(bills_df, tables).select(
        "property_id",
        "property_address",
        "borough",
        "neighborhood",
        "property_manager_name",
        "tenant_id",
        *tenant_cols,
        "latest_ar_month",
        "latest_outstanding_balance",
        "latest_aging_bucket",
        "latest_collection_priority",
        "total_billed_rent",
        "total_amount_paid",
        "total_outstanding_balance",
        "months_with_balance",
        "high_or_critical_months",
        "ar_risk_status",
    )


def tenant_worst_aging(tables: Tables) -> DataFrame:
    """Return each account's worst historical aging bucket and priority, including former tenants."""
    bills_df = tables["accounts_receivable"]
    accounts_df = bills_df.groupBy(*ACCOUNT_KEY).agg(
        *alias_columns(
            worst_aging_bucket_rank=F.max(ordinal("aging_bucket", AGING_BUCKETS)),
            worst_collection_priority_rank=F.max(
                ordinal("collection_priority", PRIORITIES)
            ),
            total_outstanding_balance=F.sum("outstanding_balance"),
            last_billed_month=F.max("month"),
        )
    )
    matched_df = filter_known_properties(
        semi_join_dimension(accounts_df, tables["tenants"], "tenant_id"), tables
    )
    is_still_billed = coalesce(
        col("last_billed_month") == latest_month(bills_df), lit(False)
    )
    return matched_df.select(
        *accounts_df.columns, is_still_billed.alias("still_billed")
    )


def property_aging_matrix(tables: Tables) -> DataFrame:
    """Return the latest month's balances by aging bucket and the largest debtor per property."""
    bucket_rank = ordinal("aging_bucket", AGING_BUCKETS)
    balance = col("outstanding_balance")
    rank_by_col = {
        f"balance_{suffix}": rank for rank, suffix in enumerate(BUCKET_SUFFIXES, 1)
    }
    rank_by_col["balance_other"] = 0
    accounts_df = (
        _get_latest_bills(tables)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *[
                F.sum(when(bucket_rank == rank, balance)).alias(name)
                for name, rank in rank_by_col.items()
            ],
            F.sum(balance).alias("total_balance"),
        )
    )
    has_balance_due = col("total_balance") > 0
    negated_balance = (-col("total_balance")).alias("credit")
    top_debtor = F.min(when(has_balance_due, struct(negated_balance, "tenant_id")))
    matrix_df = (
        semi_join_dimension(accounts_df, tables["tenants"], "tenant_id")
        .groupBy("property_id")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in [*rank_by_col, "total_balance"]
            ],
            *alias_columns(
                tenants_owing=count_if(has_balance_due),
                top_tenant_id=top_debtor["tenant_id"],
                top_tenant_balance=-top_debtor["credit"],
            ),
        )
    )
    return filter_known_properties(matrix_df, tables)
