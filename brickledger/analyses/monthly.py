"""Monthly management reports at portfolio and client level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from brickledger.analyses.measures import (
    FACT_SPECS,
    monthly_totals,
    filter_outstanding_bills,
)
from brickledger.functions.labels import first_match
from brickledger.functions.numbers import rounded_ratio
from brickledger.operators.frames import fill_nulls_with_zero
from brickledger.operators.joins import join_dimension
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.sources.parquet import Tables
from brickledger.sources.result_schemas import MONTHLY_MANAGEMENT_REPORT


def management_focus(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the month's highest-priority management focus label."""
    has_many_exceptions = (
        col("invoice_exception_count") >= thresholds.monthly_invoice_exceptions
    )
    has_overdue_backlog = (
        col("overdue_work_order_count") >= thresholds.monthly_overdue_work
    )
    has_income_shortfall = col("portfolio_income_variance") < 0
    has_expense_overrun = col("portfolio_expense_variance") > 0
    rules = {
        "Compliance and control follow-up": col("open_high_severity_finding_count") > 0,
        "Collections and AR risk": col("critical_ar_count") > 0,
        "Vendor invoice exception review": has_many_exceptions,
        "Work order SLA backlog": has_overdue_backlog,
        "Budget variance review": has_income_shortfall | has_expense_overrun,
    }
    return first_match(rules, "Routine monthly monitoring")


def monthly_management_report(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return KPIs from all six fact tables and the management focus for each month with financials.

    If a source has no rows for a month, its measures are null, except for leasing measures, which
    default to zero. Financials without a date produce a row with a null month and no figures.
    """
    totals_by_table = {name: monthly_totals(name, tables[name]) for name in FACT_SPECS}
    return _build_monthly_report(
        totals_by_table,
        filter_outstanding_bills(tables["accounts_receivable"]),
        [],
        thresholds,
    )


def client_monthly_report(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the monthly management report per client, scoped to that client's properties."""
    client_key = "client_account_id"
    client_properties_df = tables["base_properties"].filter(col(client_key).isNotNull())

    def with_client_id(df: DataFrame) -> DataFrame:
        return join_dimension(
            df, client_properties_df, "property_id", [client_key], "inner"
        )

    def aggregate_by_client(name: str) -> DataFrame:
        # Pre-aggregate by property to avoid join skew: even a very large one is only 12 rows.
        property_totals_df = monthly_totals(name, tables[name], "property_id")
        sum_exprs = [
            F.sum(measure).alias(measure) for measure in property_totals_df.columns[2:]
        ]
        return (
            with_client_id(property_totals_df)
            .groupBy(client_key, "month")
            .agg(*sum_exprs)
        )

    totals_by_table = {name: aggregate_by_client(name) for name in FACT_SPECS}
    outstanding_df = filter_outstanding_bills(tables["accounts_receivable"]).select(
        "property_id", "month", "tenant_id"
    )
    return _build_monthly_report(
        totals_by_table,
        with_client_id(outstanding_df.distinct()),
        [client_key],
        thresholds,
    )


def _build_monthly_report(
    totals_by_table: Mapping[str, DataFrame],
    outstanding_df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Thresholds,
) -> DataFrame:
    keys = [*group_cols, "month"]
    financials_df, *other_dfs = totals_by_table.values()
    tenants_owing_df = outstanding_df.groupBy(*keys).agg(
        count_distinct("tenant_id").alias("tenants_owing")
    )

    report_df = financials_df.selectExpr(
        *keys,
        *[
            f"if(month IS NULL, NULL, {c}) AS {c}"
            for c in financials_df.columns[len(keys) :]
        ],
    )
    for other_df in [*other_dfs, tenants_owing_df]:
        report_df = report_df.join(other_df, keys, "left")
    report_df = fill_nulls_with_zero(
        report_df, totals_by_table["leasing_opportunities"].columns[len(keys) :]
    )

    was_billed = col("critical_ar_count").isNotNull()
    return report_df.withColumns(
        {
            "average_occupancy_rate": rounded_ratio(
                "occupancy_sum", "occupancy_count", 4
            ),
            "average_estimated_work_order_cost": rounded_ratio(
                "cost_sum", "cost_count", 2
            ),
            "tenants_with_ar_balance": when(
                was_billed, coalesce("tenants_owing", lit(0))
            ),
            "primary_management_focus": management_focus(thresholds),
        }
    ).select(*group_cols, *MONTHLY_MANAGEMENT_REPORT.names)
