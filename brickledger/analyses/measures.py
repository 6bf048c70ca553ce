"""Monthly measure definitions for the six fact tables.

Shared by the management report, the reconciliation and the incremental jobs. Every measure is
additive (a sum or a count), so property-level totals roll up to any group of properties. Averages
are stored as separate ``_sum`` and ``_count`` columns.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from brickledger.analyses.compliance import is_high_severity, is_unresolved
from brickledger.analyses.maintenance import is_active
from brickledger.functions.expressions import alias_columns
from brickledger.functions.parsing import is_set, month_start, valid_day


def financial_measures() -> list[Column]:
    return alias_columns(
        portfolio_budget_income=F.sum("budget_income"),
        portfolio_actual_income=F.sum("actual_income"),
        portfolio_income_variance=F.sum("income_variance"),
        portfolio_budget_expenses=F.sum("budget_expenses"),
        portfolio_actual_expenses=F.sum("actual_expenses"),
        portfolio_expense_variance=F.sum("expense_variance"),
        portfolio_noi=F.sum("net_operating_income"),
        portfolio_ebitda=F.sum("ebitda"),
        occupancy_sum=F.sum("occupancy_rate"),
        occupancy_count=count("occupancy_rate"),
        portfolio_management_fee=F.sum("management_fee"),
    )


def receivable_measures() -> list[Column]:
    priority = col("collection_priority")
    return alias_columns(
        billed_rent=F.sum("billed_rent"),
        amount_paid=F.sum("amount_paid"),
        ar_outstanding_balance=F.sum("outstanding_balance"),
        critical_ar_count=count_if(priority == "Critical"),
        high_ar_count=count_if(priority == "High"),
    )


def invoice_measures() -> list[Column]:
    """Return the invoice aggregates.

    Only ``compliance_flag`` counts as an exception here, matching the control totals.
    """
    approval_status = col("approval_status")
    return alias_columns(
        invoice_count=count("*"),
        invoice_amount=F.sum("invoice_amount"),
        invoice_exception_count=count_if(is_set("compliance_flag")),
        late_invoice_count=count_if(is_set("late_payment_flag")),
        potential_duplicate_review_count=count_if(
            is_set("potential_duplicate_invoice_flag")
        ),
        missing_gl_code_count=count_if(is_set("missing_gl_code_flag")),
        pending_invoice_count=count_if(approval_status == "Pending"),
        rejected_invoice_count=count_if(approval_status == "Rejected"),
    )


def work_order_measures() -> list[Column]:
    return alias_columns(
        work_order_count=count("*"),
        active_work_order_count=count_if(is_active()),
        overdue_work_order_count=count_if(is_set("overdue_flag")),
        critical_work_order_count=count_if(col("priority") == "Critical"),
        cost_sum=F.sum("estimated_cost"),
        cost_count=count("estimated_cost"),
    )


def review_measures() -> list[Column]:
    return alias_columns(
        compliance_review_count=count("*"),
        open_compliance_finding_count=count_if(is_unresolved()),
        open_high_severity_finding_count=count_if(is_unresolved() & is_high_severity()),
    )


def leasing_measures() -> list[Column]:
    return alias_columns(
        leasing_opportunity_count=count("*"),
        expected_monthly_rent=F.sum("expected_monthly_rent"),
        weighted_monthly_rent=F.sum("weighted_monthly_rent"),
        closed_won_count=count_if(col("stage") == "Closed Won"),
        closed_lost_count=count_if(col("stage") == "Closed Lost"),
    )


class FactSpec(NamedTuple):
    measures: Callable[[], list[Column]]
    # Name of the string date column, for tables without a month column.
    day: str | None = None


FACT_SPECS: Mapping[str, FactSpec] = {
    "monthly_financials": FactSpec(financial_measures),
    "accounts_receivable": FactSpec(receivable_measures),
    "vendor_invoices": FactSpec(invoice_measures, "invoice_date"),
    "work_orders": FactSpec(work_order_measures, "opened_date"),
    "compliance_reviews": FactSpec(review_measures),
    "leasing_opportunities": FactSpec(leasing_measures, "expected_lease_start"),
}


def reporting_day(table_name: str) -> Column:
    """Return a fact table's reporting date column. Invalid dates are null."""
    date_col = FACT_SPECS[table_name].day
    return valid_day(date_col) if date_col else col("month")


def reporting_month(table_name: str) -> Column:
    """Return a fact table's reporting ``month`` column. Invalid dates give a null month."""
    date_col = FACT_SPECS[table_name].day
    return month_start(valid_day(date_col)).alias("month") if date_col else col("month")


def monthly_totals(table_name: str, df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a batch or streaming fact table's measures by ``keys`` and month."""
    return df.groupBy(*keys, reporting_month(table_name)).agg(
        *FACT_SPECS[table_name].measures()
    )


def filter_outstanding_bills(bills_df: DataFrame) -> DataFrame:
    return bills_df.filter(col("outstanding_balance") > 0)
