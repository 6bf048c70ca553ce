"""Lease expiry exposure, rent billing gaps and leasing win rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, last_day, lit, when

from brickledger.analyses.properties import (
    filter_known_properties,
    aggregate_by_manager,
)
from brickledger.analyses.receivables import (
    ACCOUNT_KEY,
    HIGH_RISK_STATUSES,
    get_bills_with_risk_status,
)
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.numbers import rounded_ratio, sum_or_zero
from brickledger.functions.parsing import month_start, valid_day
from brickledger.operators.frames import union_all, fill_nulls_with_zero
from brickledger.operators.joins import latest_month
from brickledger.policy import DEFAULT_THRESHOLDS, REPORTING_YEAR, Thresholds
from brickledger.sources.parquet import Tables


def _filter_to_year(df: DataFrame, date_column: str, year: int) -> DataFrame:
    """Keep rows with a valid date in ``year`` and add ``month``. The prefix filter is pushed down."""
    return (
        df.filter(col(date_column).startswith(f"{year:04d}-"))
        .withColumn("month", month_start(valid_day(date_column)))
        .filter(col("month").isNotNull())
    )


def lease_expiry_exposure(
    tables: Tables,
    year: int = REPORTING_YEAR + 1,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return expiring rent, at-risk rent and expected new rent per property and month of ``year``.

    Rent is at risk when its tenant is a high or critical collection risk at any property.
    """
    at_risk_accounts = (
        get_bills_with_risk_status(tables, thresholds)
        .filter(col("ar_risk_status").isin(*HIGH_RISK_STATUSES))
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    at_risk_tenants = (
        filter_known_properties(at_risk_accounts, tables)
        .select("tenant_id", lit(True).alias("at_risk"))
        .distinct()
    )
    expiring_leases = (
        _filter_to_year(tables["tenants"], "lease_end_date", year)
        .join(at_risk_tenants, "tenant_id", "left")
        .select(
            "property_id",
            "month",
            "monthly_rent",
            "at_risk",
            lit(True).alias("expires"),
        )
    )
    opportunities = _filter_to_year(
        tables["leasing_opportunities"], "expected_lease_start", year
    ).select(
        "property_id", "month", "weighted_monthly_rent", lit(False).alias("expires")
    )
    expiring_rent = sum_or_zero("monthly_rent")
    new_rent = sum_or_zero("weighted_monthly_rent")
    exposure = (
        union_all([expiring_leases, opportunities])
        .groupBy("property_id", "month")
        .agg(
            *alias_columns(
                expiring_leases=count_if("expires"),
                expiring_rent=expiring_rent,
                at_risk_rent=sum_or_zero(when(col("at_risk"), col("monthly_rent"))),
                opportunity_count=count_if(~col("expires")),
                weighted_monthly_rent=new_rent,
                uncovered_rent=expiring_rent - new_rent,
            )
        )
    )
    return filter_known_properties(exposure, tables)


def rent_billing_gaps(tables: Tables, year: int = REPORTING_YEAR) -> DataFrame:
    """Return full lease months in ``year`` that were not billed exactly once at the lease rent.

    Unbilled rent never becomes a receivable, so it does not appear in aging reports. Months after
    the portfolio's latest bill are excluded as not yet due. Re-sent bills are deduplicated.
    ``shortfall`` is negative when the tenant was overbilled.
    """
    month = col("month")
    expected_bills = (
        tables["tenants"]
        .withColumns(
            {"start": valid_day("lease_start_date"), "end": valid_day("lease_end_date")}
        )
        .withColumn(
            "month",
            explode(
                lit([date(year, month_number, 1) for month_number in range(1, 13)])
            ),
        )
        .filter((col("start") <= month) & (last_day(month) <= col("end")))
        .filter(month <= latest_month(tables["accounts_receivable"]))
    )
    actual_bills = (
        tables["accounts_receivable"]
        .filter(month.between(date(year, 1, 1), date(year, 12, 31)))
        .select("ar_id", "tenant_id", month_start(month).alias("month"), "billed_rent")
        .distinct()
        .groupBy("tenant_id", "month")
        .agg(*alias_columns(bill_count=count("*"), billed_rent=F.sum("billed_rent")))
    )
    shortfall = col("monthly_rent") - col("billed_rent")
    finding_rules = {
        "not billed": col("bill_count") == 0,
        "billed more than once": col("bill_count") > 1,
        "billed another amount": shortfall != 0,
    }
    return (
        fill_nulls_with_zero(
            expected_bills.join(actual_bills, ["tenant_id", "month"], "left"),
            ["bill_count", "billed_rent"],
        )
        .select(
            "tenant_id",
            "property_id",
            "month",
            "monthly_rent",
            "bill_count",
            "billed_rent",
            *alias_columns(shortfall=shortfall, finding=first_match(finding_rules)),
        )
        .filter(col("finding").isNotNull())
    )


def leasing_win_rates(tables: Tables) -> DataFrame:
    """Return open, won and lost opportunity totals and the win rate per manager and lead source."""
    is_won, is_lost = (
        col("stage").eqNullSafe(stage) for stage in ("Closed Won", "Closed Lost")
    )
    measures = {
        "open_count": count_if(~is_won & ~is_lost),
        "open_weighted_rent": sum_or_zero(
            when(~is_won & ~is_lost, col("weighted_monthly_rent"))
        ),
        "won_count": count_if(is_won),
        "won_monthly_rent": sum_or_zero(when(is_won, col("expected_monthly_rent"))),
        "lost_count": count_if(is_lost),
    }
    closed_count = col("won_count") + col("lost_count")
    totals = aggregate_by_manager(
        tables["leasing_opportunities"], tables, "source", measures
    )
    return totals.withColumn("win_rate", rounded_ratio("won_count", closed_count, 4))
