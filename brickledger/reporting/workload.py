"""Scorecard that ranks property managers by exception workload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, dense_rank, expr

from brickledger.analyses.budget import NEEDS_REVIEW_STATUS
from brickledger.analyses.compliance import IMMEDIATE_ACTION, is_high_severity
from brickledger.analyses.receivables import HIGH_RISK_STATUSES
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import bucket
from brickledger.operators.frames import union_all
from brickledger.policy import DEFAULT_THRESHOLDS, Thresholds
from brickledger.sources.saved_results import Results

WORKLOAD_INPUTS = {
    "budget_variance": (
        "property_manager_name",
        "property_id",
        "budget_variance_priority",
        "noi_trend_status",
        "ebitda_trend_status",
        "total_income_variance",
        "total_expense_variance",
    ),
    "ar_aging": (
        "property_manager_name",
        "ar_risk_status",
        "latest_outstanding_balance",
    ),
    "work_order_backlog": (
        "property_manager_name",
        "active_backlog_count",
        "overdue_active_backlog_count",
        "critical_priority_count",
        "high_priority_count",
        "estimated_work_order_cost",
    ),
    "open_findings": (
        "property_manager_name",
        "property_id",
        "severity",
        "recommended_follow_up_priority",
    ),
}

# Ordered from lowest to highest workload.
WORKLOAD_TIERS = ("Standard workload", "Moderate workload", "High workload")

# A high-severity finding not yet acted on is in both of the last two measures, so it counts twice.
SCORED_MEASURES = (
    "budget_review_properties",
    "high_or_critical_ar_tenants",
    "overdue_active_backlog_count",
    "high_severity_open_findings",
    "immediate_action_findings",
)


def _workload_aggregations() -> dict[str, dict[str, Column]]:
    def count_matching(column: str, *labels: str) -> Column:
        return count_if(col(column).isin(*labels))

    return {
        "budget_variance": {
            "properties_managed": count_distinct("property_id"),
            "budget_review_properties": count_matching(
                "budget_variance_priority", NEEDS_REVIEW_STATUS
            ),
            "declining_noi_properties": count_matching(
                "noi_trend_status", "Declining NOI"
            ),
            "declining_ebitda_properties": count_matching(
                "ebitda_trend_status", "Declining EBITDA"
            ),
            "total_income_variance": F.sum("total_income_variance"),
            "total_expense_variance": F.sum("total_expense_variance"),
        },
        "ar_aging": {
            "high_or_critical_ar_tenants": count_matching(
                "ar_risk_status", *HIGH_RISK_STATUSES
            ),
            "latest_ar_outstanding_balance": F.sum("latest_outstanding_balance"),
        },
        "work_order_backlog": {
            "active_backlog_count": F.sum("active_backlog_count"),
            "overdue_active_backlog_count": F.sum("overdue_active_backlog_count"),
            "critical_work_order_count": F.sum("critical_priority_count"),
            "high_priority_work_order_count": F.sum("high_priority_count"),
            "estimated_work_order_cost": F.sum("estimated_work_order_cost"),
        },
        "open_findings": {
            "open_compliance_findings": count("*"),
            "high_severity_open_findings": count_if(is_high_severity()),
            "immediate_action_findings": count_matching(
                "recommended_follow_up_priority", IMMEDIATE_ACTION
            ),
            "properties_with_open_findings": count_distinct("property_id"),
        },
    }


def property_manager_workload(
    results: Results, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate budget, AR, backlog and audit measures by manager name; add score, rank, tier."""
    aggs_by_result = _workload_aggregations()
    measure_names = [name for aggs in aggs_by_result.values() for name in aggs]
    manager_totals = (
        union_all(
            results[result_name]
            .filter(col("property_manager_name").isNotNull())
            .groupBy(col("property_manager_name").alias("property_manager"))
            .agg(*alias_columns(**aggs))
            for result_name, aggs in aggs_by_result.items()
        )
        .groupBy("property_manager")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_names])
    )
    score = expr(" + ".join(SCORED_MEASURES))
    # An unpartitioned window is safe here because there is only one row per manager.
    rank = dense_rank().over(Window.orderBy(score.desc()))
    standard, moderate, high = WORKLOAD_TIERS
    tier_cutoffs = {
        high: thresholds.high_workload_rank,
        moderate: thresholds.moderate_workload_rank,
    }
    return manager_totals.withColumn("workload_rank", rank).select(
        "property_manager",
        "workload_rank",
        bucket("workload_rank", tier_cutoffs, standard).alias("workload_tier"),
        *measure_names,
        score.alias("exception_workload_score"),
    )
