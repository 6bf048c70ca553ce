"""Open audit findings by property and manager."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from brickledger.analyses.properties import PROPERTY_COLUMNS, with_property_columns
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match, ordinal
from brickledger.operators.joins import join_group_aggregates
from brickledger.policy import SEVERITIES
from brickledger.sources.parquet import Tables

IMMEDIATE_ACTION = "Immediate action"


def is_unresolved() -> Column:
    """Return a predicate for unresolved findings. A null status is neither open nor resolved."""
    return col("status") != "Resolved"


def is_high_severity() -> Column:
    return col("severity") == "High"


def open_findings(tables: Tables) -> DataFrame:
    """Return each unresolved finding with manager and property open counts, and a priority.

    Managers are keyed by name, so managers with the same name share counts and an unknown manager
    gets null counts. Both sets of counts are resolved at property grain first, so the finding rows,
    which have long text columns, are joined only once.
    """
    findings = tables["compliance_reviews"].filter(is_unresolved())
    property_aggs = {
        "property_open_finding_count": count("*"),
        "property_high_severity_open_count": count_if(is_high_severity()),
    }
    manager_aggs = {
        "manager_open_finding_count": F.sum("property_open_finding_count"),
        "manager_high_severity_open_count": F.sum("property_high_severity_open_count"),
        "properties_with_open_findings": count("*"),
    }
    property_counts = with_property_columns(
        findings.groupBy("property_id").agg(*alias_columns(**property_aggs)), tables
    )
    manager_counts = (
        property_counts.filter(col("property_manager_name").isNotNull())
        .groupBy("property_manager_name")
        .agg(*alias_columns(**manager_aggs))
    )
    open_counts = join_group_aggregates(
        property_counts, manager_counts, ["property_manager_name"], "left"
    )

    has_open_status = col("status") == "Open"
    priority_rules = {
        IMMEDIATE_ACTION: is_high_severity() & has_open_status,
        "High priority follow-up": is_high_severity(),
        "Open item follow-up": has_open_status,
    }
    return join_group_aggregates(findings, open_counts, ["property_id"]).select(
        "review_id",
        "month",
        *PROPERTY_COLUMNS,
        *manager_aggs,
        *property_aggs,
        col("owner").alias("finding_owner"),
        "review_type",
        "issue_category",
        "severity",
        "status",
        "finding_description",
        "recommendation",
        first_match(priority_rules, "Continue review").alias(
            "recommended_follow_up_priority"
        ),
    )


def findings_by_severity(tables: Tables) -> DataFrame:
    """Return open finding counts by severity, and the oldest month, per manager and issue category."""
    severity = col("severity")
    count_aggs = {
        "open_finding_count": count("*"),
        "high_count": count_if(severity == "High"),
        "medium_count": count_if(severity == "Medium"),
        "low_count": count_if(severity == "Low"),
        "other_count": count_if(ordinal(severity, SEVERITIES) == 0),
    }
    property_counts = (
        tables["compliance_reviews"]
        .filter(is_unresolved())
        .groupBy("property_id", "issue_category")
        .agg(*alias_columns(**count_aggs, oldest_month=F.min("month")))
    )
    return (
        with_property_columns(property_counts, tables)
        .groupBy("property_manager_name", "issue_category")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            *alias_columns(
                properties_with_open_findings=count("*"),
                oldest_month=F.min("oldest_month"),
            ),
        )
    )
