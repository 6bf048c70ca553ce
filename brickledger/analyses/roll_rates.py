"""Roll rates between aging buckets and Markov chain projections per property."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    posexplode,
)

from brickledger.analyses.properties import filter_known_properties
from brickledger.analyses.receivables import BUCKET_SUFFIXES
from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import ordinal
from brickledger.functions.parsing import month_start
from brickledger.operators.dealing import repartition_for_aggregation
from brickledger.operators.joins import join_dimension
from brickledger.policy import AGING_BUCKETS
from brickledger.sources.parquet import Tables

# States are encoded as 1-based indexes into this tuple.
AGING_STATES = (*AGING_BUCKETS, "Not billed")
NOT_BILLED_STATE = len(AGING_STATES)


def _get_bill_states(tables: Tables) -> DataFrame:
    state = ordinal("aging_bucket", AGING_BUCKETS, unknown=None)
    bills_df = tables["accounts_receivable"]
    return bills_df.select(
        "tenant_id", *alias_columns(month=month_start("month"), state=state)
    ).dropna()


def _count_transitions(bills_df: DataFrame) -> DataFrame:
    """Count tenants by month, ``state`` and ``next_state`` in the following calendar month.

    Each tenant-year is pivoted into a 13-element array whose last element is the following January,
    so consecutive months are adjacent without a sort. The input is ordered by month, so it is first
    repartitioned by tenant to bound the number of tenant-years each task holds.
    """
    repartitioned_df = repartition_for_aggregation(bills_df, "tenant_id")
    month_slots_df = repartitioned_df.selectExpr(
        "tenant_id",
        "state",
        "stack(2, year(month), month(month), year(month) - 1, month(month) + 12) AS (year, slot)",
    ).filter("slot <= 13")
    worst_states_sql = ", ".join(
        f"max(if(slot = {slot}, state, NULL))" for slot in range(1, 14)
    )
    transitions_df = (
        month_slots_df.groupBy("tenant_id", "year")
        .agg(expr(f"array({worst_states_sql}) AS states"))
        .selectExpr("year", "states", "posexplode(states) AS (position, state)")
        .filter("position < 12 AND state IS NOT NULL")
        .withColumn(
            "next_state", expr(f"coalesce(states[position + 1], {NOT_BILLED_STATE})")
        )
        .groupBy(
            expr("make_date(year, position + 1, 1) AS month"), "state", "next_state"
        )
        .agg(count("*").alias("tenant_count"))
    )
    # The unpartitioned window is safe because at most 30 rows per month remain.
    # Drop the last month, whose next state is not known yet.
    last_month = F.max("month").over(Window.partitionBy())
    return transitions_df.withColumn("last_month", last_month).filter(
        "month < last_month"
    )


def ar_roll_rates(tables: Tables) -> DataFrame:
    """Return the share of each bucket's tenants that roll to each bucket in the following month.

    A tenant's state in a month is the worst aging bucket across its bills.
    """
    state_labels = lit(list(AGING_STATES))
    from_bucket_total = F.sum("tenant_count").over(Window.partitionBy("month", "state"))
    return _count_transitions(_get_bill_states(tables)).select(
        "month",
        *alias_columns(
            from_bucket=element_at(state_labels, col("state")),
            to_bucket=element_at(state_labels, col("next_state")),
            tenant_count="tenant_count",
            roll_rate=col("tenant_count") / from_bucket_total,
        ),
    )


def compute_transition_matrix(tables: Tables) -> np.ndarray:
    """Return the transition probabilities between ``AGING_STATES``, pooled over all months.

    At most 30 rows are collected to the driver. States with no observed outgoing transitions are
    treated as absorbing.
    """
    counts = np.zeros((len(AGING_STATES), len(AGING_STATES)))
    pooled_df = (
        _count_transitions(_get_bill_states(tables))
        .groupBy("state", "next_state")
        .sum("tenant_count")
    )
    for state, next_state, tenant_count in pooled_df.collect():
        counts[state - 1, next_state - 1] = tenant_count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def aging_projection(tables: Tables, horizon: int = 6) -> DataFrame:
    """Project tenant counts per property and bucket for ``horizon`` months at observed roll rates."""
    bills_df = _get_bill_states(tables)
    last_month = bills_df.agg(F.max("month").cast("string")).first()[0]
    latest_states_df = (
        repartition_for_aggregation(
            bills_df.filter(col("month") == lit(last_month).cast("date")), "tenant_id"
        )
        .groupBy("tenant_id")
        .agg(F.max("state").alias("state"))
    )
    leases_df = repartition_for_aggregation(
        tables["tenants"].select("tenant_id", "property_id"), "tenant_id"
    )
    bucket_indexes = range(len(AGING_BUCKETS))
    initial_counts_df = (
        join_dimension(
            latest_states_df, leases_df, "tenant_id", ["property_id"], "inner"
        )
        .groupBy("property_id")
        .agg(
            array(*[count_if(col("state") == i + 1) for i in bucket_indexes]).alias(
                "start"
            )
        )
    )

    transition_matrix = compute_transition_matrix(tables)
    matrix_powers = [
        np.linalg.matrix_power(transition_matrix, months)
        for months in range(1, horizon + 1)
    ]
    probabilities = array(*[lit(matrix.ravel()) for matrix in matrix_powers])
    expected_count_exprs = [
        " + ".join(
            f"start[{i}] * chances[{i * len(AGING_STATES) + j}]" for i in bucket_indexes
        )
        + f" AS tenants_{suffix}"
        for j, suffix in enumerate([*BUCKET_SUFFIXES, "not_billed"])
    ]
    return (
        filter_known_properties(initial_counts_df, tables)
        .select(
            "property_id", "start", posexplode(probabilities).alias("step", "chances")
        )
        .selectExpr("property_id", "step + 1 AS months_ahead", *expected_count_exprs)
    )
