"""Duplicate invoice detection and clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    lower,
    regexp_replace,
    when,
    xxhash64,
)

from brickledger.functions.expressions import alias_columns
from brickledger.functions.labels import first_match
from brickledger.functions.parsing import is_set, valid_day
from brickledger.operators.components import connected_components
from brickledger.operators.joins import (
    find_duplicate_keys,
    join_group_aggregates,
    join_group_aggregates_salted,
)
from brickledger.operators.key_filter import split_by_key
from brickledger.sources.parquet import Tables
from brickledger.sources.storage import materialize

# Invoices that match on these columns are exact duplicates.
INVOICE_NUMBER_KEY = ("vendor_id", "invoice_number", "invoice_amount")
# Invoices that match on these columns within REBILLING_WINDOW_DAYS are suspected duplicates.
CHARGE_KEY = ("vendor_id", "property_id", "invoice_amount")
REBILLING_WINDOW_DAYS = 7


def duplicate_invoice_review(tables: Tables) -> DataFrame:
    """Invoices that are flagged as potential duplicates, truly repeated, or both."""
    invoices = tables["vendor_invoices"]
    duplicate_groups = (
        invoices.groupBy(*INVOICE_NUMBER_KEY)
        .agg(*alias_columns(count=count("*"), ids=count_distinct("invoice_id")))
        .filter(col("count") > 1)
    )
    is_flagged = is_set("potential_duplicate_invoice_flag")
    is_duplicate = col("count").isNotNull()
    verdict_rules = {
        "flagged and repeated": is_flagged & is_duplicate,
        "flagged only": is_flagged,
    }
    return (
        join_group_aggregates_salted(
            invoices, duplicate_groups, INVOICE_NUMBER_KEY, "left"
        )
        .filter(is_flagged | is_duplicate)
        .select(
            "invoice_id",
            "property_id",
            *INVOICE_NUMBER_KEY,
            *alias_columns(
                flagged=is_flagged,
                group_size=coalesce("count", lit(1)),
                distinct_invoice_ids=coalesce("ids", lit(1)),
                verdict=first_match(verdict_rules, "repeated only"),
            ),
        )
    )


def get_comparable_charges(invoices: DataFrame) -> DataFrame:
    """Return invoices with a positive amount, a non-null charge key and a valid date as ``day``."""
    return (
        invoices.filter(col("invoice_amount") > 0)
        .withColumn("day", valid_day("invoice_date"))
        .select("invoice_id", "invoice_number", *CHARGE_KEY, "day")
        .dropna(subset=[*CHARGE_KEY, "day"])
    )


def _normalize_invoice_number() -> Column:
    """Lowercase the invoice number and strip punctuation. Placeholders with no digit become null."""
    number = col("invoice_number")
    return when(
        number.rlike("[0-9]"), lower(regexp_replace(number, "[^A-Za-z0-9]+", ""))
    )


def _find_duplicate_candidates(invoices: DataFrame) -> DataFrame:
    """Return the distinct invoices that may share an invoice number or charge key with another.

    This small subset is found by shuffling 8-byte hashes. A collision only adds a false positive.
    """
    hashes = array(
        when(
            col("invoice_number").rlike("[0-9]"),
            xxhash64("vendor_id", _normalize_invoice_number()),
        ),
        xxhash64(*CHARGE_KEY),
    )
    columns = ["invoice_id", "invoice_number", "invoice_date", *CHARGE_KEY]
    hashed = invoices.select(*columns, explode(hashes).alias("hash"))
    comparable = hashed.dropna(subset=["vendor_id", "hash"])
    candidates, _ = split_by_key(
        comparable, col("hash"), find_duplicate_keys(comparable, ["hash"])
    )
    return candidates.select(*columns).distinct()


def _group_by_invoice_number(invoices: DataFrame) -> DataFrame:
    """Return invoices sharing a vendor and number, with the group's minimum ID as ``anchor``."""
    keys = ["vendor_id", "number"]
    normalized = invoices.withColumn("number", _normalize_invoice_number()).dropna(
        subset=keys
    )
    groups = (
        normalized.groupBy(*keys)
        .agg(*alias_columns(anchor=F.min("invoice_id"), last=F.max("invoice_id")))
        .filter("anchor < last")
    )
    return join_group_aggregates(normalized, groups, keys)


def _sessionize_charges(invoices: DataFrame, max_gap_days: int) -> DataFrame:
    """Return invoices sharing a session of equal charges, with its minimum ID as ``anchor``."""
    charges = get_comparable_charges(invoices)
    keys = [*CHARGE_KEY, "day"]
    # Pre-aggregate to one row per charge key and day to bound the partition size of both windows.
    daily_charges = charges.groupBy(*keys).agg(
        *alias_columns(first=F.min("invoice_id"), last=F.max("invoice_id"))
    )
    day_window = Window.partitionBy(*CHARGE_KEY).orderBy("day")
    is_new_session = datediff("day", lag("day").over(day_window)) > max_gap_days
    session_window = Window.partitionBy(*CHARGE_KEY, "run")
    sessions = (
        daily_charges.withColumn("starts_run", is_new_session)
        .withColumn("run", count_if("starts_run").over(day_window))
        .select(
            *keys,
            *alias_columns(
                anchor=F.min("first").over(session_window),
                last=F.max("last").over(session_window),
            ),
        )
        .filter("anchor < last")
    )
    return join_group_aggregates(charges, sessions, keys)


def duplicate_invoice_clusters(
    tables: Tables, max_gap_days: int = REBILLING_WINDOW_DAYS
) -> DataFrame:
    """Cluster each vendor's duplicate invoices into review cases.

    Invoices are linked by the same normalized number, or by the same charge key within
    ``max_gap_days``; a case is a connected component of these links. Group members link to the
    group's minimum ID rather than pairwise, so the edge count is linear in the number of
    invoices, and only linked invoices are passed to the connected components step.
    """
    invoices = materialize(_find_duplicate_candidates(tables["vendor_invoices"]))
    member_columns = ["invoice_id", "vendor_id", "invoice_amount"]
    # An invoice has at most two anchors; when they differ, it forms an edge between their groups.
    linked = materialize(
        _group_by_invoice_number(invoices)
        .select(*member_columns, "anchor")
        .union(
            _sessionize_charges(invoices, max_gap_days).select(
                *member_columns, "anchor"
            )
        )
        .groupBy(*member_columns)
        .agg(*alias_columns(node=F.min("anchor"), bridged=F.max("anchor")))
    )
    components = connected_components(linked.select("node", "bridged"))
    members = linked.join(components, "node", "left").withColumn(
        "case_id", coalesce("root", "node")
    )
    cases = members.groupBy("case_id").agg(
        *alias_columns(case_size=count("*"), case_amount=F.sum("invoice_amount"))
    )
    return join_group_aggregates(members, cases, ["case_id"]).select(
        "invoice_id", "vendor_id", "case_id", "case_size", "case_amount"
    )
