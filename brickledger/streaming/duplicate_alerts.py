"""Streaming alerts for vendors that bill a property the same amount twice within a week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    unix_date,
)

from brickledger.analyses.duplicates import (
    REBILLING_WINDOW_DAYS,
    CHARGE_KEY,
    get_comparable_charges,
)
from brickledger.functions.expressions import alias_columns
from brickledger.operators.joins import join_group_aggregates
from brickledger.session import get_parallelism
from brickledger.sources import storage
from brickledger.sources.schemas import BOOLEAN, DATE, INT, MONEY, TEXT, schema
from brickledger.sources.stored_tables import (
    BATCH_COLUMN,
    AppendTable,
    DeduplicatedTable,
)
from brickledger.streaming.job import StreamJob

# Approximate number of charges per block, on each side, when a skewed join key is split.
CHARGES_PER_BLOCK = 250

CHARGES_SCHEMA = schema(
    invoice_id=TEXT,
    invoice_number=TEXT,
    vendor_id=TEXT,
    property_id=TEXT,
    invoice_amount=MONEY,
    day=DATE,
)
ALERTS_SCHEMA = schema(
    first_invoice_id=TEXT,
    second_invoice_id=TEXT,
    vendor_id=TEXT,
    property_id=TEXT,
    invoice_amount=MONEY,
    days_apart=INT,
    same_number=BOOLEAN,
)


def _match_window() -> Column:
    """Return the first and last date on which another charge can match this one."""
    return array(
        date_sub("day", REBILLING_WINDOW_DAYS), date_add("day", REBILLING_WINDOW_DAYS)
    )


def _date_bucket(date_column: Column) -> Column:
    """Assign a date to a bucket sized so that a match window overlaps at most two buckets."""
    return floor(unix_date(date_column) / (2 * REBILLING_WINDOW_DAYS + 1))


def _join_in_blocks(
    new_df: DataFrame, existing_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on ``join_keys``, splitting both sides of a skewed key into blocks joined pairwise."""
    tagged_keys_df = new_df.select(*join_keys, lit(True).alias("is_new")).union(
        existing_df.select(*join_keys, lit(False))
    )
    block_count_exprs = {
        name: greatest(
            ceil(count_if(col("is_new") == is_new) / CHARGES_PER_BLOCK), lit(1)
        )
        for name, is_new in (("new_blocks", True), ("old_blocks", False))
    }
    block_counts_df = tagged_keys_df.groupBy(*join_keys).agg(
        *alias_columns(**block_count_exprs)
    )
    skewed_keys_df = storage.materialize(
        block_counts_df.filter("new_blocks > 1 OR old_blocks > 1")
    )
    salted_keys = [*join_keys, "new_block", "old_block"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({side}.invoice_id), nvl({side}_blocks, 1)) AS {side}_block"
        )
        replicate_expr = f"explode(sequence(0, nvl({other_side}_blocks, 1) - 1)) AS {other_side}_block"
        with_counts_df = join_group_aggregates(df, skewed_keys_df, join_keys, "left")
        # Blocks are small in bytes but produce many pairs, so AQE must not coalesce the partitions.
        num_partitions = get_parallelism(df.sparkSession)
        return with_counts_df.selectExpr(
            *join_keys, side, salt_expr, replicate_expr
        ).repartition(num_partitions, *salted_keys)

    return salt_and_replicate(new_df, "new", "old").join(
        salt_and_replicate(existing_df, "old", "new"), salted_keys
    )


def find_new_alerts(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Match new charges against the stored charges, which include the new ones.

    The date bucket is part of the join key, so a fee that recurs all year is compared only with
    charges on nearby dates, and the cost stays proportional to the number of alerts.
    """
    invoice = struct("day", "invoice_id", "invoice_number", BATCH_COLUMN)
    date_buckets = array_distinct(
        array(_date_bucket(_match_window()[0]), _date_bucket(_match_window()[1]))
    )
    new_bucketed_df = new_df.select(
        *CHARGE_KEY, invoice.alias("new"), explode(date_buckets).alias("span")
    )
    stored_bucketed_df = stored_df.select(
        *CHARGE_KEY, *alias_columns(old=invoice, span=_date_bucket(col("day")))
    )
    first_invoice = least("new", "old")
    second_invoice = greatest("new", "old")
    same_number = col("new.invoice_number") == col("old.invoice_number")
    return (
        _join_in_blocks(new_bucketed_df, stored_bucketed_df, [*CHARGE_KEY, "span"])
        .filter(
            f"(old.{BATCH_COLUMN}, old.invoice_id) < (new.{BATCH_COLUMN}, new.invoice_id)"
        )
        .select(
            *CHARGE_KEY,
            *alias_columns(
                first_invoice_id=first_invoice["invoice_id"],
                second_invoice_id=second_invoice["invoice_id"],
                days_apart=F.abs(datediff("new.day", "old.day")),
                same_number=same_number.eqNullSafe(True),
            ),
        )
        .filter(col("days_apart") <= REBILLING_WINDOW_DAYS)
    )


class DuplicateInvoiceAlerts(StreamJob):
    """Emits each alert once, in the micro-batch where the second of its two invoices arrives.

    Earlier charges are stored in a table because a stream-stream join without a watermark would
    keep every invoice in its state twice.
    """

    source = "vendor_invoices"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.charges = DeduplicatedTable(
            spark, storage.join(job_dir, "charges"), CHARGES_SCHEMA, "invoice_id", "day"
        )
        self.alerts = AppendTable(spark, storage.join(job_dir, "alerts"), ALERTS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.charges.add(get_comparable_charges(batch_df), batch_id)
        new_df = self.charges.table.read([batch_id])
        stored_df = self.charges.in_months_of(new_df.select(explode(_match_window())))
        with storage.job_scope(self.spark):
            self.alerts.append(find_new_alerts(new_df, stored_df), batch_id)

    def current(self) -> DataFrame:
        return self.alerts.read().drop(BATCH_COLUMN)
