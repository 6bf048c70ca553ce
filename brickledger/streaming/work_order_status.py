"""Current status of each work order, tolerant of out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from brickledger.functions.labels import ordinal
from brickledger.functions.parsing import valid_day
from brickledger.sources.schemas import DATE, INT, MONEY, TEXT, schema
from brickledger.streaming.job import UpsertJob

# Work order statuses in lifecycle order. Any other status ranks below these.
STATUS_ORDER = ("Open", "In Progress", "Closed")


class WorkOrderStatus(UpsertJob):
    """Keeps the row with each work order's highest status, so a stale update never reopens it.

    Updates have no event timestamp. Ties on status are broken by taking the greatest row, compared
    column by column, which makes the result independent of arrival order.
    """

    source = "work_orders"
    key = ("work_order_id",)
    schema = schema(
        work_order_id=TEXT,
        status=TEXT,
        closed_date=DATE,
        opened_date=DATE,
        property_id=TEXT,
        tenant_id=TEXT,
        vendor_id=TEXT,
        work_order_category=TEXT,
        priority=TEXT,
        days_to_close=INT,
        estimated_cost=MONEY,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        state = struct(
            ordinal("status", STATUS_ORDER).alias("progress"), *self.schema.names[1:]
        )
        return (
            stream_df.withColumns(
                {name: valid_day(name) for name in ("closed_date", "opened_date")}
            )
            .groupBy("work_order_id")
            .agg(F.max(state).alias("state"))
            .select("work_order_id", "state.*")
            .drop("progress")
        )
