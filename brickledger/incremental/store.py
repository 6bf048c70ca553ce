"""Base class for incremental stores."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from brickledger.sources.stored_tables import UpsertTable, DeduplicatedTable


class IncrementalStore(ABC):
    """A deduplicated ledger of all records received, and a derived table updated per batch.

    Loads are idempotent, and may overlap or arrive out of order. If a load fails between the two
    writes, the next load applies the pending batches to the derived table.
    """

    def __init__(self, ledger: DeduplicatedTable, derived: UpsertTable):
        self.ledger = ledger
        self.derived = derived

    @abstractmethod
    def changes(self, new_records: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert into the derived table for one ledger batch."""

    def apply(self, df: DataFrame) -> None:
        self.ledger.add(df, self.ledger.table.next_batch())
        for batch_id in range(
            self.derived.table.next_batch(), self.ledger.table.next_batch()
        ):
            self.derived.upsert(
                self.changes(self.ledger.table.read([batch_id]), batch_id), batch_id
            )

    def current(self) -> DataFrame:
        return self.derived.read()
