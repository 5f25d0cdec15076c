"""A keyed Parquet table maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.operators.frames import union_by_name
from wreckon.operators.ranking import latest_per_key
from wreckon.sources.batches import BatchTable

BATCHES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row by `order` for each combination of `keys`.

    A micro-batch writes only changed rows, so its cost does not grow with the table, and a replay
    after a restart overwrites its earlier output. Every `BATCHES_PER_SNAPSHOT`-th batch is a full
    snapshot; readers start there, so earlier batches may be expired.
    """

    batches: BatchTable
    keys: Sequence[str]
    order: Sequence[str] = ("batch",)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            history = union_by_name(
                self._history(batch_id - 1),
                updates.withColumn("batch", F.lit(batch_id)),
            )
            updates = latest_per_key(history, self.keys, self.order)
        self.batches.write(updates, batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row per key as of the given batch, by default the most recent."""
        history = self._history(self.batches.last_batch() if as_of is None else as_of)
        return latest_per_key(history, self.keys, self.order).drop("batch")

    def _history(self, last: int) -> DataFrame:
        return self.batches.read_batches(last - last % BATCHES_PER_SNAPSHOT, last)
