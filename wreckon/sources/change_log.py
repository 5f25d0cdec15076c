"""Change log that tracks the latest row per key, so each run writes only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wreckon.filesystem import join_path
from wreckon.operators.frames import create_literal_df, union_by_name
from wreckon.operators.joins import bloom_filter_join
from wreckon.operators.ranking import latest_per_key
from wreckon.sources.sinks import is_complete, write_result
from wreckon.workspace import materialized


@dataclass(frozen=True)
class ChangeLog:
    """A single-writer log of numbered entries, stored in a ring buffer of directories.

    Each entry is a delta of the rows that are newer, by `order`, than the existing ones. Every
    `cycle`-th entry is a full snapshot instead, and readers start from the latest snapshot. The
    buffer holds two cycles, so a write only overwrites an entry that no reader needs, and
    superseded rows expire without a cleanup step.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    cycle: int = 8

    def read(self) -> DataFrame:
        return self._latest(self._live_entries()[0]).drop("entry")

    def add(self, updates: DataFrame) -> None:
        """Upsert rows newer than the existing row for their key. Skip the write if none are."""
        existing, last_id = self._live_entries()
        entry_id = F.lit(last_id + 1).cast("long")
        candidates = bloom_filter_join(existing, updates, self.keys[0])
        latest = self._latest(
            union_by_name(candidates, updates.withColumn("entry", entry_id))
        )
        with materialized(latest.filter(F.col("entry") == entry_id)) as entry_df:
            if entry_df.isEmpty():
                return
            if (last_id + 1) % self.cycle == 0 and last_id >= 0:
                entry_df = self._latest(union_by_name(existing, entry_df)).withColumn(
                    "entry", entry_id
                )
            write_result(entry_df, self._slot(last_id + 1), "parquet")

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Ties keep the earliest entry, so duplicates are no-ops."""
        with_tiebreaker = df.withColumn("seniority", -F.col("entry"))
        return latest_per_key(
            with_tiebreaker, self.keys, [*self.order, "seniority"]
        ).drop("seniority")

    def _live_entries(self) -> tuple[DataFrame, int]:
        """Return rows from the latest snapshot onward and the last committed entry ID (or -1)."""
        committed = [
            n for n in range(2 * self.cycle) if is_complete(self.spark, self._slot(n))
        ]
        if not committed:
            return self._entries([]), -1
        last_id = self._entries(committed).agg(F.max("entry")).first()[0]
        return (
            self._entries(range(last_id - last_id % self.cycle, last_id + 1)),
            last_id,
        )

    def _entries(self, entry_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema.toDDL()}, entry long"
        if not entry_ids:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._slot, entry_ids))

    def _slot(self, entry_id: int) -> str:
        return join_path(self.folder, f"slot_{entry_id % (2 * self.cycle):02}")
