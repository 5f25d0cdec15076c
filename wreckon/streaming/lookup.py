"""Crash lookup table that uses partition pruning to avoid a full scan in each micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.joins import skew_join
from wreckon.workspace import materialize

# Crash IDs that differ only in their last SERIAL_DIGITS digits hash to the same partition.
SERIAL_DIGITS = 5
NUM_PARTITIONS = 256


class CrashLookup:
    """A table materialized once and partitioned by ``crash_id`` prefix to co-locate nearby IDs.

    Records that arrive together usually have nearby crash IDs, so a batch reads few partitions.
    A batch with scattered IDs reads more partitions but produces the same result.
    """

    def __init__(self, rows: DataFrame):
        partitioned_df = rows.withColumn("_shelf", _shelf()).hint("rebalance", "_shelf")
        self._table = materialize(partitioned_df, "_shelf")

    def join(self, crashes: DataFrame) -> DataFrame:
        """Inner join with `crashes`, a materialized DataFrame with few rows per ``crash_id``."""
        partitions = [
            partition for (partition,) in crashes.select(_shelf()).distinct().collect()
        ]
        pruned_df = self._table.filter(F.col("_shelf").isin(partitions)).drop("_shelf")
        return skew_join(pruned_df, crashes, ["crash_id"])


def _shelf() -> Column:
    id_prefix = F.left("crash_id", F.length("crash_id") - SERIAL_DIGITS)
    return F.pmod(F.hash(id_prefix), F.lit(NUM_PARTITIONS))
