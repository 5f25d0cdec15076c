"""Parquet tables written in numbered batches, so that writes are idempotent."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wreckon.filesystem import join_path, list_names
from wreckon.operators.frames import (
    estimate_size_bytes,
    create_literal_df,
    union_by_name,
)
from wreckon.operators.joins import find_new_rows
from wreckon.sources.sinks import is_complete, write_result

# Compaction fan-in: this many batches form a run, this many runs a higher-level run, and so on.
BATCHES_PER_RUN = 32
# Target size of compacted files, and the minimum number of input files each one must replace.
FILE_BYTES = 128 << 20
MIN_FILES_MERGED = 4

# The leading underscore makes Spark's readers skip the compacted copies in the table's folder.
_RUNS = "_runs"


def is_batch_table(spark: SparkSession, folder: str) -> bool:
    """Check if a `BatchTable` wrote the folder. Spark's own partitions have no success marker."""
    return is_complete(spark, join_path(folder, "batch=0"))


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table partitioned by ``batch``.

    A batch is visible once committed, and writing it again overwrites it. Spark's append mode
    cannot guarantee this because it also commits task files left behind by a killed job.

    `append` also compacts runs of consecutive small batches, so reading n batches opens O(log n)
    folders. The original batches are retained because a stream may be consuming them.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        names = [
            name for name in list_names(self.spark, self.folder) if name[0] not in "._"
        ]
        if not all(name.startswith("batch=") for name in names):
            raise ValueError(
                f"{self.folder} holds data that was not written in batches."
            )
        batch_ids_desc = sorted(
            (int(name.removeprefix("batch=")) for name in names), reverse=True
        )
        return next(
            (n for n in batch_ids_desc if is_complete(self.spark, self._path(n))), -1
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_result(rows.select(*self.schema.names), self._path(batch_id), "parquet")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Run any due compaction and write a batch. Earlier batches must not be rewritten later."""
        run_length = BATCHES_PER_RUN
        while batch_id > 0 and batch_id % run_length == 0:
            self._compact(batch_id - run_length, batch_id - 1)
            run_length *= BATCHES_PER_RUN
        self.write(rows, batch_id)

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read batches `first` through `last` inclusive, with the ``batch`` column."""
        schema = f"{self.schema.toDDL()}, batch long"
        if last < max(first, 0):
            return create_literal_df(self.spark, [], schema)
        run_paths, batch_paths = self._cover(first, last)
        read_specs = [(run_paths, {}), (batch_paths, {"basePath": self.folder})]
        return union_by_name(
            *(
                self.spark.read.schema(schema).options(**options).parquet(*paths)
                for paths, options in read_specs
                if paths
            )
        )

    def read(self) -> DataFrame:
        return self.read_batches(0, self.last_batch()).drop("batch")

    def add_new(self, rows: DataFrame) -> None:
        """Append the distinct rows that are not already in the table."""
        self.append(find_new_rows(rows, self.read()), self.last_batch() + 1)

    def _cover(self, first: int, last: int) -> tuple[list[str], list[str]]:
        """Return the paths of the longest committed runs in a range and of its other batches."""
        names = list_names(self.spark, join_path(self.folder, _RUNS))
        spans = (
            tuple(map(int, name.split("-"))) for name in names if name[0].isdigit()
        )
        run_paths, uncompacted_ids = [], []
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            path = self._run_path(start, end)
            if first <= start and end <= last and is_complete(self.spark, path):
                run_paths.append(path)
                uncompacted_ids += range(first, start)
                first = end + 1
        return run_paths, [
            self._path(n) for n in (*uncompacted_ids, *range(first, last + 1))
        ]

    def _compact(self, first: int, last: int) -> None:
        if is_complete(self.spark, path := self._run_path(first, last)):
            return
        rows = self.read_batches(first, last)
        num_files = max(math.ceil(estimate_size_bytes(rows) / FILE_BYTES), 1)
        if num_files * MIN_FILES_MERGED <= len(rows.inputFiles()):
            write_result(rows.coalesce(num_files), path, "parquet")

    def _path(self, batch_id: int) -> str:
        return join_path(self.folder, f"batch={batch_id}")

    def _run_path(self, first: int, last: int) -> str:
        return join_path(self.folder, _RUNS, f"{first}-{last}")
