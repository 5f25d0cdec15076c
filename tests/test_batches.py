"""Test that compaction reduces the number of files read without changing any rows."""

import pytest
from pyspark.sql.types import StructType

from tests.support import to_multiset
from wreckon.operators.frames import create_literal_df
from wreckon.sources import batches
from wreckon.sources.batches import BatchTable

SCHEMA = "value long"


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_RUN", 2)
    monkeypatch.setattr(batches, "MIN_FILES_MERGED", 2)
    return BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))


def append(table: BatchTable, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        table.append(
            create_literal_df(table.spark, [(10 * batch_id,)], SCHEMA), batch_id
        )


def expected_batch_rows(first_batch: int, last_batch: int):
    return to_multiset(
        (10 * batch_id, batch_id) for batch_id in range(first_batch, last_batch + 1)
    )


def test_reads_use_largest_compacted_runs_after_batch_replay(spark, table):
    append(table, 0, 1, 2, 3, 4, 4, 5, 6)
    assert len(table.read().inputFiles()) == 3
    for first_batch, last_batch in [(0, 6), (0, 3), (1, 4), (5, 5)]:
        assert to_multiset(
            table.read_batches(first_batch, last_batch)
        ) == expected_batch_rows(first_batch, last_batch)
    assert to_multiset(spark.read.parquet(table.folder)) == expected_batch_rows(0, 6)
    assert spark.read.parquet(table.folder, recursiveFileLookup=True).count() == 7


def test_interrupted_compaction_is_ignored_then_retried(table, tmp_path):
    append(table, 0, 1)
    # Simulate a partially written file from an interrupted compaction.
    (tmp_path / "_runs" / "0-1").mkdir(parents=True)
    (tmp_path / "_runs" / "0-1" / "part-0.parquet").write_bytes(b"PAR1")
    assert to_multiset(table.read_batches(0, 1)) == expected_batch_rows(0, 1)
    table.add_new(create_literal_df(table.spark, [(10,), (20,)], SCHEMA))
    assert to_multiset(table.read_batches(0, 2)) == expected_batch_rows(0, 2)
    assert len(table.read_batches(0, 1).inputFiles()) == 1


def test_compaction_skips_large_files(table, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FILE_BYTES", 100)
    append(table, 0, 1, 2)
    assert not (tmp_path / "_runs").exists()
    assert to_multiset(table.read_batches(0, 2)) == expected_batch_rows(0, 2)
