"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing lives only in an executor's memory or on its disk, so losing one costs a few tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wreckon.filesystem import join_path, exists, resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

_made_folders: set[str] = set()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="wreckon-")
        _made_folders.add(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory and register it for cleanup."""
    folder = join_path(shared_folder(spark), f"wreckon-{label}-{uuid.uuid4().hex}")
    _made_folders.add(folder)
    return folder


def clean_up(spark: SparkSession) -> None:
    """Delete this process's `new_folder` directories and its temporary shared directory, if any.

    Call this last, as DataFrames returned by earlier jobs may still read from them.
    """
    for folder in list(_made_folders):
        _remove_owned_folder(spark, folder)
    sc = spark.sparkContext
    if (checkpoint_dir := sc.getCheckpointDir()) and not exists(spark, checkpoint_dir):
        sc.setCheckpointDir(None)


def materialize(df: DataFrame, *partition_by: str, **options) -> DataFrame:
    """Write a DataFrame to a Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table has accurate size statistics for broadcast join planning and
    supports column and partition pruning.
    """
    folder = new_folder(df.sparkSession, "stage")
    table = _write_and_read(df, folder, partition_by, **options)
    _table_folders[table] = folder
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _table_folders.pop(table, None)) in _made_folders:
            _remove_owned_folder(table.sparkSession, folder)


@contextmanager
def materialized(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running streams don't leak storage."""
    folder = new_folder(df.sparkSession, "stage")
    try:
        yield _write_and_read(df, folder, partition_by)
    finally:
        _remove_owned_folder(df.sparkSession, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently, so short jobs use slots left idle by long ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def _write_and_read(
    df: DataFrame, folder: str, partition_by: tuple, **options
) -> DataFrame:
    df.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    _made_folders.remove(folder)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.delete(path, True)
