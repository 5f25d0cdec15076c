"""Read ZIP archives as tables.

Executors open archives in parallel. A compressed member is not splittable, so one task decompresses
it and splits it into chunks, which are redistributed for the far more expensive parsing step.

An archive is *valid* if it opens and contains all six members, each passing its checksum.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.filesystem import qualify_path
from wreckon.operators.joins import anti_join
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS, TABLES
from wreckon.sources import file_tasks
from wreckon.sources.files import (
    expand_rows,
    has_suffix,
    list_files,
    locate_input,
    stream_parquet,
)
from wreckon.sources.records import read_columns, stage_chunks
from wreckon.sources.sinks import write_result
from wreckon.workspace import materialize

log = logging.getLogger(__name__)

# Archives up to this size are inlined in a row. Executors read larger ones directly from storage.
INLINE_BYTES = 32 << 20
# Subfolder of a job's output that lists the rejected archives.
REJECTS = "rejected_archives"
# Maximum number of rejected archives to log. The written list is always complete.
LOGGED_REJECTS = 20

_PACKED = "archive_path string, delivered_at timestamp_ntz, zip_bytes binary"


def read_archives(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read one row per archive from a ZIP file, a folder of ZIPs, or a packed Parquet table."""
    if not has_suffix(location, ".parquet"):
        return list_files(
            spark, location, "*.[zZ][iI][pP]", INLINE_BYTES, streaming
        ).drop("length")
    if streaming:
        packed = stream_parquet(spark, location, _PACKED)
    else:
        packed = spark.read.schema(_PACKED).parquet(location)
    # Repartition because an input split of compressed bytes is far more work than a normal one.
    return packed.repartition("archive_path").select(
        F.col("archive_path").alias("path"),
        "delivered_at",
        F.col("zip_bytes").alias("content"),
        F.lit(None).cast("string").alias("location"),
    )


def read_data_folder_archives(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the archives from ``archives`` or ``archives.parquet`` under `data_dir`."""
    return read_archives(spark, locate_input(spark, data_dir, "archives"), streaming)


def inspect_archives(
    archives: DataFrame, members: Mapping[str, str] = ARCHIVE_MEMBERS
) -> DataFrame:
    """Return each archive's SHA-256, status, and missing or corrupt members."""
    return expand_rows(
        archives.select("path", "content", "location", "delivered_at"),
        partial(file_tasks.inspect_archive, dict(members)),
        "archive_path string, delivered_at timestamp_ntz, sha256 string, status string,"
        " bad_members string",
    )


def extract_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract each archive to its own folder and return a manifest of the extracted files.

    A corrupt archive produces a single row with a ``reason`` instead.
    """
    manifest = expand_rows(
        archives.select("path", "content", "location"),
        partial(
            file_tasks.extract_archive, qualify_path(archives.sparkSession, output_dir)
        ),
        "archive_path string, member_name string, size_bytes long, sha256 string,"
        " stored_at string, reason string",
    )
    return materialize(manifest)


def split_into_chunks(
    archives: DataFrame,
    tables: Sequence[str] = TABLES,
    members: Mapping[str, str] = ARCHIVE_MEMBERS,
    check_first: bool = False,
) -> DataFrame:
    """Split archives into CSV chunks by ``table_name``, with a ``reason`` for each invalid archive.

    Unless `check_first` is set, an invalid archive may also produce chunks.
    """
    return expand_rows(
        archives.select("path", "content", "location"),
        partial(
            file_tasks.cut_archive, dict(members), list(tables), check_first=check_first
        ),
        "archive_path string, table_name string, header string, text string, reason string",
    )


def read_tables(
    archives: DataFrame,
    rejects_dir: str,
    tables: Sequence[str] = TABLES,
    members: Mapping[str, str] = ARCHIVE_MEMBERS,
    origin: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the records of the valid archives by table, including duplicates.

    Archives are decompressed once into shared storage, regardless of how often the tables are read.
    """
    chunks = stage_chunks(split_into_chunks(archives, tables, members), "table_name")
    rejects = chunks.filter(F.col("table_name").isNull())
    report_rejects(rejects, rejects_dir)

    def read_table(table: str) -> DataFrame:
        table_chunks = chunks.filter(F.col("table_name") == table)
        valid_chunks = anti_join(
            table_chunks, rejects.select("archive_path"), ["archive_path"]
        )
        return read_columns(valid_chunks, COLUMNS[table], origin)

    return {table: read_table(table) for table in tables}


def report_rejects(rejects: DataFrame, rejects_dir: str) -> None:
    """Write the paths and reasons of rejected archives to a CSV table and to the log."""
    write_result(rejects.select("archive_path", "reason"), rejects_dir)
    log_rejects(rejects)


def log_rejects(rejects: DataFrame) -> None:
    for path, reason in rejects.select("archive_path", "reason").take(LOGGED_REJECTS):
        log.warning("Skipped archive %s (%s)", path, reason)
