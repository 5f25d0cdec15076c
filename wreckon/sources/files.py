"""Locate and list input files.

Inputs are either stored in a directory or packed into a Parquet table with one row per file, which
avoids the small files problem. A location ending in ``.parquet`` is treated as a packed table.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.filesystem import join_path, exists, is_folder, qualify_path
from wreckon.sources.file_tasks import row_task

_STREAM_OPTIONS = {
    # Commit a large backlog over multiple micro-batches.
    "maxBytesPerTrigger": 256 << 30,
    # By default, Spark skips a file that is moved in with a modification time over a week old.
    "maxFileAge": "36500d",
    "recursiveFileLookup": True,
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def locate_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing path in `data_dir`: ``NAME.parquet``, ``NAME.csv`` or ``NAME``."""
    for suffix in (".parquet", ".csv", ""):
        if exists(spark, location := join_path(data_dir, name + suffix)):
            return location
    raise FileNotFoundError(f"Table {name} is absent from {data_dir}.")


def has_suffix(location: str, suffix: str) -> bool:
    return location.rstrip("/").lower().endswith(suffix)


def stream_parquet(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files at a location as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(**_STREAM_OPTIONS)
    return reader.parquet(_to_stream_path(spark, location))


def list_files(
    spark: SparkSession,
    location: str,
    pattern: str,
    inline_bytes: int,
    streaming: bool = False,
) -> DataFrame:
    """Recursively list the files whose names match `pattern` as ``path, delivered_at, length``.

    Files up to `inline_bytes` include their ``content``; larger files have only a ``location``.
    Paths are relative to the directory, or absolute if `location` is a single file or a glob.
    """
    root = qualify_path(spark, location).rstrip("/") + "/"
    if streaming:
        reader = spark.readStream.options(**_STREAM_OPTIONS)
        location = _to_stream_path(spark, location)
    else:
        reader = spark.read
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        location, format="binaryFile", schema=_BINARY_FILE_SCHEMA
    )
    small_files = files.where(F.col("length") <= inline_bytes)
    large_files = files.where(F.col("length") > inline_bytes).drop("content")
    path = F.col("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).select(
        F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
        .otherwise(path)
        .alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        "length",
        "content",
        path.alias("location"),
    )


def expand_rows(
    df: DataFrame, flat_map_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Run a file task on the executors: `flat_map_fn` takes a row's values and yields new rows."""
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        row_task(flat_map_fn, to_arrow_schema(output_schema)), output_schema
    )


def _to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single file path to an exact-match glob, as streams require a directory or glob."""
    if is_folder(spark, location) or not exists(spark, location):
        return location
    return f"{location[:-1]}[{location[-1]}]"
