"""Read extracted CSV files as chunks or tables, and infer their column types."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.numbers import DECIMAL_PATTERN, is_full_match
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import shuffle_partitions
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS, TABLES
from wreckon.sources import file_tasks
from wreckon.sources.files import expand_rows, has_suffix, list_files
from wreckon.sources.records import (
    header_names,
    parse_records,
    read_columns,
    stage_chunks,
    value_at,
)

PIECE_LENGTH = 1 << 20
# Files up to this size are inlined in a row. Executors read larger ones from storage by byte range.
INLINE_BYTES = 8 << 20

# From narrowest to widest. A column takes the widest type that any of its values needs.
_TYPES = ["int", "bigint", "double", "string"]


def read_chunks(spark: SparkSession, location: str, name_ending: str = "") -> DataFrame:
    """Read the CSV files in a directory or packed table as ``file_path, piece, header, text``.

    Large files are split into sequentially numbered chunks so that tasks can process them in
    parallel. Every file produces at least one chunk.
    """
    if has_suffix(location, ".parquet"):
        packed_files = spark.read.schema("file_path string, csv_text string").parquet(
            location
        )
        return _split_texts(
            packed_files.filter(F.col("file_path").endswith(name_ending))
        )
    files = list_files(
        spark, location, "*" + (name_ending or ".[cC][sS][vV]"), INLINE_BYTES
    )
    files = files.withColumnRenamed("path", "file_path")
    small_files = files.filter(F.col("content").isNotNull())
    decoded = small_files.withColumn(
        "csv_text", F.make_valid_utf8(F.col("content").cast("string"))
    )
    return union_by_name(
        _split_texts(decoded), _read_ranges(files.filter(F.col("content").isNull()))
    )


def with_table_name(
    chunks: DataFrame, members: Mapping[str, str] = ARCHIVE_MEMBERS
) -> DataFrame:
    """Add ``table_name`` by matching path suffixes to member names, dropping unmatched chunks."""
    longest_first = sorted(TABLES, key=lambda table: -len(members[table]))
    names = (
        F.when(F.col("file_path").endswith(members[table]), table)
        for table in longest_first
    )
    return chunks.withColumn("table_name", F.coalesce(*names)).dropna(
        subset=["table_name"]
    )


def read_tables(
    spark: SparkSession, location: str, members: Mapping[str, str] = ARCHIVE_MEMBERS
) -> dict[str, DataFrame]:
    """Return all records by table, including duplicates. The source files are read only once."""
    chunks = stage_chunks(
        with_table_name(read_chunks(spark, location), members), "table_name"
    )
    return {
        table: read_columns(chunks.filter(F.col("table_name") == table), COLUMNS[table])
        for table in TABLES
    }


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files into one string-typed DataFrame with the union of their header columns."""
    chunks = read_chunks(spark, location)
    headers = chunks.select("header").distinct()
    names = headers.select(
        F.posexplode(header_names()).alias("position", "name")
    ).dropna()
    columns = sorted(
        names.groupBy("name").min("position").collect(), key=lambda row: row[::-1]
    )
    return (
        read_columns(chunks, [name for name, _ in columns])
        if columns
        else chunks.select()
    )


def _split_texts(files: DataFrame) -> DataFrame:
    header = F.regexp_extract("csv_text", r"\A[^\n]*+\n?", 0)
    body = F.substr("csv_text", F.length("header") + 1)
    chunks = F.regexp_extract_all(
        body, F.lit(rf"(?s).{{1,{PIECE_LENGTH}}}+[^\n]*+\n?|\A\z"), 0
    )
    return (
        files.withColumn("header", header)
        .select("file_path", "header", F.posexplode(chunks).alias("piece", "text"))
        .repartition("file_path", "piece")
    )


def _read_ranges(files: DataFrame) -> DataFrame:
    last_chunk = F.floor((F.col("length") - 1) / PIECE_LENGTH).cast("int")
    ranges = files.select(
        "file_path",
        "location",
        F.explode(F.sequence(F.lit(0), last_chunk)).alias("piece"),
    )
    # Range rows are tiny but expensive to process, so the partition count must not depend on size.
    ranges = ranges.repartition(
        shuffle_partitions(files.sparkSession), "file_path", "piece"
    )
    return expand_rows(
        ranges,
        partial(file_tasks.read_range, PIECE_LENGTH),
        "file_path string, piece int, header string, text string",
    )


def infer_types(chunks: DataFrame, group_col: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, per `group_col` group.

    Also returns the non-null count (``filled``), the maximum of a numeric column (``largest``),
    and the column's earliest ``position`` in any header.
    """
    with_names = chunks.withColumn(
        "names", F.array_distinct(F.array_compact(header_names()))
    )
    values = (
        parse_records(with_names, F.col("names"))
        .select(group_col, "fields", F.inline(F.arrays_zip("names", "positions")))
        .selectExpr(
            group_col, "names AS column_name", f"{value_at('positions')} AS value"
        )
    )
    # Include columns that appear in a header but have no records.
    header_columns = with_names.select(
        group_col, F.posexplode("names").alias("position", "column_name")
    )
    typed = union_by_name(values, header_columns).withColumn(
        "type", _narrowest_type(F.col("value"))
    )
    is_numeric = F.col("type") < _TYPES.index("string")
    column_stats = typed.groupBy(group_col, "column_name").agg(
        F.coalesce(F.max("type"), F.lit(_TYPES.index("string"))).alias("type"),
        F.count("value").alias("filled"),
        F.max(F.when(is_numeric, F.col("value").try_cast("double"))).alias("largest"),
        F.min("position").alias("position"),
    )
    return column_stats.select(
        group_col,
        "column_name",
        F.lit(_TYPES)[F.col("type")].alias("inferred_type"),
        "filled",
        F.when(is_numeric, F.col("largest")).alias("largest"),
        "position",
    )


def _narrowest_type(value: Column) -> Column:
    """Return the `_TYPES` index of the narrowest type that fits the value, or null for null."""
    is_numeric = is_full_match(value, f" *{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)? *")
    return (
        F.when(~is_numeric, _TYPES.index("string"))
        .when(~is_full_match(value, "[+-]?[0-9]+"), _TYPES.index("double"))
        .when(value.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .when(value.isNotNull(), _TYPES.index("double"))
    )
