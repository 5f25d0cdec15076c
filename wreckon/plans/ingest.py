"""Jobs that ingest source files and raw tables for analysis, and export tables.

A data directory stores its inputs either as files under ``archives`` and ``csv_files`` or packed
into Parquet tables with the same names. All jobs in this module support both layouts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.filesystem import join_path, list_names
from wreckon.functions.digests import quoted
from wreckon.operators.frames import (
    take_distinct_rows,
    create_literal_df,
    union_by_name,
)
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS, TABLES
from wreckon.sources import archives, csv_files
from wreckon.sources.batches import BatchTable
from wreckon.sources.catalog import Catalog, Source, open_catalog
from wreckon.sources.file_tasks import safe_name
from wreckon.sources.files import locate_input
from wreckon.sources.records import read_columns, stage_chunks
from wreckon.sources.sinks import FORMATS, is_complete, store, write_result
from wreckon.workspace import run_concurrently, materialize, new_folder


def load_crash_catalog(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the six tables, write them by name, and return row counts.

    The output directory can be used as the source for any other job.
    """
    catalog = open_catalog(spark, source)
    raw_tables = run_concurrently(spark, catalog.raw, TABLES)
    return count_table_rows(catalog.deduplicate(spark, output_dir), raw_tables)


def count_table_rows(
    deduped: Catalog, raw_tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count each table's distinct crashes and its rows before and after deduplication."""
    counts = []
    for name in TABLES:
        df = deduped.raw(name)
        name_col = F.lit(name).alias("table_name")
        row_count = F.count("*")
        crash_count = (
            F.count_distinct("crash_id") if "crash_id" in df.columns else F.lit(0)
        )
        counts.append(
            df.agg(name_col, row_count.alias("kept_rows"), crash_count.alias("crashes"))
        )
        counts.append(
            (raw_tables[name] if raw_tables else df).agg(
                name_col, row_count.alias("raw_rows")
            )
        )
    measures = [
        F.sum(measure).alias(measure)
        for measure in ("raw_rows", "kept_rows", "crashes")
    ]
    return union_by_name(*counts).groupBy("table_name").agg(*measures)


def dedup_rows(spark: SparkSession, source: Source, table: str = "units") -> DataFrame:
    """Deduplicate a table on all columns, using null-safe equality and exact string matching."""
    return open_catalog(spark, source).rows(table)


def preview_tables(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return up to `rows` distinct rows from each table as untruncated JSON."""
    catalog = open_catalog(spark, source)

    def preview_table(name: str) -> DataFrame:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        sample_rows = (
            take_distinct_rows(catalog.raw(name), rows).select(row_json).collect()
        )
        numbered_rows = [
            (name, row_number, text)
            for row_number, (text,) in enumerate(sample_rows, 1)
        ]
        return create_literal_df(
            spark, numbered_rows, "table_name string, place int, row_json string"
        )

    return union_by_name(*run_concurrently(spark, preview_table, TABLES).values())


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive to its own directory and return a manifest of the extracted files.

    Each run writes a new numbered directory under ``files`` that exactly matches its manifest.
    It supersedes the previous run only once complete; see `get_latest_unpacked_dir`.
    """
    target_dir = output_dir or new_folder(spark, "unpacked")
    run_id = str(1 + max(_list_unpack_runs(spark, target_dir), default=0))
    input_archives = archives.read_data_folder_archives(spark, data_dir)
    entries = archives.extract_archives(
        input_archives, join_path(target_dir, "files", run_id)
    )
    is_corrupt = F.col("reason").isNotNull()
    archives.report_rejects(
        entries.filter(is_corrupt), join_path(target_dir, archives.REJECTS)
    )
    manifest = store(
        entries.filter(~is_corrupt).drop("reason"),
        join_path(target_dir, "manifests", run_id),
    )
    return manifest.drop("stored_at")


def get_latest_unpacked_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory extracted by the latest complete `unpack_archives` run, for ingestion."""
    for run_id in sorted(_list_unpack_runs(spark, output_dir), reverse=True):
        if is_complete(spark, join_path(output_dir, "manifests", str(run_id))):
            return join_path(output_dir, "files", str(run_id))
    raise FileNotFoundError(f"No archives were unpacked to {output_dir}.")


def _list_unpack_runs(spark: SparkSession, output_dir: str) -> set[int]:
    listings = (
        list_names(spark, join_path(output_dir, subdir))
        for subdir in ("files", "manifests")
    )
    return {int(name) for names in listings for name in names if name.isdecimal()}


def scan_zip_csv(
    spark: SparkSession,
    data_dir: str,
    table: str = "units",
    output_dir: str | None = None,
) -> DataFrame:
    """Read a table from all valid archives, keeping duplicates and adding the archive path."""
    rejects_dir = join_path(output_dir or new_folder(spark, "scan"), archives.REJECTS)
    input_archives = archives.read_data_folder_archives(spark, data_dir)
    return archives.read_tables(
        input_archives, rejects_dir, [table], origin=["archive_path"]
    )[table]


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid archives into six deduplicated tables, overwriting any existing ones."""
    target_dir = output_dir or new_folder(spark, "catalog")
    input_archives = archives.read_data_folder_archives(spark, data_dir)
    raw_tables = archives.read_tables(
        input_archives, join_path(target_dir, archives.REJECTS)
    )
    deduped = Catalog.from_frames(raw_tables).deduplicate(spark, target_dir)
    return count_table_rows(deduped, raw_tables).withColumnRenamed(
        "raw_rows", "records_read"
    )


def append_archives_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_from: str | None = None,
) -> DataFrame:
    """Append archive rows to the six catalog tables, skipping rows that already exist.

    The first run seeds the catalog from the tables in `start_from`, which defaults to `data_dir`.
    Each run deduplicates against the stored rows, so rerunning a completed or interrupted load is
    idempotent.
    """
    target_dir = output_dir or new_folder(spark, "catalog")
    seed_catalog = open_catalog(spark, start_from or data_dir)
    input_archives = archives.read_data_folder_archives(spark, data_dir)
    raw_tables = archives.read_tables(
        input_archives, join_path(target_dir, archives.REJECTS)
    )

    def append_new_rows(name: str) -> tuple:
        incoming = materialize(raw_tables[name].distinct())
        table = BatchTable(spark, join_path(target_dir, name), incoming.schema)
        if table.last_batch() < 0:
            table.write(seed_catalog.raw(name).select(*COLUMNS[name]).distinct(), 0)
        existing_count = table.read().count()
        table.add_new(incoming)
        total_count = table.read().count()
        return (
            name,
            existing_count,
            incoming.count(),
            total_count - existing_count,
            total_count,
        )

    return create_literal_df(
        spark,
        run_concurrently(spark, append_new_rows, TABLES).values(),
        "table_name string, held_rows long, delivered_rows long, added_rows long, total_rows long",
    )


def scan_csv(spark: SparkSession, data_dir: str, table: str = "persons") -> DataFrame:
    """Read a table from all its extracted CSV files as strings, adding the source file path."""
    file_name = ARCHIVE_MEMBERS[table].rpartition("/")[2]
    chunks = csv_files.read_chunks(
        spark, locate_input(spark, data_dir, "csv_files"), file_name
    )
    return read_columns(chunks, COLUMNS[table], origin=["file_path"])


def scan_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer CSV schemas from all values, write the typed tables, and return the column types.

    Files with the same name form one table. Numeric types drop leading zeros, including in ZIP
    codes, which is why the analyses read columns as strings.
    """
    target_dir = output_dir or new_folder(spark, "typed")
    chunks = csv_files.read_chunks(spark, locate_input(spark, data_dir, "csv_files"))
    chunks = chunks.withColumn("file_name", F.substring_index("file_path", "/", -1))
    chunks = stage_chunks(chunks.withColumn("pool", F.xxhash64("file_name")), "pool")
    inferred_types = materialize(csv_files.infer_types(chunks, "file_name"))

    # Safe to collect: there is one row per column, regardless of the record count.
    schemas: dict[str, dict[str, str]] = {}
    for column in sorted(
        inferred_types.collect(), key=lambda row: (row.position, row.column_name)
    ):
        schemas.setdefault(column.file_name, {})[
            column.column_name
        ] = column.inferred_type

    def write_typed_table(file_name: str) -> None:
        name_lit = F.lit(file_name)
        schema = schemas[file_name]
        table_chunks = chunks.filter(
            (F.col("pool") == F.xxhash64(name_lit)) & (F.col("file_name") == name_lit)
        )
        casts = [
            F.col(quoted(column)).cast(data_type)
            for column, data_type in schema.items()
        ]
        typed_df = read_columns(table_chunks, list(schema)).select(*casts)
        write_result(
            typed_df,
            join_path(target_dir, safe_name(file_name) + ".parquet"),
            "parquet",
        )

    run_concurrently(spark, write_typed_table, schemas)
    return inferred_types.drop("position")


def export_table(
    spark: SparkSession,
    source: Source,
    table: str = "charges",
    output_dir: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Write a table's distinct rows to one directory per format and return the rows read back.

    Empty strings are written as null because most CSV readers cannot distinguish the two.
    """
    target_dir = output_dir or new_folder(spark, "export")
    df = materialize(
        open_catalog(spark, source).raw(table).replace("", None).distinct()
    )

    def export_as(file_format: str) -> DataFrame:
        exported_df = store(df, join_path(target_dir, file_format), file_format)
        return exported_df.select(F.lit(file_format).alias("file_format"), "*")

    return union_by_name(*run_concurrently(spark, export_as, formats).values())
