"""Streaming ingestion of archives and revisions into incrementally updated tables.

When restarted with the same output directory, a job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.filesystem import join_path
from wreckon.functions.digests import array_digest
from wreckon.operators.ranking import latest_per_key
from wreckon.plans.ingest import count_table_rows
from wreckon.plans.revisions import FILING_ORDER, get_applicable_revisions
from wreckon.schema import COLUMNS, TABLES, UNIT_KEY, build_string_schema
from wreckon.sources import archives
from wreckon.sources.batches import BatchTable
from wreckon.sources.catalog import Catalog
from wreckon.sources.records import field_at, parse_records
from wreckon.streaming.repeats import deduplicate_stream
from wreckon.streaming.runner import run_stream, stream_table
from wreckon.streaming.upserts import UpsertTable
from wreckon.workspace import run_concurrently, materialized, new_folder

_STORED_COLUMNS = COLUMNS | {archives.REJECTS: ["archive_path", "reason"]}


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
) -> DataFrame:
    """Ingest incoming ZIP files into six deduplicated tables and a table of rejected archives.

    A digest of every row is kept in streaming state, so deduplication never scans the tables.
    """
    stream_dir = output_dir or new_folder(spark, "stream")
    tables = {
        name: BatchTable(
            spark, join_path(stream_dir, name), build_string_schema(columns)
        )
        for name, columns in _STORED_COLUMNS.items()
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, "table_name") as staged_df:
            dfs = {name: _select_table_rows(staged_df, name) for name in tables}
            run_concurrently(
                spark, lambda name: tables[name].append(dfs[name], batch_id), tables
            )
        archives.log_rejects(tables[archives.REJECTS].read_batches(batch_id, batch_id))

    archive_stream = archives.read_data_folder_archives(spark, data_dir, streaming=True)
    # One task decompresses each archive regardless of size, so repartition to parallelize parsing.
    chunks = archives.split_into_chunks(archive_stream, check_first=True)
    records = _parse_all_tables(chunks.repartition("archive_path", "text"))
    with_digest = records.withColumn("digest", array_digest("values"))
    new_records = deduplicate_stream(with_digest, "table_name", "digest").drop("digest")
    run_stream(
        spark, new_records.writeStream.foreachBatch(append_batch), stream_dir, watch
    )
    catalog = Catalog.from_frames(
        {name: tables[name].read() for name in TABLES}, deduplicated=True
    )
    return count_table_rows(catalog).drop("raw_rows")


def _parse_all_tables(chunks: DataFrame) -> DataFrame:
    """Return ``table_name, values`` for every record and rejected archive in a single pass."""
    table = F.col("table_name")
    is_reject = F.col("reason").isNotNull()
    columns = F.coalesce(
        *(F.when(table == name, F.lit(COLUMNS[name])) for name in TABLES)
    )
    # A rejected archive has no text, so use its reason as a placeholder or parsing would drop it.
    chunks = chunks.withColumn("text", F.coalesce("text", "reason"))
    max_columns = max(map(len, COLUMNS.values()))
    records = parse_records(chunks, columns)
    values = F.expr(
        f"slice(array({', '.join(map(field_at, range(max_columns)))}), 1, size(positions))"
    )
    return records.select(
        F.coalesce(table, F.lit(archives.REJECTS)).alias("table_name"),
        F.when(is_reject, F.array("archive_path", "reason"))
        .otherwise(values)
        .alias("values"),
    )


def _select_table_rows(df: DataFrame, table: str) -> DataFrame:
    exprs = (
        f"values[{i}] AS {column}" for i, column in enumerate(_STORED_COLUMNS[table])
    )
    return df.filter(F.col("table_name") == table).selectExpr(*exprs)


def stream_latest_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
) -> DataFrame:
    """Upsert the latest filed record for each unit from the revision feed.

    Upserts use filing order rather than arrival order, so late and duplicate rows are handled
    safely and the stream can be stateless.
    """
    stream_dir = output_dir or new_folder(spark, "stream")
    revisions = get_applicable_revisions(
        stream_table(spark, data_dir, "unit_revisions")
    )
    batch_table = BatchTable(spark, join_path(stream_dir, "table"), revisions.schema)
    table = UpsertTable(batch_table, UNIT_KEY, FILING_ORDER)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_per_key(batch_df, UNIT_KEY, FILING_ORDER), batch_id)

    run_stream(
        spark, revisions.writeStream.foreachBatch(upsert_batch), stream_dir, watch
    )
    return table.read().select("revision_id", *COLUMNS["units"])
