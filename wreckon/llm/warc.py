"""Write web pages to WARC archives and read them back, skipping corrupt byte ranges.

Executors stream the files through PyArrow filesystems.
"""

import hashlib
import logging
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wreckon.filesystem import resolve_hadoop_path, list_names, qualify_path
from wreckon.llm.columns import named
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.llm.warc_format import SalvageReader, build_page_record
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import (
    bloom_filter_join,
    anti_join,
    shuffle_partitions,
    skew_join,
)
from wreckon.sources.file_tasks import new_file, resolve_filesystem, row_task
from wreckon.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Maximum number of corrupt byte ranges to log. The quarantine output always lists all of them.
MAX_LOGGED_GAPS = 20

ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all ``pages``, then read the archives back and summarize each page's record.

    A revisit takes its size and digest from the payload of the response it references.
    """
    output_dir = output_dir or new_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), output_dir)
    summary_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    pages = restore_pages(read_archives(spark, output_dir), content=summary_columns)
    return pages.select("page_id", *summary_columns, "record_type", "refers_to")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to an empty folder and return the ``records`` count per ``archive``.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest integer id
    is written as a response, and the others as revisits that reference it and omit the payload.

    A null payload is written as empty and a null URL as ``about:blank``. Whitespace, control and
    non-ASCII characters in URLs are percent-encoded. A row with a null id becomes a response that
    is never referenced. Duplicate rows are preserved. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    fs, path = resolve_hadoop_path(spark, output_dir)
    fs.mkdirs(path)

    normalized = repartition_if_small(pages).select(
        named(id_column).cast("long").alias("page_id"),
        F.make_valid_utf8(named(url_column).cast("string")).alias("url"),
        F.coalesce(named(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    hashed = normalized.withColumn("digest", F.sha2("payload", 256))
    revisits = _find_revisits(
        hashed.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    responses = anti_join(hashed, revisits, ["page_id", "digest"]).drop("digest")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    task = partial(_write_partition, qualify_path(spark, output_dir), date)
    return materialize(
        union_by_name(responses, revisits).mapInArrow(
            task, "archive string, records long"
        )
    )


def read_archives(
    spark: SparkSession,
    input_path: str,
    max_record_bytes: int = 1 << 28,
    range_bytes: int = 1 << 31,
) -> DataFrame:
    """Read all valid records and gaps (corrupt byte ranges) from plain or gzipped archives.

    A valid record passes its gzip member's CRC, has a version line and the mandatory fields, and
    matches its declared length and block digest. After a validation failure, the reader resumes at
    the next gzip member or version line that passes every check.

    Each row has an ``archive``, ``offset`` and ``length``; together the rows cover every byte.
    Records have ``fields`` and a ``payload``, and gaps have the ``problem`` found at their start.
    A record or member larger than `max_record_bytes` is also reported as a gap. See
    `restore_pages`, `records` and `quarantined_gaps`.

    Files larger than `range_bytes` are split across tasks in ranges of that size.
    """
    files = spark.read.load(input_path, format="binaryFile", recursiveFileLookup=True)
    step = F.lit(range_bytes).cast("long")
    remaining_ranges = (
        files.where(F.col("length") > step)
        .select(
            "path",
            F.explode(F.sequence(step, F.col("length") - 1, step)).alias("start"),
        )
        .repartition(shuffle_partitions(spark), "path", "start")
    )
    ranges = remaining_ranges.union(files.select("path", F.lit(0)))
    task = row_task(
        partial(_salvage_range, max_record_bytes, range_bytes), ENTRY_SCHEMA
    )
    return ranges.mapInArrow(task, from_arrow_schema(ENTRY_SCHEMA))


def restore_pages(
    entries: DataFrame,
    quarantine_dir: str | None = None,
    content: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``page_id, url, record_type, refers_to, payload`` for each page from `read_archives`.

    A revisit gets the payload of the response it references, and that page's id as ``refers_to``;
    both are null if the response is missing. Duplicate records are preserved, other record types
    are skipped, and pages written by other tools have a null id. `content` maps column names to
    expressions over ``payload`` to return instead, which avoids storing or shuffling payloads.

    The archives are read once. Any corrupt byte ranges are logged, and the full list is written as
    Parquet to `quarantine_dir`, which must not exist yet and defaults to a scratch folder.
    """
    content = content or {"payload": F.col("payload")}
    fields = F.col("fields")
    is_gap = F.col("problem").isNotNull()
    is_revisit = fields["warc-type"] == "revisit"
    response_id = F.when(is_revisit, fields["warc-refers-to"]).otherwise(
        fields["warc-record-id"]
    )
    parsed_entries = materialize(
        entries.select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            response_id.alias("response"),
            F.struct(*(expr.alias(name) for name, expr in content.items())).alias(
                "content"
            ),
            F.when(is_gap, F.struct("archive", "offset", "length", "problem")).alias(
                "gap"
            ),
        )
    )
    _report_gaps(
        parsed_entries.where("gap.problem IS NOT NULL").select("gap.*"), quarantine_dir
    )

    responses = parsed_entries.where("record_type = 'response'")
    revisits = parsed_entries.where("record_type = 'revisit'").drop("content")
    originals = bloom_filter_join(responses, revisits, "response").selectExpr(
        "response", "page_id AS refers_to", "content"
    )
    resolved = skew_join(
        revisits, originals.dropDuplicates(["response"]), ["response"], "left"
    )
    pages = union_by_name(responses, resolved)
    return pages.select("page_id", "url", "record_type", "refers_to", "content.*")


def records(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("problem").isNull()).drop("problem")


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges from which no record could be recovered."""
    return entries.where(F.col("problem").isNotNull()).drop("fields", "payload")


def _report_gaps(gaps: DataFrame, folder: str | None) -> None:
    if gaps_to_log := gaps.take(MAX_LOGGED_GAPS):
        folder = folder or new_folder(gaps.sparkSession, "quarantine")
        gaps.write.parquet(folder)
        for archive, offset, length, error in gaps_to_log:
            log.warning(
                "Quarantined %d bytes at %d of %s (%s)", length, offset, archive, error
            )
        log.warning("All quarantined gaps are listed in %s", folder)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find duplicate pages by digest and add their ``original_id``, without shuffling payloads."""
    digests = materialize(pages.drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
    )
    duplicates = materialize(originals.where("original_id != last_id").drop("last_id"))
    return materialize(
        skew_join(digests, duplicates, ["digest"]).where("page_id != original_id")
    )


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one archive named by partition id, so a retried task overwrites its earlier attempt."""
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first := next(pages, None)) is None:
        return
    archive = f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
    count = 0
    with new_file(archive) as file:
        for page in chain([first], pages):
            page["payload"] = page["payload"] or b""
            page["digest"] = (
                page["digest"] or hashlib.sha256(page["payload"]).hexdigest()
            )
            file.write(build_page_record(date, **page))
            count += 1
    yield pa.record_batch({"archive": [archive], "records": [count]})


def _salvage_range(
    max_record_bytes: int, range_bytes: int, archive: str, first: int
) -> Iterator[tuple]:
    fs, path = resolve_filesystem(archive)
    with fs.open_input_file(path) as file:
        reader = SalvageReader(file, max_record_bytes)
        for start, end, valid_records, error in reader.stretches(
            first, first + range_bytes
        ):
            if error:
                yield archive, start, end - start, error, None, None
            for record in valid_records:
                yield archive, start, end - start, None, record.fields, record.payload()
