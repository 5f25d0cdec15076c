"""Test data builders and simple, unoptimized reference implementations of the jobs."""

import io
import uuid
import warnings
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.operators import baskets, joins, ranking
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS
from wreckon.sources import csv_files
from wreckon.workspace import run_concurrently

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    name: [(column, pa.string()) for column in columns]
    for name, columns in COLUMNS.items()
}
SCHEMAS |= {
    "archives": [
        ("archive_path", pa.string()),
        ("delivered_at", _TIMESTAMP_TYPE),
        ("zip_bytes", pa.binary()),
    ],
    "csv_files": [
        ("file_path", pa.string()),
        ("delivered_at", _TIMESTAMP_TYPE),
        ("csv_text", pa.string()),
    ],
    "unit_revisions": [
        ("revision_id", pa.int64()),
        ("filed_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        *SCHEMAS["units"],
    ],
}
SAMPLE_TIMESTAMP = datetime(2024, 1, 1)


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as one Parquet file, filling missing columns with null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def stored_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        if table_path.stem in query:
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
    return connection.execute(query)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset for order-insensitive comparison.

    Floats are rounded to ten significant digits because sums can differ in the last digits.
    """
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def steps_of_writes(spark: SparkSession) -> Iterator[list]:
    """Capture the executed plan nodes of every DataFrame written inside the block.

    The yielded list is populated only after the block exits.
    """
    df_class = type(spark.range(0))
    written_dfs = []
    nodes = []
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: written_dfs.append(df) or original_write(df)),
        )
        yield nodes
    run_concurrently(spark, df_class.collect, written_dfs)
    stack = [
        written_df._jdf.queryExecution().executedPlan() for written_df in written_dfs
    ]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def get_metric_values(nodes: Iterable, node_name: str, metric: str) -> list[int]:
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def shuffled_bytes(nodes: Iterable) -> int:
    return sum(get_metric_values(nodes, "Exchange", "dataSize"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable auto-broadcast and split groups."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SPLIT", 4)
        patch.setattr(joins, "MAX_PLAIN_PARTNERS", 1)
        patch.setattr(joins, "BITMAP_WORDS", 2)
        patch.setattr(ranking, "ROWS_PER_BLOCK", 3)
        patch.setattr(baskets, "ITEMS_PER_STRIP", 2)
        patch.setattr(csv_files, "PIECE_LENGTH", 7)
        yield


def csv_text(
    columns: list[str], rows: Iterable[Mapping], line_ending: str = "\n"
) -> str:
    def format_field(value: str | None) -> str:
        if value and ("," in value or '"' in value):
            return '"' + value.replace('"', '\\"') + '"'
        return value or ""

    lines = [
        ",".join(columns).upper(),
        *(",".join(format_field(row.get(c)) for c in columns) for row in rows),
    ]
    return line_ending.join(lines) + line_ending


def zip_bytes(
    members: Iterable[tuple[str, str | bytes]], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_archive_members(**tables: Iterable[Mapping]) -> dict[str, str]:
    """Return the CSV text of an archive's six members, keyed by member name."""
    return {
        ARCHIVE_MEMBERS[name]: csv_text(COLUMNS[name], tables.get(name, []))
        for name in COLUMNS
    }


def packed(archives: Mapping[str, bytes]) -> list[dict]:
    return [
        {"archive_path": path, "delivered_at": SAMPLE_TIMESTAMP, "zip_bytes": content}
        for path, content in archives.items()
    ]


def write_files(base_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def reference_split_line(line: str) -> list[str | None]:
    """Split a well-formed CSV line into fields, scanning one character at a time."""
    fields, in_quotes, pos = [""], False, 0
    while pos < len(line):
        if in_quotes and line.startswith('\\"', pos):
            fields[-1] += '"'
            pos += 1
        elif line[pos] == '"' and (in_quotes or not fields[-1]):
            in_quotes = not in_quotes
        elif line[pos] == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += line[pos]
        pos += 1
    return [field or None for field in fields]


def reference_parse_csv(text: str, columns: list[str]) -> list[tuple]:
    header, *lines = text.replace("\r\n", "\n").split("\n")
    header_columns = reference_split_line(header.lower())
    records = (
        dict(zip(header_columns, reference_split_line(line))) for line in lines if line
    )
    return [tuple(record.get(column) for column in columns) for record in records]


def reference_read_archives(data_dir: str) -> dict[str, list[tuple]]:
    """Return each table's records from the valid archives, prefixed with the archive path."""
    tables = defaultdict(list)
    for row in stored_rows(data_dir, "archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            csv_by_table = {
                name: archive.read(member).decode()
                for name, member in ARCHIVE_MEMBERS.items()
            }
        except (zipfile.BadZipFile, KeyError):
            continue
        for name, text in csv_by_table.items():
            tables[name] += [
                (row["archive_path"], *r)
                for r in reference_parse_csv(text, COLUMNS[name])
            ]
    return tables


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
