"""Tests for reading CSV files. The malformed lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests import support
from tests.support import to_multiset, collect_tuples, write_files
from wreckon.operators.frames import create_literal_df
from wreckon.plans import ingest, quality
from wreckon.sources import csv_files
from wreckon.sources.records import count_fields, read_columns


@pytest.fixture(params=["whole", "in ranges"])
def either_file_size(request, monkeypatch):
    if request.param == "in ranges":
        monkeypatch.setattr(csv_files, "INLINE_BYTES", 0)
        monkeypatch.setattr(csv_files, "PIECE_LENGTH", 7)


def read(spark, input_dir, columns):
    return to_multiset(
        read_columns(csv_files.read_chunks(spark, input_dir), columns, ["file_path"])
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, either_file_size):
    files = {
        "plain.csv": 'A,B\r\n01,NA\r\n\r\n" é, \\"x\\" ",""\r\n#1\r\n1,2,3\r\n \r\n,',
        "deep/a b%20+/turned.CSV": "\N{ZERO WIDTH NO-BREAK SPACE}b,Extra,a\n2,x,1\n",
        "lacking.csv": '"B"\n2\n',
        "header_only.csv": "A,B\n",
        "note.txt": "A\nignored\n",
    }
    plain_rows = [
        ("01", "NA"),
        (' é, "x" ', None),
        ("#1", None),
        ("1", "2"),
        (" ", None),
        (None, None),
    ]
    other_rows = [("deep/a b%20+/turned.CSV", "1", "2"), ("lacking.csv", None, "2")]
    expected = [("plain.csv", *row) for row in plain_rows] + other_rows
    assert read(
        spark, write_files(tmp_path / "in put", files), ["a", "b"]
    ) == to_multiset(expected)


@pytest.mark.parametrize("unknown_columns", [0, 20])
def test_random_values_round_trip(spark, tmp_path, unknown_columns):
    rng = random.Random(0)
    columns = [f"x{n}" for n in range(unknown_columns)] + ["a", "b"]
    alphabet = (
        'a ,"\\é\t#\0\r\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}\N{AUTOMOBILE}'
    )

    def generate_value() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(6))).rstrip("\\\r") or None

    rows = [{column: generate_value() for column in columns} for _ in range(2000)]
    rows.append({"a": 'long, "remark" ' * 5000, "b": "long, remark " * 5000})
    input_dir = write_files(tmp_path, {"f.csv": support.csv_text(columns, rows)})
    assert read(spark, input_dir, ["a", "b"]) == to_multiset(
        ("f.csv", row["a"], row["b"]) for row in rows
    )


@pytest.mark.parametrize("unknown_columns", [0, 20])
def test_stray_quotes_and_backslashes_parse_consistently_across_header_widths(
    spark, tmp_path, unknown_columns
):
    fields_by_line = {
        '2,"a" ,z': ["2", '"a" ', "z"],
        '4,"a,b,z': ["4", '"a', "b", "z"],
        '5,a"b,"c""d"': ["5", 'a"b', '"c""d"'],
        r'6,a\b,"c\d\"e"': ["6", r"a\b", r'c\d"e'],
        r"7,a\,b": ["7", "a\\", "b"],
    }
    header = ",".join(["A", "B", "C", *(f"X{n}" for n in range(unknown_columns))])
    input_dir = write_files(tmp_path, {"f.csv": "\n".join([header, *fields_by_line])})
    assert read(spark, input_dir, ["a", "b", "c"]) == to_multiset(
        ("f.csv", *f[:3]) for f in fields_by_line.values()
    )
    counts_df = create_literal_df(spark, zip(fields_by_line), "line string").select(
        count_fields(F.col("line"))
    )
    assert collect_tuples(counts_df) == [
        (len(fields),) for fields in fields_by_line.values()
    ]


def test_directory_scan_matches_packed_table_scan(spark, small_dir, tmp_path):
    files = {
        row["file_path"]: row["csv_text"]
        for row in support.stored_rows(small_dir, "csv_files")
    }
    write_files(tmp_path / "csv_files", files)
    assert to_multiset(ingest.scan_csv(spark, str(tmp_path))) == to_multiset(
        ingest.scan_csv(spark, small_dir)
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, either_file_size):
    input_dir = write_files(tmp_path, {"long.csv": "A\n" + "1\n" * 300})
    with support.as_if_huge(spark):
        records_df = read_columns(csv_files.read_chunks(spark, input_dir), ["a"])
        rows_per_partition = to_multiset(records_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 300 and max(rows_per_partition.values()) < 150


def test_malformed_records_are_quarantined_with_line_numbers(
    spark, tmp_path, either_file_size
):
    path = "x/Data/Damages_use.csv"
    write_files(
        tmp_path / "csv_files",
        {path: 'CRASH_ID,NOTE\n1,"a,b"\n\n\n2\n3,\n4,a\n\n5,a,\n'},
    )
    with support.as_if_huge(spark):
        summary = collect_tuples(
            quality.validate_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
        )
    assert summary == [(path, "damages", 5, 1, 1, "damaged_property", "note")]
    quarantined_df = spark.read.parquet(str(tmp_path / "out")).select(
        "file_path", "line_number", "line"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(path, 5, "2"), (path, 9, "5,a,")]
    )


def test_output_schema_is_inferred_across_all_files(spark, tmp_path):
    files = {
        "1/t.csv": "ZIP,BIG,PADDED,MIXED,NONE\n01234,1,1,1,\n",
        "2/t.csv": "mixed,padded,big\nNA, 2,3000000000",
    }
    write_files(tmp_path / "csv_files", files)
    ingest.scan_csv_inferred(spark, str(tmp_path), str(tmp_path / "out"))
    typed_df = spark.read.parquet(str(tmp_path / "out" / "t.csv.parquet"))
    expected_types = {
        "zip": "int",
        "big": "bigint",
        "padded": "double",
        "mixed": "string",
        "none": "string",
    }
    assert dict(typed_df.dtypes) == expected_types
    assert to_multiset(typed_df.select(*expected_types)) == to_multiset(
        [(1234, 1, 1.0, "1", None), (None, 3_000_000_000, 2.0, "NA", None)]
    )
