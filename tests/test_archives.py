"""Test ZIP archive ingestion. The corrupt and malicious archives are synthetic."""

import hashlib
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import support
from tests.support import (
    to_multiset,
    make_archive_members,
    collect_tuples,
    packed,
    write_files,
    write_tables,
    zip_bytes,
)
from wreckon.plans import ingest, quality
from wreckon.schema import ARCHIVE_MEMBERS, TABLES
from wreckon.sources import archives, file_tasks
from wreckon.sources.sinks import read_result

VALID_MEMBERS = make_archive_members(
    units=[{"crash_id": "1"}] * 2,
    damages=[{"crash_id": "1", "damaged_property": "GATE"}],
)
UNCOMPRESSED_ZIP = zip_bytes(
    [*VALID_MEMBERS.items(), ("Data/", ""), ("note.txt", "hello")], method=0
)
ARCHIVES = {
    "good.zip": zip_bytes(VALID_MEMBERS.items()),
    "sent again/good.zip": zip_bytes(VALID_MEMBERS.items()),
    "bad_note.zip": UNCOMPRESSED_ZIP.replace(b"hello", b"jello"),
    "bad_member.zip": UNCOMPRESSED_ZIP.replace(b"GATE", b"DATE"),
    "incomplete.zip": zip_bytes(list(VALID_MEMBERS.items())[2:]),
    "cut_off.zip": UNCOMPRESSED_ZIP[:200],
}
MISSING_MEMBERS = f"{ARCHIVE_MEMBERS['persons']},{ARCHIVE_MEMBERS['units']}"
EXPECTED_REJECTS = [
    ("bad_member.zip", f"corrupt_member: {ARCHIVE_MEMBERS['damages']}"),
    ("incomplete.zip", f"missing_member: {MISSING_MEMBERS}"),
    ("cut_off.zip", "unreadable"),
]


@pytest.fixture(params=["packed", "folder", "folder of large files"])
def inbox(request, tmp_path, monkeypatch):
    if request.param == "packed":
        return write_tables(tmp_path / "data", archives=packed(ARCHIVES))
    if request.param == "folder of large files":
        monkeypatch.setattr(archives, "INLINE_BYTES", 0)
    write_files(tmp_path / "data" / "archives", ARCHIVES)
    return str(tmp_path / "data")


def unpacked(spark, output_dir) -> Path:
    return Path(ingest.get_latest_unpacked_dir(spark, str(output_dir)))


def read_rejects(spark, output_dir):
    return to_multiset(
        read_result(
            spark,
            str(output_dir / archives.REJECTS),
            "archive_path string, reason string",
        )
    )


def test_scan_reads_valid_archives_and_reports_rejects(spark, inbox, tmp_path, caplog):
    result = ingest.scan_zip_csv(spark, inbox, output_dir=str(tmp_path / "out"))
    valid_paths = ["good.zip", "sent again/good.zip", "bad_note.zip"]
    assert to_multiset(result.select("archive_path", "crash_id")) == to_multiset(
        [(path, "1") for path in valid_paths] * 2
    )
    assert read_rejects(spark, tmp_path / "out") == to_multiset(EXPECTED_REJECTS)
    assert "cut_off.zip (unreadable)" in caplog.text


def test_validation_reports_invalid_members_and_maps_duplicates_to_earliest_copy(
    spark, tmp_path
):
    earliest_copy = packed({"z.zip": ARCHIVES["cut_off.zip"]})[0] | {
        "delivered_at": datetime(2020, 1, 1)
    }
    data_dir = write_tables(
        tmp_path, archives=[*packed(ARCHIVES | {"empty.zip": b""}), earliest_copy]
    )
    assert to_multiset(quality.validate_archives(spark, data_dir)) == to_multiset(
        [
            ("good.zip", "ok", None, None),
            ("sent again/good.zip", "ok", None, "good.zip"),
            ("bad_note.zip", "ok", None, None),
            ("bad_member.zip", "corrupt_member", ARCHIVE_MEMBERS["damages"], None),
            ("incomplete.zip", "missing_member", MISSING_MEMBERS, None),
            ("cut_off.zip", "unreadable", None, "z.zip"),
            ("z.zip", "unreadable", None, None),
            ("empty.zip", "unreadable", None, None),
        ]
    )


@pytest.mark.parametrize("method", [0, 8, 12, 14])
def test_randomly_corrupted_archives_do_not_raise(method):
    rng = random.Random(0)
    valid_zip = zip_bytes(VALID_MEMBERS.items(), method)
    for _ in range(1500):
        corrupted = bytearray(valid_zip)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 255, rng.randrange(256)]
            )
        assert list(
            file_tasks.cut_archive(
                ARCHIVE_MEMBERS, TABLES, "x.zip", bytes(corrupted), None
            )
        )


def test_storage_failure_is_not_treated_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    monkeypatch.setattr(
        file_tasks,
        "_open_file",
        lambda *_: file_tasks._StoredFile(FailingStream(UNCOMPRESSED_ZIP)),
    )
    with pytest.raises(file_tasks.StorageError):
        list(
            file_tasks.cut_archive(
                ARCHIVE_MEMBERS, TABLES, "x.zip", None, "file:/x.zip"
            )
        )


def test_unpack_skips_corrupt_archives_and_replaces_files_on_rerun(
    spark, inbox, tmp_path
):
    output_dir = tmp_path / "out"
    ingest.unpack_archives(spark, inbox, str(output_dir))
    (unpacked(spark, output_dir) / "good.zip" / ARCHIVE_MEMBERS["units"]).write_text(
        "changed in between"
    )
    manifest = collect_tuples(ingest.unpack_archives(spark, inbox, str(output_dir)))

    content = VALID_MEMBERS[ARCHIVE_MEMBERS["units"]].encode()
    assert (
        unpacked(spark, output_dir) / "good.zip" / ARCHIVE_MEMBERS["units"]
    ).read_bytes() == content
    assert (
        "good.zip",
        ARCHIVE_MEMBERS["units"],
        len(content),
        hashlib.sha256(content).hexdigest(),
    ) in manifest
    assert {row[0] for row in manifest} == {
        "good.zip",
        "sent again/good.zip",
        "incomplete.zip",
    }
    assert (
        sum(path.is_file() for path in unpacked(spark, output_dir).rglob("*"))
        == len(manifest)
        == 16
    )
    assert {path for path, _ in read_rejects(spark, output_dir)} == {
        "bad_note.zip",
        "bad_member.zip",
        "cut_off.zip",
    }


def test_unpack_drops_stale_files_from_removed_members_and_corrupt_archives(
    spark, tmp_path
):
    original_zip = zip_bytes([("a.csv", "1"), ("old.csv", "2")])
    output_dir = tmp_path / "out"
    redelivery = {"x.zip": zip_bytes([("a.csv", "3")]), "y.zip": original_zip[:20]}
    for delivery in ({"x.zip": original_zip, "y.zip": original_zip}, redelivery):
        write_files(tmp_path / "archives", delivery)
        manifest = ingest.unpack_archives(
            spark, str(tmp_path), str(output_dir)
        ).collect()
        # Simulate partial output from a later run that was interrupted.
        write_files(
            output_dir / "files" / str(int(unpacked(spark, output_dir).name) + 1),
            {"x.zip/half": ""},
        )
        unpacked_dir = unpacked(spark, output_dir)
        files = {
            path.relative_to(unpacked_dir).parts
            for path in unpacked_dir.rglob("*")
            if path.is_file()
        }
        assert files == {row[:2] for row in manifest}
    assert files == {("x.zip", "a.csv")}


def test_chunks_read_before_checksum_failure_are_discarded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, archives=packed({"bad.zip": ARCHIVES["bad_member.zip"]})
    )
    assert to_multiset(ingest.ingest_archives(spark, data_dir)) == to_multiset(
        (name, 0, 0, 0) for name in TABLES
    )


def test_unpack_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    member_names = [
        "../../up",
        f"{tmp_path}/absolute",
        "a",
        "a/b",
        "a//b",
        "..",
        "x" * 300,
        "é%2F",
        "t.gz",
    ]
    members = [("a", "overridden"), *((name, name) for name in member_names)]
    data_dir = write_tables(
        tmp_path / "data", archives=packed({"../x.zip": zip_bytes(members)})
    )
    manifest = ingest.unpack_archives(spark, data_dir, str(tmp_path / "out"))

    assert to_multiset(manifest.select("member_name")) == to_multiset(zip(member_names))
    (archive_dir,) = unpacked(spark, tmp_path / "out").iterdir()
    assert sorted(
        path.read_text() for path in archive_dir.rglob("*") if path.is_file()
    ) == sorted(member_names)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_ingested_tables_match_reference_reader(
    spark, request, tmp_path, monkeypatch, data
):
    monkeypatch.setattr(file_tasks, "PIECE_BYTES", 500)
    data_dir = request.getfixturevalue(data)
    records = support.reference_read_archives(data_dir)
    assert to_multiset(ingest.scan_zip_csv(spark, data_dir)) == to_multiset(
        records["units"]
    )

    counts = collect_tuples(ingest.ingest_archives(spark, data_dir, str(tmp_path)))
    for name in TABLES:
        distinct_rows = {record[1:] for record in records[name]}
        assert to_multiset(spark.read.parquet(str(tmp_path / name))) == to_multiset(
            distinct_rows
        )
        assert (
            name,
            len(records[name]),
            len(distinct_rows),
            len({row[0] for row in distinct_rows} - {None}),
        ) in counts


def test_empty_input_produces_six_empty_tables(spark, empty_dir):
    assert to_multiset(ingest.ingest_archives(spark, empty_dir)) == to_multiset(
        (name, 0, 0, 0) for name in TABLES
    )
    append_counts = ingest.append_archives_to_catalog(spark, empty_dir)
    assert to_multiset(append_counts) == to_multiset(
        (name, 0, 0, 0, 0) for name in TABLES
    )


def test_append_inserts_new_rows_exactly_once_after_interrupted_write(
    spark, small_dir, tmp_path
):
    records = support.reference_read_archives(small_dir)
    first_counts = collect_tuples(
        ingest.append_archives_to_catalog(spark, small_dir, str(tmp_path))
    )
    # Remove the _SUCCESS marker to simulate a job killed while writing the batch.
    (tmp_path / "units" / "batch=1" / "_SUCCESS").unlink()
    rerun_counts = collect_tuples(
        ingest.append_archives_to_catalog(spark, small_dir, str(tmp_path))
    )

    for name in TABLES:
        existing = {tuple(row.values()) for row in support.stored_rows(small_dir, name)}
        incoming = {record[1:] for record in records[name]}
        total = len(existing | incoming)
        expected = (name, len(existing), len(incoming), len(incoming - existing), total)
        assert expected in first_counts
        assert (
            expected if name == "units" else (name, total, len(incoming), 0, total)
        ) in rerun_counts
        assert to_multiset(
            ingest.dedup_rows(spark, str(tmp_path), name)
        ) == to_multiset(existing | incoming)


def test_append_accepts_ingested_tables_as_seed_but_not_as_target(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", archives=packed(ARCHIVES))
    ingested_dir = str(tmp_path / "ingested")
    ingest.ingest_archives(spark, data_dir, ingested_dir)
    with pytest.raises(ValueError, match="not written in batches"):
        ingest.append_archives_to_catalog(spark, data_dir, ingested_dir)
    counts = collect_tuples(
        ingest.append_archives_to_catalog(spark, data_dir, start_from=ingested_dir)
    )
    assert ("units", 1, 1, 0, 1) in counts
