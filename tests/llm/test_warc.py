"""Test that WARC archives round-trip and that only corrupt records are skipped on read."""

import gzip
import hashlib
import io
import random
from base64 import b32encode

import pytest

from tests.llm.support import assert_equals_sql, with_clashing_columns
from tests.support import as_if_huge, to_multiset, collect_tuples, write_files
from wreckon.llm import warc, warc_format
from wreckon.llm.warc_format import SalvageReader, build_page_record
from wreckon.operators.frames import create_literal_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(
    page_id: int, payload: bytes = b"<p>a page made up for the test</p>"
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    return build_page_record(
        "2024-01-01T00:00:00Z", page_id, "http://a.example/", digest, payload
    )


def salvage(content: bytes, limit: int = 1 << 20) -> tuple[list[int], list[tuple]]:
    segments = list(SalvageReader(io.BytesIO(content), limit).stretches())
    assert [0, *(s.end for s in segments)] == [
        *(s.start for s in segments),
        len(content),
    ]
    page_ids = [int(record.fields["page-id"]) for s in segments for record in s.records]
    return page_ids, [(s.start, s.end, s.problem) for s in segments if s.problem]


def round_trip(spark, tmp_path, rows):
    with_clashing_columns(create_literal_df(spark, rows, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    return warc.archived_pages(spark, str(tmp_path), str(tmp_path / "the archives"))


@pytest.mark.parametrize("stored", [bytes, gzip.decompress])
def test_truncation_at_any_offset_skips_only_the_truncated_record(stored):
    first, second, third = (stored(make_gzip_member(n)) for n in (1, 2, 3))
    for length in range(1, len(second)):
        page_ids, gaps = salvage(first + second[:length] + third)
        assert (page_ids, [gap[:2] for gap in gaps]) == (
            [1, 3],
            [(len(first), len(first) + length)],
        )
        assert salvage(first + second[:length])[0] == [1]


def test_corrupt_byte_in_gzip_member_does_not_affect_adjacent_members():
    for offset in range(10, len(make_gzip_member(2))):
        corrupted = bytearray(make_gzip_member(2))
        corrupted[offset] ^= 0xFF
        assert salvage(make_gzip_member(1) + corrupted + make_gzip_member(3))[0] == [
            1,
            3,
        ]


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/7.7", "no version line"),
        (b"WARC-Date", b"WARC-Dote", "bad header"),
        (b"Length: ", b"Length: 1", "bad length"),
        (b"Length: ", b"Length: -", "bad length"),
        (b"Length: ", b"Length: 99999999", "too large"),
        (b"made up", b"made on", "wrong digest"),
    ],
)
def test_reports_reason_for_each_validation_failure(old, new, problem):
    uncompressed = gzip.decompress(make_gzip_member(2)).replace(old, new)
    for corrupted in (uncompressed, gzip.compress(uncompressed)):
        assert salvage(corrupted + make_gzip_member(3)) == (
            [3],
            [(0, len(corrupted), problem)],
        )


def test_garbage_containing_magic_bytes_is_reported_as_one_gap(monkeypatch):
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", 16)
    monkeypatch.setattr(warc_format, "WINDOW_BYTES", 50)
    for size in range(40):
        garbage = b"?\x1f\x8b\x08WARC/1.0\r\n" + random.Random(size).randbytes(size)
        content = (
            garbage
            + gzip.decompress(make_gzip_member(1))
            + garbage
            + make_gzip_member(2)
        )
        page_ids, gaps = salvage(content)
        assert (page_ids, [end - start for start, end, _ in gaps]) == (
            [1, 2],
            [len(garbage)] * 2,
        )


def test_handles_third_party_nested_oversized_and_empty_input():
    digest = b32encode(hashlib.sha1(b"hello").digest())
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date:\r\n 2024\r\n"
        b"Page-ID: 7\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    ) % digest
    assert salvage(gzip.compress(third_party_record * 2)) == ([7, 7], [])
    assert salvage(
        gzip.decompress(make_gzip_member(1, third_party_record + make_gzip_member(2)))
    ) == ([1], [])
    assert salvage(make_gzip_member(1, bytes(5000)) + make_gzip_member(2), limit=2000)[
        0
    ] == [2]
    assert salvage(b"") == ([], [])


def test_byte_range_reads_match_full_scan(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_HEADER_BYTES", 600)
    rng = random.Random(0)
    chunks = [
        make_gzip_member(1),
        make_gzip_member(2)[:99],
        gzip.decompress(make_gzip_member(3, make_gzip_member(4) * 2)),
        b"junk" * 900,
    ]
    reader = SalvageReader(
        io.BytesIO(content := b"".join(rng.choices(chunks, k=60))), 1500
    )
    for size in (97, 1000, 5000):
        starts = range(0, len(content), size)
        segments = [
            segment
            for start in starts
            for segment in reader.stretches(start, start + size)
        ]
        assert segments == list(reader.stretches())


@pytest.mark.parametrize("range_bytes", [100, 10_000])
def test_read_archives_returns_records_and_quarantined_gaps(
    spark, tmp_path, range_bytes
):
    files = {
        "a.warc.gz": make_gzip_member(1)
        + make_gzip_member(2)[:50]
        + make_gzip_member(3),
        "deep/b.warc": b"junk",
    }
    entries = warc.read_archives(
        spark, write_files(tmp_path, files), range_bytes=range_bytes
    )
    assert sorted(row.fields["page-id"] for row in warc.records(entries).collect()) == [
        "1",
        "3",
    ]
    gaps = warc.quarantined_gaps(entries).select("offset", "length")
    assert to_multiset(gaps) == to_multiset([(len(make_gzip_member(1)), 50), (0, 4)])


def test_revisits_and_edge_case_pages_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (9, large_html, 4),
        (4, large_html, None),
        (4, large_html, None),
        (None, large_html, None),
    ]
    pages += [
        (1, small_html, None),
        (2, small_html, None),
        (3, None, None),
        (5, "", None),
    ]
    pages += [
        (6, "\r\n\r\nWARC/1.1\r\n" * 300_000, None),
        *((n, large_html, 4) for n in range(10, 40)),
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: revisit é"]
    rows = [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(pages)]
    expected = [
        (
            n,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for n, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    with as_if_huge(spark):
        assert to_multiset(round_trip(spark, tmp_path, rows)) == to_multiset(expected)


def test_empty_table_round_trips_and_non_empty_output_dir_raises(spark, tmp_path):
    assert collect_tuples(round_trip(spark, tmp_path, [])) == []
    with pytest.raises(FileExistsError):
        warc.write_archives(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_sample_pages_match_reference_sql(spark, medium_dir):
    result = warc.archived_pages(spark, medium_dir)
    assert_equals_sql(result, medium_dir, warc.ARCHIVED_PAGES_SQL)
