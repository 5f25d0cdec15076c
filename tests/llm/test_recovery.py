"""Test that operators recover from lost shuffle output and report data lost to corruption."""

import hashlib

import pytest

from tests.support import as_if_huge, to_multiset, collect_tuples
from wreckon.llm import chat, licenses, near_duplicates, top_k, url_filter, warc
from wreckon.llm.tables import read_table
from wreckon.llm.warc_format import build_page_record


def conversation_digests(spark, folder):
    return chat.compute_audit_digests(
        chat.format_conversations(read_table(spark, folder, "conversations"))
    )


@pytest.mark.parametrize(
    "job",
    [
        conversation_digests,
        licenses.license_labels,
        near_duplicates.near_duplicate_groups,
        top_k.nearest_embeddings,
        url_filter.url_verdicts,
        warc.archived_pages,
    ],
)
def test_recomputes_result_after_shuffle_output_loss(spark, small_dir, job):
    with as_if_huge(spark):
        result = job(spark, small_dir)
        expected = to_multiset(result)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert expected and to_multiset(result) == expected


def make_gzip_member(
    page_id: int, payload: bytes, original_id: int | None = None
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    body = b"" if original_id else payload
    url = f"http://example.org/{page_id}"
    return build_page_record(
        "2024-01-01T00:00:00Z", page_id, url, digest, body, original_id
    )


def test_quarantines_corrupt_range_and_restores_later_pages(spark, tmp_path, caplog):
    # The pages and the corruption are synthetic.
    first = make_gzip_member(1, b"kept")
    truncated = make_gzip_member(2, b"lost")[:40]
    remaining = (
        make_gzip_member(3, b"kept", 1)
        + make_gzip_member(4, b"lost", 2)
        + make_gzip_member(5, b"")
        + first
    )
    archive = tmp_path / "pages.warc.gz"
    quarantine_dir = str(tmp_path / "gaps")
    archive.write_bytes(first + truncated + remaining)

    pages = warc.restore_pages(warc.read_archives(spark, str(archive)), quarantine_dir)
    assert all(
        row.url == f"http://example.org/{row.page_id}" for row in pages.collect()
    )
    assert collect_tuples(pages.drop("url").orderBy("page_id")) == [
        (1, "response", None, b"kept"),
        (1, "response", None, b"kept"),
        (3, "revisit", 1, b"kept"),
        (4, "revisit", None, None),
        (5, "response", None, b""),
    ]
    assert collect_tuples(
        spark.read.parquet(quarantine_dir).select("offset", "length")
    ) == [(len(first), 40)]
    assert f"Quarantined 40 bytes at {len(first)}" in caplog.text


def test_valid_archive_writes_no_quarantine_output(spark, tmp_path):
    (tmp_path / "pages.warc.gz").write_bytes(make_gzip_member(1, b"kept"))
    pages = warc.restore_pages(
        warc.read_archives(spark, str(tmp_path)), str(tmp_path / "gaps")
    )
    assert pages.count() == 1 and not (tmp_path / "gaps").exists()
