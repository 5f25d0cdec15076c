"""Tests that streaming results match batch results across restarts and micro-batch replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests import support
from tests.support import append_rows, to_multiset, collect_tuples, run_sql, stored_rows
from wreckon import workspace
from wreckon.operators.frames import create_literal_df
from wreckon.plans import analyses_sql, drilldowns, revisions_sql
from wreckon.schema import TABLES
from wreckon.sources import archives
from wreckon.sources.batches import BatchTable
from wreckon.streaming import answers, answers_sql, ingest, runner, upserts
from wreckon.streaming.lookup import CrashLookup


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with support.settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a failure just after writing the batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    "job, arriving, statement",
    [
        (
            answers.stream_male_fatality_alerts,
            ["persons"],
            analyses_sql.MALE_FATALITY_CRASHES,
        ),
        (answers.stream_casualty_makes, ["units"], answers_sql.CASUALTY_RANKING),
        (
            answers.stream_daily_revisions,
            ["unit_revisions"],
            answers_sql.DAILY_REVISIONS,
        ),
        (
            answers.stream_alcohol_zip_counts,
            ["units"],
            analyses_sql.ALCOHOL_PAIRS_BY_ZIP,
        ),
        (
            answers.stream_hit_and_run_matches,
            ["persons", "charges"],
            analyses_sql.LICENSED_HIT_AND_RUN,
        ),
        (
            ingest.stream_latest_units,
            ["unit_revisions"],
            revisions_sql.LATEST_REVISIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, arriving, statement
):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    if "persons" not in arriving:
        append_rows(data_dir, "persons", stored_rows(awkward_dir, "persons"))
    for name in arriving:
        append_rows(data_dir, name, stored_rows(awkward_dir, name)[::2])
    job(spark, data_dir, str(output_dir))

    for name in arriving:
        rows = stored_rows(awkward_dir, name)
        append_rows(data_dir, name, rows[1::2] + rows[::6])
    expected = to_multiset(run_sql(awkward_dir, statement).fetchall())
    assert to_multiset(job(spark, data_dir, str(output_dir))) == expected

    delete_last_commit(output_dir)
    assert to_multiset(job(spark, data_dir, str(output_dir))) == expected


def test_alert_triggers_on_third_fatality_and_updates_count(spark, tmp_path):
    def append_and_run(*unit_numbers: str) -> list[tuple]:
        fatality = {"crash_id": None, "prsn_gndr_id": "MALE", "death_cnt": "1"}
        append_rows(
            tmp_path,
            "persons",
            [fatality | {"unit_nbr": unit} for unit in unit_numbers],
        )
        return collect_tuples(
            answers.stream_male_fatality_alerts(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        )

    assert append_and_run("1", "2", "2") == []
    assert append_and_run("1", "3") == [(None, 3)]
    assert append_and_run("4") == [(None, 4)]
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_DEFAULTS)


def test_watch_mode_processes_new_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    append_rows(
        tmp_path,
        "units",
        [{"veh_make_id": "A", "tot_injry_cnt": "1", "death_cnt": "0"}],
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (output_dir / "checkpoint" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = answers.stream_casualty_makes
        future = pool.submit(
            job, spark, str(tmp_path), str(output_dir), watch="1 second"
        )
        try:
            wait_for_batch(0)
            append_rows(tmp_path / "outbox", "units", [{"veh_make_id": "A"}])
            (staged_file,) = tmp_path.glob("outbox/*/*")
            staged_file.rename(tmp_path / "units.parquet" / staged_file.name)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(future.result()) == [(1, "A", 2, 1.0)]


def test_stream_rejects_existing_table_without_checkpoint(spark, small_dir, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(ValueError, match="no checkpoint"):
        ingest.stream_latest_units(spark, small_dir, str(tmp_path))


def test_late_revision_updates_daily_aggregate(spark, tmp_path):
    def append_and_run(revision_id: int, received_at: datetime) -> list[tuple]:
        timestamps = {
            "filed_at": datetime(2024, 1, 1, 23, 59),
            "received_at": received_at,
        }
        append_rows(
            tmp_path, "unit_revisions", [{"revision_id": revision_id} | timestamps]
        )
        return collect_tuples(
            answers.stream_daily_revisions(spark, str(tmp_path), str(tmp_path / "out"))
        )

    assert append_and_run(1, datetime(2024, 1, 2)) == [(date(2024, 1, 1), 1, 0, 60)]
    assert append_and_run(2, datetime(2024, 1, 31, 23, 59)) == [
        (date(2024, 1, 1), 2, 1, 30 * 86_400)
    ]


def test_archives_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    archive_files = [
        (row["archive_path"], row["zip_bytes"])
        for row in stored_rows(awkward_dir, "archives")
    ]
    input_dir = tmp_path / "archives"
    output_dir = tmp_path / "out"
    support.write_files(input_dir, dict(archive_files[:3]))
    ingest.stream_archive_ingest(spark, str(tmp_path), str(output_dir))
    delete_last_commit(output_dir)
    # Add a synthetic corrupt archive with a much older modification time than the others.
    support.write_files(
        input_dir, dict(archive_files[3:]) | {"broken.zip": b"not an archive"}
    )
    os.utime(input_dir / "broken.zip", (1, 1))
    counts = collect_tuples(
        ingest.stream_archive_ingest(spark, str(tmp_path), str(output_dir))
    )

    for name, records in support.reference_read_archives(awkward_dir).items():
        distinct_rows = {record[1:] for record in records}
        assert to_multiset(
            spark.read.parquet(str(output_dir / name)).drop("batch")
        ) == to_multiset(distinct_rows)
        assert (
            name,
            len(distinct_rows),
            len({row[0] for row in distinct_rows} - {None}),
        ) in counts
    rejects_df = spark.read.parquet(str(output_dir / archives.REJECTS)).drop("batch")
    assert collect_tuples(rejects_df) == [("broken.zip", "unreadable")]

    downstream_df = answers.stream_casualty_makes(spark, str(output_dir)).drop("place")
    assert to_multiset(downstream_df) == to_multiset(
        drilldowns.casualties_per_make(spark, str(output_dir))
    )


def test_empty_input_dir_produces_six_empty_tables(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    counts_df = ingest.stream_archive_ingest(spark, str(tmp_path))
    assert to_multiset(counts_df) == to_multiset((name, 0, 0) for name in TABLES)


def test_read_does_not_require_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    schema = "key string, value int"
    table = upserts.UpsertTable(
        BatchTable(spark, str(tmp_path), StructType.fromDDL(schema)), ["key"]
    )
    for batch_id, keys in [(0, "ab"), (1, "bc"), (2, "c"), (2, "c"), (3, "d")]:
        table.upsert(
            create_literal_df(spark, [(key, batch_id) for key in keys], schema),
            batch_id,
        )
    assert to_multiset(table.read(as_of=1)) == to_multiset(
        [("a", 0), ("b", 1), ("c", 1)]
    )
    for expired_file in tmp_path.glob("batch=[01]/*"):
        expired_file.unlink()
    assert to_multiset(table.read()) == to_multiset(
        [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
    )


def test_lookup_join_prunes_files_by_crash_id(spark, tmp_path, monkeypatch):
    def make_crashes_df(*crash_ids: str | None):
        return create_literal_df(
            spark, [(crash_id,) for crash_id in crash_ids], "crash_id string"
        )

    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    lookup = CrashLookup(
        make_crashes_df("15000001", "15000002", "15100001", "15200001", "9", "", None)
    )
    assert to_multiset(lookup.join(make_crashes_df("9", "", "8", None))) == to_multiset(
        [("9",), ("",)]
    )
    assert lookup.join(make_crashes_df()).isEmpty()

    # Deliberately corrupt the other partitions so that reading any of them fails.
    files = tmp_path.rglob("*.parquet")
    other_files = [file for file in files if b"15000001" not in file.read_bytes()]
    assert len(other_files) == len(["151", "152", "short numbers", "null"])
    for file in other_files:
        file.write_bytes(b"")
    assert collect_tuples(lookup.join(make_crashes_df("15000002", "15000003"))) == [
        ("15000002",)
    ]
