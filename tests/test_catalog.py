"""Tests for table loading and for jobs that write their own output tables."""

import json
import math
import random

import pyarrow.parquet as pq
import pytest

from tests import support
from tests.support import (
    to_multiset,
    collect_tuples,
    run_sql,
    stored_rows,
    write_files,
    write_tables,
)
from wreckon import Catalog
from wreckon.operators.frames import create_literal_df
from wreckon.plans import analyses, ingest, quality, revisions, revisions_sql, tables
from wreckon.schema import COLUMNS, TABLES
from wreckon.sources.change_log import ChangeLog


def test_missing_table_error_includes_table_name(spark, small_dir, tmp_path):
    locations = {
        name: f"{small_dir}/{name}.parquet" for name in TABLES if name != "damages"
    }
    for source in (locations, locations | {"damages": str(tmp_path / "gone")}):
        with pytest.raises(FileNotFoundError, match="Table damages"):
            ingest.load_crash_catalog(spark, source)
    with pytest.raises(FileNotFoundError, match="Table units"):
        analyses.two_wheelers(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_files(tmp_path, {"charges.csv": "CRASH_ID,NOTE\n1,x\n"})
    with pytest.raises(ValueError, match="charges lacks the columns charge"):
        Catalog.from_folder(spark, str(tmp_path)).rows("charges")


def test_csv_values_stay_strings_and_deduplication_includes_extra_columns(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {"c.csv": "CRASH_ID,CHARGE,A.B,C,D,E\n01,NA,1,,,\n01,NA,1,,,\n01,NA,,1,,\n"},
    )
    catalog = Catalog.from_locations(spark, {"charges": str(tmp_path / "c.csv")})
    assert (
        collect_tuples(catalog.rows("charges", "crash_id", "charge"))
        == [("01", "NA")] * 2
    )


def test_csv_schemas_are_merged_across_files(spark, tmp_path):
    files = {
        "1.csv": "CRASH_ID,CHARGE\n1,A\n",
        "2.csv": "charge,Note,crash_id\nB,x,2\n",
    }
    write_files(tmp_path / "charges.csv", files)
    charges_df = Catalog.from_folder(spark, str(tmp_path)).rows("charges")
    expected = [("1", "A", None), ("2", "B", "x")]
    assert to_multiset(charges_df.select("crash_id", "charge", "note")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("partitions", [[], ["batch"]])
def test_deduplication_includes_user_defined_batch_column(spark, tmp_path, partitions):
    rows = [("1", "GATE", "0"), ("1", "GATE", "1")]
    df = create_literal_df(
        spark, rows, "crash_id string, damaged_property string, batch string"
    )
    df.write.partitionBy(*partitions).parquet(str(tmp_path / "damages"))
    assert to_multiset(
        ingest.dedup_rows(spark, str(tmp_path), "damages")
    ) == to_multiset(rows)


def test_catalog_load_is_idempotent(spark, awkward_dir, tmp_path):
    first_load_df = ingest.load_crash_catalog(spark, awkward_dir, str(tmp_path))
    expected = [
        (name, row_count, row_count, crashes)
        for name, _, row_count, crashes in first_load_df.collect()
    ]
    assert to_multiset(ingest.load_crash_catalog(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_previews_contain_distinct_complete_rows(spark, awkward_dir, empty_dir):
    previews = collect_tuples(ingest.preview_tables(spark, awkward_dir))
    for name in TABLES:
        preview = {
            position: row_json
            for table, position, row_json in previews
            if table == name
        }
        assert sorted(preview) == [1, 2, 3, 4, 5] and len(set(preview.values())) == 5
        assert all(
            json.loads(row_json) in stored_rows(awkward_dir, name)
            for row_json in preview.values()
        )
    assert ingest.preview_tables(spark, empty_dir).isEmpty()


def test_orphan_rows_are_quarantined_with_status(spark, tmp_path):
    keys = [("1", "1"), (None, "1"), ("3", None), ("1", None), ("2", "1")]
    rows = [{"crash_id": crash_id, "unit_nbr": unit_nbr} for crash_id, unit_nbr in keys]
    input_dir = write_tables(
        tmp_path / "data", units=[rows[0], {"crash_id": "2"}], charges=rows * 2
    )
    quality.orphan_rows_audit(spark, input_dir, str(tmp_path))
    orphans_df = spark.read.parquet(str(tmp_path / "charges"))
    statuses = ["null_crash", "unknown_crash", "null_unit", "unknown_unit"]
    assert orphans_df.columns == [*COLUMNS["charges"], "status"]
    assert to_multiset(
        orphans_df.select("crash_id", "unit_nbr", "status")
    ) == to_multiset((*key, status) for key, status in zip(keys[1:], statuses))


def test_sample_is_deterministic_ten_percent_of_whole_crashes(
    spark, medium_dir, tmp_path
):
    summary = tables.sample_whole_crashes(spark, medium_dir, str(tmp_path)).collect()
    sampled_ids = {row.crash_id for row in summary}
    population = set()
    for position, name in enumerate(TABLES, 1):
        rows = {tuple(row.values()) for row in stored_rows(medium_dir, name)}
        population |= {row[0] for row in rows} - {None}
        sampled_rows = [row for row in rows if row[0] in sampled_ids]
        assert to_multiset(spark.read.parquet(str(tmp_path / name))) == to_multiset(
            sampled_rows
        )
        rows_per_crash = to_multiset(row[:1] for row in sampled_rows)
        assert all(row[position] == rows_per_crash[row[:1]] for row in summary)

    ids = sorted(population)
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert abs(
            len(sampled_ids.intersection(subset)) - len(subset) / 10
        ) <= 1.5 * math.sqrt(len(subset))
    with support.as_if_huge(spark):
        assert to_multiset(
            tables.sample_whole_crashes(spark, medium_dir)
        ) == to_multiset(summary)


def test_revision_merge_is_independent_of_batching(spark, awkward_dir, tmp_path):
    feed = stored_rows(awkward_dir, "unit_revisions")
    random.Random(0).shuffle(feed)
    units = stored_rows(awkward_dir, "units")
    output_dir = tmp_path / "out"
    for run, batch in enumerate([feed[::2], feed[1::2], feed[::3]]):
        input_dir = write_tables(tmp_path / str(run), units=units, unit_revisions=batch)
        # Use dummy bytes to simulate a partial file left by a run killed mid-write.
        write_files(
            output_dir / "changes" / f"slot_0{run}", {"part-0.parquet": b"half written"}
        )
        merged_df = revisions.merge_unit_revisions(spark, input_dir, str(output_dir))

    assert to_multiset(merged_df) == to_multiset(
        run_sql(awkward_dir, revisions_sql.MERGE_UNIT_REVISIONS).fetchall()
    )
    null_key_revision_ids = {
        row["revision_id"] for row in feed if None in (row["crash_id"], row["unit_nbr"])
    }
    assert to_multiset(
        spark.read.parquet(str(output_dir / "set_aside")).select("revision_id")
    ) == to_multiset(zip(null_key_revision_ids))


def test_incremental_merge_writes_only_newer_revisions(spark, tmp_path):
    def make_revision(revision_id: int, crash_id: str) -> dict:
        return {"revision_id": revision_id, "crash_id": crash_id, "unit_nbr": "1"}

    units = [{"crash_id": str(n), "unit_nbr": "1"} for n in range(50)]
    output_dir = tmp_path / "out"
    feeds = [
        [make_revision(5, "1"), make_revision(6, "2")],
        [make_revision(4, "1"), make_revision(7, "2")],
    ]
    rows_written, seen_files = [], set()
    for run, feed in enumerate([*feeds, feeds[1]]):
        input_dir = write_tables(tmp_path / str(run), units=units, unit_revisions=feed)
        merged_df = revisions.merge_unit_revisions(spark, input_dir, str(output_dir))
        new_files = set(output_dir.rglob("*.parquet")) - seen_files
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
        seen_files |= new_files
    assert rows_written == [52, 1, 0]
    assert to_multiset(merged_df.select("revision_id")) == to_multiset(
        [(5,), (7,)] + [(None,)] * 48
    )


def test_superseded_rows_expire_as_change_log_rotates(spark, tmp_path):
    empty_df = create_literal_df(spark, [], "key string, version int")
    log = ChangeLog(
        spark, str(tmp_path), empty_df.schema, ["key"], ["version"], cycle=2
    )
    for version in range(6):
        log.add(
            create_literal_df(
                spark, [("busy", version), ("calm", 0)], empty_df.schema.toDDL()
            )
        )
    assert to_multiset(log.read()) == to_multiset([("busy", 5), ("calm", 0)])
    stored_df = (
        spark.read.parquet(f"{tmp_path}/*").filter("key = 'busy'").select("version")
    )
    assert to_multiset(stored_df) == to_multiset(zip([2, 3, 4, 5]))
