"""Tests that full-table deduplication compares only candidate duplicates and loses no data."""

import hashlib

import pytest

from tests.support import (
    as_if_huge,
    to_multiset,
    collect_tuples,
    get_metric_values,
    shuffled_bytes,
    steps_of_writes,
    write_tables,
)
from wreckon.operators.frames import create_literal_df
from wreckon.operators.repeats import deduplicate_stored
from wreckon.plans import cleaning, report, tables
from wreckon.sources.catalog import Catalog

CRASH_COUNT = 1000
REMARK_BYTES = 8000


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    keys = [{"crash_id": str(n), "unit_nbr": "1"} for n in range(CRASH_COUNT)]
    # The remarks are synthetic padding to increase the row size.
    remarks = [
        hashlib.shake_128(b"%d" % n).hexdigest(REMARK_BYTES // 2)
        for n in range(CRASH_COUNT)
    ]
    units = [
        key | {"veh_make_id": "FORD", "veh_transp_dest": r}
        for key, r in zip(keys, remarks)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        units=[*units[:-1], units[0], units[-1] | {"veh_make_id": "ford"}],
        endorsements=[key | {"drvr_lic_endors_id": "NONE"} for key in [*keys, keys[0]]],
    )


@pytest.mark.parametrize("ids", [[], ["a"]])
def test_deduplication_keeps_distinct_rows_with_colliding_hashes(spark, ids):
    similar_rows = [(None, "x"), ("x", None), ("x", "y"), (None, None)]
    rows = [*similar_rows, *similar_rows, *((str(n), "z") for n in range(300))]
    df = create_literal_df(spark, rows, "a string, `b.c` string")
    with as_if_huge(spark):
        assert to_multiset(deduplicate_stored(df, ids=ids)) == to_multiset(set(rows))
        assert to_multiset(deduplicate_stored(df, ["a"], ids)) == to_multiset(
            row[:1] for row in set(rows)
        )


def test_deduplication_does_not_require_unit_number_column(spark, wide_dir, tmp_path):
    spark.read.parquet(f"{wide_dir}/units.parquet").drop("unit_nbr").write.parquet(
        f"{tmp_path}/u"
    )
    catalog = Catalog.from_locations(spark, {"units": f"{tmp_path}/u"})
    assert catalog.all_rows("units", "crash_id").count() == CRASH_COUNT


def test_cleaning_does_not_shuffle_clean_records(spark, wide_dir):
    with steps_of_writes(spark) as plan_nodes:
        counts_df = cleaning.clean_crash_tables(spark, wide_dir).filter("raw_rows > 0")
    assert collect_tuples(counts_df) == [
        ("units", CRASH_COUNT + 1, 1, 1, 0, CRASH_COUNT),
        ("endorsements", CRASH_COUNT + 1, 0, 1, 0, CRASH_COUNT),
    ]
    assert shuffled_bytes(plan_nodes) < CRASH_COUNT * REMARK_BYTES / 4


def test_summary_holds_only_candidate_duplicates_in_memory(spark, wide_dir):
    with steps_of_writes(spark) as plan_nodes:
        summary_df = tables.crash_summary(spark, wide_dir)
    assert to_multiset(summary_df.select("unit_rows", "endorsement_rows")) == {
        (1, 1): CRASH_COUNT
    }
    endorsement_nodes = [
        node for node in plan_nodes if "drvr_lic_endors_id" in node.simpleString(100)
    ]
    assert (
        max(get_metric_values(endorsement_nodes, "HashAggregate", "numOutputRows"))
        < CRASH_COUNT / 10
    )


def test_refresh_does_not_shuffle_existing_records(spark, wide_dir, tmp_path):
    with steps_of_writes(spark) as plan_nodes:
        report.refresh_crash_report(spark, wide_dir, str(tmp_path))
    existing_df = spark.read.parquet(f"{wide_dir}/units.parquet")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/tables/units")) == to_multiset(
        set(collect_tuples(existing_df))
    )
    assert shuffled_bytes(plan_nodes) < CRASH_COUNT * REMARK_BYTES / 4
