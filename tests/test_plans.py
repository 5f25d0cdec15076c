"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.support import get_executed_plan, settings
from wreckon.plans import analyses, estimates, linkage, own_vehicle, statistics, tables


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        analyses.fatal_no_airbag_makes,
        analyses.licensed_hit_and_run,
        analyses.casualty_makes,
        analyses.alcohol_zip_codes,
        analyses.insured_severe_no_property,
        analyses.speeding_makes,
        own_vehicle.speeding_makes_by_offence_states,
        statistics.crashes_ranked_by_casualties,
        statistics.make_pairs_in_crashes,
        statistics.charge_terms,
        linkage.vin_near_matches,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_global_window(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_deduplication_filters_and_prunes_columns_before_shuffle(spark, small_dir):
    plan = get_executed_plan(analyses.male_fatality_crashes(spark, small_dir))
    assert shuffle_keys(plan)[-1] == [
        "crash_id",
        "prsn_gndr_id",
        "death_cnt",
        "_digest",
    ]
    assert "EqualTo(prsn_gndr_id,MALE)" in plan


def test_duplicate_insensitive_job_reads_only_required_columns(spark, small_dir):
    plan = get_executed_plan(analyses.fatal_no_airbag_makes(spark, small_dir))
    assert "ReadSchema: struct<crash_id:string,veh_make_id:string>" in plan
    assert "TakeOrderedAndProject(limit=5" in plan and "sha2" not in plan


def test_broadcast_semi_join_filters_rows_before_first_shuffle(spark, small_dir):
    plan = get_executed_plan(analyses.body_style_breakdown(spark, small_dir))
    assert re.search(
        r"Exchange .*_digest.*\n.*HashAggregate.*\n.*Broadcast.*LeftSemi", plan
    )


def test_top_states_and_colours_reuse_one_exchange(spark, small_dir):
    result_df = analyses.speeding_makes(spark, small_dir)
    result_df.collect()
    assert re.search(
        r"ReusedExchange \[veh_lic_state_id#\d+, veh_color_id",
        get_executed_plan(result_df),
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(statistics.top_makes_per_owner_zip(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*3, Partial", plan)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (own_vehicle.licensed_hit_and_run_vehicles, 1),
        (tables.typed_units, 1),
        (linkage.vin_near_matches, 3),
    ],
)
def test_number_of_shuffles(spark, small_dir, job, shuffles):
    assert len(shuffle_keys(get_executed_plan(job(spark, small_dir)))) == shuffles


def test_overall_estimate_reuses_per_make_sketches(spark, small_dir):
    result_df = estimates.approx_distinct_by_make(spark, small_dir)
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)
