"""Data skew tests: join output for one hot crash ID in a single file must be spread across tasks."""

import pyarrow.parquet as pq
import pytest

from tests.support import max_partition_share, settings, write_tables
from wreckon.plans import analyses, own_vehicle, tables
from wreckon.streaming.answers import stream_hit_and_run_matches

HOT_KEY = {"crash_id": "9", "unit_nbr": "1"}


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    damaged_unit = {
        "veh_dmag_scl_1_id": "LEVEL 7",
        "fin_resp_type_id": "PROOF OF LIABILITY INSURANCE",
    }
    driver = {"prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE"}
    victim = {"unit_nbr": "2", "prsn_injry_sev_id": "KILLED"}
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        units=[HOT_KEY | damaged_unit | {"ownr_zip": str(n)} for n in range(2000)],
        persons=[
            HOT_KEY | person | {"prsn_nbr": str(n)}
            for person in (driver, victim)
            for n in range(1000)
        ],
        damages=[HOT_KEY | {"damaged_property": f"NONE {n}"} for n in range(1000)],
        charges=[HOT_KEY | {"charge": f"HIT AND RUN {n}"} for n in range(1000)],
    )


@pytest.fixture(params=["10MB", "-1"])
def broadcasts_on_or_off(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        analyses.insured_severe_no_property,
        analyses.any_insurance_severe_no_property,
        analyses.no_property_damage_units,
        own_vehicle.casualty_counterparts,
    ],
)
def test_skewed_join_output_is_spread_across_partitions(
    spark, hot_dir, broadcasts_on_or_off, job
):
    assert max_partition_share(job(spark, hot_dir)) < 1 / 3


def test_unit_driver_table_write_is_spread_across_tasks(
    spark, hot_dir, broadcasts_on_or_off, tmp_path
):
    tables.unit_driver_table(spark, hot_dir, str(tmp_path))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*.parquet")
    ]
    assert 3 * max(rows_per_file) < sum(rows_per_file) == 2000 * 1000


def test_hot_key_streaming_state_is_spread_across_partitions(spark, hot_dir, tmp_path):
    stream_hit_and_run_matches(spark, hot_dir, str(tmp_path))
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "table").glob("*.parquet")
    ]
    assert 2 * max(rows_per_file) < sum(rows_per_file) == 1000
