"""Per-unit analyses and statistics, checked against hand-computed results for three synthetic crashes.

In crash 1 a drunk Ford driver dies and a woman on a Honda motorcycle is badly hurt. In crash 2 a
speeding Ford driver hits a Kia and flees. In crash 3 a rider falls alone, possibly drunk.
"""

from functools import partial

import pytest

from tests.support import to_multiset, write_tables
from wreckon.plans import own_vehicle, statistics

DRUNK = "IMPAIRED - ALCOHOL"
FAST = "SPEED"
LICENCE = "DRIVER LICENSE"
FIRED, IDLE = "DEPLOYED, DASH", "NOT DEPLOYED"

TABLES = {
    "units": (
        """crash_id unit_nbr veh_make_id veh_body_styl_id veh_lic_state_id veh_color_id ownr_zip
        veh_dmag_scl_1_id tot_injry_cnt death_cnt contrib_factr_1_id contrib_factr_p1_id""",
        ("1", "1", "FORD", "VAN", "TX", "RED", "7", "LEVEL 7", "0", "1", DRUNK, FAST),
        (
            "1",
            "2",
            "HONDA",
            "MOTORCYCLE",
            "TX",
            "RED",
            "7",
            "LEVEL 5",
            "1",
            "0",
            "None ",
            "NA",
        ),
        ("2", "1", "FORD", "VAN", "TX", "BLUE", "7", "LEVEL 7", "0", "0", FAST, None),
        (
            "2",
            "2",
            "KIA",
            "VAN",
            "OK",
            "RED",
            None,
            "NO DAMAGE",
            "1",
            "NA",
            "NONE",
            None,
        ),
        (
            "3",
            "1",
            "HONDA",
            "MOTORCYCLE",
            "OK",
            "NA",
            "8",
            "LEVEL 6",
            "NA",
            "0",
            "NA",
            DRUNK,
        ),
    ),
    "persons": (
        """crash_id unit_nbr prsn_gndr_id prsn_age prsn_ethnicity_id drvr_lic_state_id drvr_zip
        drvr_lic_type_id prsn_injry_sev_id death_cnt prsn_airbag_id prsn_bac_test_rslt""",
        (
            "1",
            "1",
            "MALE",
            "25",
            "B",
            "TX",
            "11111-0000",
            LICENCE,
            "KILLED",
            "1",
            IDLE,
            "0.2",
        ),
        (
            "1",
            "2",
            "FEMALE",
            "29",
            "A",
            "TX",
            "22222",
            LICENCE,
            "SERIOUS",
            "0",
            "NA",
            "0.0",
        ),
        (
            "2",
            "1",
            "MALE",
            "21",
            "B",
            "TX",
            "11111",
            LICENCE,
            "UNHURT",
            "0",
            FIRED,
            "0.08",
        ),
        ("2", "2", None, "60", "A", "OK", "UNKNOWN", LICENCE, "MINOR", "0", IDLE, None),
        (
            "3",
            "1",
            "MALE",
            "40",
            "B",
            "OK",
            "22222",
            "UNLICENSED",
            "SERIOUS",
            "0",
            None,
            "0.1",
        ),
    ),
    "charges": (
        "crash_id unit_nbr charge",
        ("2", "1", "Hit and run"),
        ("2", "1", "speeding, wet road"),
        ("3", "1", "SPEEDING ON WET ROAD"),
        ("3", "1", None),
    ),
    "damages": (
        "crash_id damaged_property",
        ("1", "FENCE"),
        ("1", "NONE"),
        ("2", "no damage"),
    ),
    "endorsements": (
        "crash_id unit_nbr drvr_lic_endors_id",
        ("1", "1", "TANK"),
        ("2", "1", "TANK"),
    ),
    "restrictions": ("crash_id unit_nbr drvr_lic_restric_id", ("2", "2", "LENSES")),
}
COMMON_VALUES = {"prsn_type_id": "DRIVER", "fin_resp_type_id": "INSURANCE BINDER"}

EXPECTED = {
    own_vehicle.booked_two_wheelers: [("3", "1", 2)],
    own_vehicle.fatal_no_airbag_own_makes: [(1, "FORD", 1)],
    own_vehicle.licensed_hit_and_run_vehicles: [("2", "1", False, True)],
    own_vehicle.states_by_crashes_without_females: [(1, "OK", 2), (2, "TX", 1)],
    own_vehicle.own_vehicle_ethnicity_by_body_style: [
        ("VAN", "B", 2, 2 / 3),
        ("MOTORCYCLE", "A", 1, 0.5),
    ],
    own_vehicle.alcohol_crashes_by_driver_zip: [(1, "11111", 2, 1), (2, "22222", 2, 1)],
    own_vehicle.insured_severe_crashes_without_damage: [("2", 1, 1), ("3", 1, 0)],
    own_vehicle.speeding_makes_by_offence_states: [(1, "FORD", 1)],
    own_vehicle.casualty_counterparts: [
        ("1", "1", "DRIVER", "KILLED", "1", "1", "2", "HONDA", "MOTORCYCLE", "0"),
        ("1", "2", "DRIVER", "SERIOUS", "0", "1", "1", "FORD", "VAN", "1"),
    ],
    statistics.top_makes_per_owner_zip: [
        ("7", 1, "FORD", 2),
        ("7", 2, "HONDA", 1),
        ("8", 1, "HONDA", 1),
    ],
    statistics.crashes_ranked_by_casualties: [
        (1, "1", 2.0),
        (2, "2", 0.0),
        (3, "3", None),
    ],
    statistics.contributing_factor_ranking: [
        (1, DRUNK, 2, 1, 0.5),
        (2, FAST, 2, 1, 0.5),
        (3, "None ", 1, 1, 1.0),
    ],
    partial(statistics.frequent_factor_sets, min_crashes=2): [
        (DRUNK, 1, 2, 2 / 3),
        (FAST, 1, 2, 2 / 3),
    ],
    statistics.make_pairs_in_crashes: [
        ("FORD", "HONDA", 1, 3 / 4),
        ("FORD", "KIA", 1, 3 / 2),
    ],
    statistics.charge_terms: [
        ("SPEEDING", 1, 2, 2, 1),
        ("WET", 1, 2, 2, 1),
        ("ROAD", 1, 2, 2, 1),
        ("WET ROAD", 2, 2, 2, 1),
    ],
    statistics.licence_condition_outcomes: [
        ("endorsement", "TANK", 2, 1, 1),
        ("restriction", "LENSES", 1, 0, 0),
    ],
    statistics.airbag_fatality_by_damage: [(7, 1, 0.0, 1, 1.0), (0, 0, None, 1, 0.0)],
    statistics.unrecorded_alcohol_by_state: [("TX", 2, 1, 0.5), ("OK", 1, 1, 1.0)],
    statistics.fault_ratio_by_age: [(20, 2, 1, 2.0), (60, 0, 1, 0.0)],
}


@pytest.fixture(scope="module")
def three_crashes(tmp_path_factory):
    """Write every row twice, since duplicates must not affect the results."""
    tables = {
        name: [
            COMMON_VALUES | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        * 2
        for name, (columns, *rows) in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("three"), **tables)


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(spark, three_crashes, job):
    assert to_multiset(job(spark, three_crashes)) == to_multiset(EXPECTED[job])


def test_cube_subtotals_by_make_and_grand_total(spark, three_crashes):
    cube_df = statistics.casualty_cube(spark, three_crashes).filter(
        "rolled_up IN (3, 7)"
    )
    by_make = [(3, "FORD", 2, 2, 1.0), (3, "HONDA", 2, 2, 1.0), (3, "KIA", 1, 1, None)]
    grand_total = (7, None, 5, 3, 2.0)
    assert to_multiset(
        cube_df.drop("veh_body_styl_id", "veh_lic_state_id")
    ) == to_multiset([*by_make, grand_total])
