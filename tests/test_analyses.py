"""Test the analyses on a small crash dataset with hand-computed expected results."""

import csv

import pytest

from tests.support import collect_tuples, write_tables
from wreckon.plans import analyses, drilldowns, report

PROOF = "PROOF OF LIABILITY INSURANCE"
BINDER = "INSURANCE BINDER"

UNITS = f"""\
crash_id,unit_nbr,veh_lic_state_id,veh_color_id,veh_make_id,veh_body_styl_id,fin_resp_type_id,\
veh_dmag_scl_1_id,veh_dmag_scl_2_id,contrib_factr_1_id,contrib_factr_2_id,tot_injry_cnt,death_cnt
1,1,QK,INK,F,PICKUP,{PROOF},LEVEL 5,NA,IMPAIRED - ALCOHOL,,5,1
1,2,QK,WHT,NA,"CAR, SEDAN",{PROOF},,LEVEL 7 WRECKED,,IMPAIRED - ALCOHOL,9,1
1,3,98,INK,A,PICKUP,NA,LEVEL 6,NA,NONE,NA,4,1
2,1,NA,98,H,MOTORCYCLE,{BINDER},LEVEL 6,NA,NONE,NA,2,1
2,1,NA,98,H,MOTORCYCLE,{BINDER},LEVEL 6,NA,NONE,NA,2,1
2,2,,INK,D,POLICE MOTORCYCLE,{PROOF},LEVEL 4,NA,NONE,NA,2,1
3,1,QK,NA,N,OTHER  (EXPLAIN IN NARRATIVE),NA,NA,NA,IMPAIRED - ALCOHOL,NA,1,0
3,2,JK,WHT,T,UNKNOWN,NA,NA,NA,NONE,NA,8,"""

PERSONS = """\
crash_id,unit_nbr,prsn_type_id,prsn_gndr_id,prsn_ethnicity_id,prsn_airbag_id,death_cnt,\
drvr_lic_type_id,drvr_lic_state_id,drvr_zip
1,1,DRIVER,MALE,GROUP B,NOT DEPLOYED,1,DRIVER LICENSE,QK,01234
1,2,DRIVER,MALE,GROUP B,DEPLOYED,01,IDENTITY CARD ONLY,QK,50000
1,3,DRIVER,MALE,GROUP A,DEPLOYED, 1,DRIVER LICENSE,JK,
2,1,DRIVER,MALE,GROUP A,NA,1,COMMERCIAL DRIVER LIC.,JK,60000
2,1,DRIVER,MALE,GROUP A,NA,1,COMMERCIAL DRIVER LIC.,JK,60000
2,2,DRIVER,MALE,GROUP B,NA,1,UNLICENSED,XV,60000
3,1,DRIVER,FEMALE,NA,NOT DEPLOYED,NA,DRIVER LICENSE,JK,50000
3,2,DRIVER,UNKNOWN,UNKNOWN,NOT DEPLOYED,0,,QK,
4,1,PEDESTRIAN,,GROUP B,NA,0,NA,JK,"""

CHARGES = """\
crash_id,unit_nbr,charge
1,1,drunk; hit and run
1,2,IMPRUDENT SPEED
2,2,SPEED NOT KEPT IN CHECK
3,1,speeding
5,1,HIT AND RUN"""

DAMAGES = """\
crash_id,damaged_property
1,NONE
2,NO DAMAGES ON GATE
3,none
4,FENCE"""


@pytest.fixture(scope="module")
def crashes(tmp_path_factory):
    def parse_csv(text):
        return [
            {k: v or None for k, v in row.items()}
            for row in csv.DictReader(text.splitlines())
        ]

    csv_by_table = {
        "units": UNITS,
        "persons": PERSONS,
        "charges": CHARGES,
        "damages": DAMAGES,
    }
    return write_tables(
        tmp_path_factory.mktemp("crashes"),
        **{k: parse_csv(v) for k, v in csv_by_table.items()},
    )


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (analyses.male_fatality_crashes, {}, [("1", 3)]),
        (analyses.male_fatality_crashes, {"more_than": 1}, [("1", 3), ("2", 2)]),
        (analyses.fatal_no_airbag_makes, {}, [(1, "A", 1), (2, "F", 1), (3, "NA", 1)]),
        (analyses.top_state_non_female, {}, [("QK", 3)]),
        (analyses.casualty_makes, {}, [(3, "D", 3.0), (4, "H", 3.0), (5, "N", 1.0)]),
        (analyses.casualty_makes, {"first": 6, "last": 9}, [(6, "T", None)]),
        (analyses.alcohol_zip_codes, {}, [(1, "50000", 3), (2, "01234", 2)]),
        (analyses.speeding_makes, {}, [(1, "F", 2), (2, "NA", 2), (3, "H", 1)]),
        (analyses.speeding_makes, {"colours": 1}, [(1, "F", 2)]),
        (
            analyses.top_ethnicity_by_body_style,
            {},
            [
                (1, "PICKUP", "GROUP B", 4),
                (2, "CAR, SEDAN", "GROUP B", 2),
                (3, "MOTORCYCLE", "GROUP A", 1),
                (4, "POLICE MOTORCYCLE", "GROUP A", 1),
            ],
        ),
        (
            drilldowns.makes_by_casualties,
            {},
            [("F", 6.0), ("A", 5.0), ("D", 3.0), ("H", 3.0), ("N", 1.0), ("T", None)],
        ),
    ],
)
def test_rankings_return_expected_rows_in_order(spark, crashes, job, options, expected):
    assert collect_tuples(job(spark, crashes, **options)) == expected


def test_study_previews_tables_and_answers_every_question(spark, crashes, capsys):
    body_style_answer = "PICKUP=GROUP B; CAR, SEDAN=GROUP B; MOTORCYCLE=GROUP A; POLICE MOTORCYCLE=GROUP A"
    assert collect_tuples(report.crash_study_answers(spark, crashes)) == [
        (1, 1, "1"),
        (2, 2, "2"),
        (3, 3, "A, F, NA"),
        (4, 2, "2"),
        (5, 1, "QK"),
        (6, 3, "D, H, N"),
        (7, 4, body_style_answer),
        (8, 2, "50000,01234"),
        (9, 2, "1"),
        (10, 3, "F, NA, H"),
        (11, 2, "2"),
        (12, 3, "2"),
        (13, 5, "2"),
    ]
    assert PROOF in capsys.readouterr().out
