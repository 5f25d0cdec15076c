"""Table cleaning, validation rules and key audits, checked against hand-computed results."""

import pytest

from tests.support import to_multiset, collect_tuples, write_tables
from wreckon.functions.conditions import lenient_condition
from wreckon.operators.frames import create_literal_df
from wreckon.plans import cleaning, drilldowns, quality


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("N==1", [True, None, None, False]),
        ("0 < `n`", [True, None, None, False]),
        ("n not between -5 and 0", [True, None, None, False]),
        ("n IN (1, 2) or n = 'NA'", [True, True, None, False]),
        ('note == "n = 1" and n <> "01"', [False, True, True, True]),
        ("try_cast(n AS DOUBLE) = 1.0", [True, None, True, False]),
    ],
)
def test_comparison_with_unparseable_string_returns_null(spark, condition, expected):
    values = [(n, "n = 1") for n in ("01", "NA", "1.0", " -3 ")]
    df = create_literal_df(spark, values, "n string, note string")
    assert collect_tuples(df.select(lenient_condition(condition, df.columns))) == list(
        zip(expected)
    )


def test_sql_filter_handles_counts_stored_as_strings(spark, tmp_path):
    persons = rows(
        "prsn_gndr_id death_cnt", ("MALE", "01"), ("MALE", "NA"), ("FEMALE", "1")
    )
    input_dir = write_tables(tmp_path, persons=persons)
    condition = 'PRSN_GNDR_ID=="MALE" and DEATH_CNT==1'
    filtered_df = drilldowns.filter_records(spark, input_dir, condition=condition)
    assert collect_tuples(filtered_df.select("death_cnt")) == [("01",)]


def test_rule_violations_are_quarantined(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, persons=rows("prsn_age", ("30",), ("999",), ("999",), ("NA",))
    )
    rules = {"persons": {"age": "prsn_age <= 120"}}
    counts_df = cleaning.check_record_rules(spark, input_dir, rules, f"{tmp_path}/out")
    assert collect_tuples(counts_df) == [("persons", "age", 1, 1, 1)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/persons").select(
        "prsn_age", "rule", "outcome"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("999", "age", "failed"), ("NA", "age", "unknown")]
    )


def test_nulls_count_as_one_distinct_key(spark, tmp_path):
    damages = rows(
        "crash_id damaged_property", ("1", "NONE"), (None, "NONE"), (None, "NO DAMAGE")
    )
    units = rows("crash_id unit_nbr", ("1", "1"), ("1", "1"), ("1", "2"))
    input_dir = write_tables(tmp_path, damages=damages, units=units, persons=units[:1])
    assert to_multiset(
        quality.candidate_key_audit(spark, input_dir).filter("total_rows > 1")
    ) == to_multiset(
        [
            ("damages", "crash_id", 3, 2, 1, 2, 2, False),
            ("units", "crash_id", 2, 1, 1, 2, 0, False),
            ("units", "crash_id,unit_nbr", 2, 2, 0, 1, 0, True),
        ]
    )
    assert collect_tuples(drilldowns.no_damage_crash_count(spark, input_dir)) == [(2,)]
    assert collect_tuples(drilldowns.unit_person_pairs_by_crash(spark, input_dir)) == [
        ("1", "1", 2, 1, 2)
    ]


def test_cleaning_reconciles_row_counts_and_is_idempotent(spark, tmp_path):
    units = rows(
        "crash_id unit_nbr veh_make_id vin",
        ("1", "1", "FORD", "V"),
        ("1", "1", "ford ", "V"),
        ("1", "1", "FORD", None),
        ("2", None, "FORD", None),
    )
    charges = rows("crash_id unit_nbr", ("1", "1"), ("1", "1"), ("1", "2"), ("2", "1"))
    input_dir = write_tables(tmp_path, units=units, charges=charges)
    output_dir = f"{tmp_path}/out"
    counts_df = cleaning.clean_crash_tables(spark, input_dir, output_dir).filter(
        "raw_rows > 0"
    )
    assert collect_tuples(counts_df) == [
        ("units", 4, 1, 1, 2, 1),
        ("charges", 4, 0, 1, 2, 1),
    ]
    cleaned_df = spark.read.parquet(f"{output_dir}/units").select("veh_make_id", "vin")
    assert collect_tuples(cleaned_df) == [("FORD", "V")]
    reasons_df = spark.read.schema("reason string").parquet(f"{output_dir}/set_aside/*")
    assert to_multiset(reasons_df) == to_multiset(
        zip(["further_record", "null_id", "unknown_unit", "unknown_crash"])
    )
    rerun_counts_df = cleaning.clean_crash_tables(spark, output_dir).filter(
        "raw_rows > 0"
    )
    assert collect_tuples(rerun_counts_df) == [
        ("units", 1, 0, 0, 0, 1),
        ("charges", 1, 0, 0, 0, 1),
    ]
