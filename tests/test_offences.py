"""Tests for offence grouping on sample charges and synthetic charge descriptions."""

import random
from collections import Counter, defaultdict
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tests.support import stored_rows, write_tables
from wreckon import Catalog
from wreckon.models.offences import charge_offence_groups

EQUIVALENT_OFFENCES = [
    [
        "SPEEDING",
        "speeding",
        "SPD OVER LIMIT §37.5",
        "OVERSPEED NEAR SCHOOL",
        "TOO FAST FOR BND",
    ]
    + ["SPD OVER LIMIT", "TOO FAST FOR BEND"],
    ["HIT & RUN", "HIT AUD RUN WITH PERSON HURT", "LEFT SCENE WITHOUT GIVING DETAILS"],
    ["DROVE WHILE DRUNK", "ALCOHOL OVER LIMIT", "REFUSED BREATH TEST AT BRUWIMB ROW"]
    + ["OPEN BOTTLE IN CABIN"],
    ["NO COVER IN FORCE", "insurance lapsed §12.4", "SIN PÓLIZA - NO COVER"],
    ["NEVER HELD A LICENSE", "NO LIC. ON PERSON", "DROVE WHILE BARRED"],
    ["BROKEN SPEEDOMETER", "BROKEN SPEEDOETER"],
    ["DID NOT GIVE WAY", "DID  NOT GIVE WAY", "DID NOT GIVE WAY (REPEAT)"],
    ["PHONE IN HAND"],
    ["PLATES OUT OF DATE"],
]


def assert_grouped_as(
    offence_by_charge: dict[str, str], expected: list[list[str]]
) -> None:
    actual = [
        {offence_by_charge[charge] for charge in charges if charge in offence_by_charge}
        for charges in expected
    ]
    assert [len(offences) for offences in actual] == [1] * len(expected)
    assert len(set().union(*actual)) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_groups_synonyms_and_typos_and_matches_held_out_codes(spark, data_root, scale):
    input_dir = str(data_root / scale)
    catalog = Catalog.from_folder(spark, input_dir)
    training_df = catalog.raw("coded_charges").filter(F.col("coding_id") % 4 != 0)
    source = Catalog.from_frames(
        {"charges": catalog.raw("charges"), "coded_charges": training_df}
    )
    groups = charge_offence_groups(spark, source).collect()
    offence_by_charge = {row.charge: row.offence for row in groups}
    assert len(groups) == len(
        {row["charge"] for row in stored_rows(input_dir, "charges")} - {None}
    )
    assert_grouped_as(offence_by_charge, EQUIVALENT_OFFENCES)

    pair_counts = Counter(
        (offence_by_charge[row["charge"]], row["offence_code"])
        for row in stored_rows(input_dir, "coded_charges")
        if row["coding_id"] % 4 == 0 and row["charge"] and row["offence_code"]
    )
    for axis in (0, 1):
        majority_counts = defaultdict(int)
        for pair, count in pair_counts.items():
            majority_counts[pair[axis]] = max(majority_counts[pair[axis]], count)
        assert sum(majority_counts.values()) > 0.95 * pair_counts.total()


def test_groups_rare_typos_and_separates_similar_offences_without_codes(
    spark, tmp_path
):
    rng = random.Random(0)
    expected = [
        ["ILLEGAL LANE CHANGE", "ILEGAL LANE CHANGE", "illegal lane chanje at elm row"],
        ["SPEEDING", "SPEEDING", "SPD OVER LIMIT", "UNSAFE SPEED (REPEAT)"],
        ["BROKEN SPEEDOMETER"],
        ["FAIL TO CONTROL SKID"] * 10_000,
        ["FAIL TO OBEY TRAFFIC CONTROL DEVICE"] * 50,
        ["FAIL TO STOP AT TRAFFIC LIGHT"] * 50,
        ["FAIL TO STOP AND RENDER AID"] * 50,
        ["NO MOTOR VEHICLE INSURANCE"] * 50,
        ["OPEN CONTAINER IN MOTOR VEHICLE"] * 50,
        ["VEHICLE"] * 50,
        ["NO CLASS B PERMIT"] * 30,
        ["NO CLASS C PERMIT"] * 20,
        ["545.101"],
    ]
    for _ in range(700):
        verb, noun = ("".join(rng.choices(ascii_uppercase, k=6)) for _ in range(2))
        name = f"FAIL TO {verb} {noun}"
        expected.append([name, name, name[:-1], f"{name} §1.2"])
    charges = [charge for group in expected for charge in group]
    rows = [
        {"crash_id": str(n), "unit_nbr": "1", "charge": text}
        for n, text in enumerate(charges)
    ]
    groups = charge_offence_groups(
        spark, write_tables(tmp_path, charges=rows)
    ).collect()
    assert sum(row.charge_rows for row in groups) == len(charges)
    assert_grouped_as({row.charge: row.offence for row in groups}, expected)
