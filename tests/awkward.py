"""Generate a small synthetic dataset with many edge cases.

It covers nulls and empty strings throughout, ties in every ranking, malformed numeric strings,
text that sorts differently by code point and by UTF-16, and key skew: one crash, one unit and one
vehicle each account for a large share of every table.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support import (
    SAMPLE_TIMESTAMP,
    append_rows,
    csv_text,
    packed,
    write_tables,
    zip_bytes,
)
from wreckon.schema import ALL_FACTOR_COLUMNS, COLUMNS, ARCHIVE_MEMBERS

_EDGE_CASE_NUMBERS = [
    "01",
    " 1",
    "1 ",
    "+1",
    "-1",
    "1.5",
    ".5",
    "1.",
    "1e1",
    "1d",
    "NaN",
    "NA",
    "\t1",
]
_COUNTS = [
    *"0000000011111112",
    *_EDGE_CASE_NUMBERS,
    "1\n",
    "2147483647",
    "2147483648",
    "\N{SUPERSCRIPT ONE}",
]
_STATES = [a + b for a in "ABCDEF" for b in "VWXYZ"] + [
    "NA",
    "UNKNOWN",
    "07",
    " 9",
    "1.0",
    "av",
]
_DAMAGE_SCALES = [
    "NO DAMAGE",
    "LEVEL 2",
    "LEVEL 4",
    "LEVEL 5",
    "LEVEL 7 WRECKED",
    "LEVEL 10",
    "55",
    "NA",
]
_FACTORS = [
    "IMPAIRED - ALCOHOL",
    "Alcohol",
    "ABOVE POSTED SPEED",
    "GLARE",
    "A|B",
    "NA",
    "NONE",
]
_VINS = [
    "A" * pos + char + "A" * (16 - pos) for pos in (0, 2, 3, 15, 16) for char in "Bb7"
]
_VALUES_BY_COLUMN = {
    "crash_id": [*["9"] * 20, *map(str, range(10, 60)), "09", " 9"],
    "unit_nbr": [*"1111222", "01"],
    "vin": [
        *_VINS,
        *["A" * 17] * 5,
        "A" * 16,
        "A" * 17 + "\n",
        *(f"{n:017}" for n in range(400)),
    ],
    "veh_lic_state_id": _STATES,
    "drvr_lic_state_id": _STATES,
    "veh_color_id": [*"ABCDEFGHIJKL", "NA", "96"],
    "veh_make_id": [
        *"ABCDa",
        "A ",
        "NA",
        "UNKNOWN",
        "\N{FULLWIDTH TILDE}",
        "\N{AUTOMOBILE}",
    ],
    "veh_body_styl_id": [
        *[
            "MOTORCYCLE",
            "POLICE MOTORCYCLE",
            "Motorcycle",
            "CAR, SEDAN",
            "NA",
            "NOT REPORTED",
        ],
        *["UNKNOWN", "OTHER  (EXPLAIN IN NARRATIVE)", "OTHER (EXPLAIN IN NARRATIVE)"],
    ],
    "fin_resp_type_id": ["PROOF OF LIABILITY INSURANCE", "INSURANCE BINDER", "NA"] * 2,
    "veh_dmag_scl_1_id": _DAMAGE_SCALES,
    "veh_dmag_scl_2_id": _DAMAGE_SCALES,
    "veh_transp_name": [
        *["TOW", " tow ", "TOWS", "TWO", "BOWS", "grúa", "GRUA", "A", "na", "\tTOW"],
        *["T\N{AUTOMOBILE}W", "X" * 63, "X" * 64, "X" * 64 + "Y"],
    ],
    "ownr_zip": ["01234", "1234", "75001", "75001-1234", "UNKNOWN"],
    "drvr_zip": [
        "01234",
        "1234",
        "75001",
        "75002",
        "75001-1234",
        "75001-12",
        "75003\n",
        "UNKNOWN",
    ],
    "prsn_type_id": [*["DRIVER"] * 8, "DRIVER OF TWO-WHEELER", "Driver", "PEDESTRIAN"],
    "prsn_injry_sev_id": ["UNHURT", "MINOR", "SERIOUS", "KILLED", "Killed"],
    "prsn_age": ["0", "17", " 40", "40", "120", "121", "-1", "NA"],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "GROUP C", "NA", "UNKNOWN"],
    "prsn_gndr_id": [*["MALE"] * 8, "FEMALE", "Female", "UNKNOWN"],
    "prsn_rest_id": ["BELT", "NONE"],
    "prsn_airbag_id": [*["NOT DEPLOYED"] * 4, "DEPLOYED, DASH", "NOT FITTED"],
    "prsn_bac_test_rslt": ["0.000", "0.079", "0.08", " 0.2", "-0.1", "NA"],
    "drvr_lic_type_id": [
        *["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."] * 3,
        *["LEARNER PERMIT", "UNLICENSED", "UNKNOWN", "NA"],
    ],
    "charge": [
        *["SPEEDING", "speeding", "HIT AND RUN", "dwi; hit and run ", "HIT  AND RUN"],
        *[", SPEED, HIT AND RUN,", 'IGNORED "HALT" SIGN', "A_B A B A B"],
        *["sin póliza", "a\\b", "TWO\r\nLINES", "§"],
    ],
    "damaged_property": [
        "NONE",
        "none",
        "NO DAMAGES",
        "CANNONEER",
        "FENCE",
        'PIPE, 12" WIDE',
    ],
    **dict.fromkeys(ALL_FACTOR_COLUMNS, _FACTORS),
}
_ROW_COUNTS = {"units": 300, "persons": 300, "charges": 200}


def _random_value(rng: random.Random, column: str) -> str | None:
    if column.endswith("_cnt"):
        values = _COUNTS
    elif column.endswith("_fl"):
        values = ["Y", "N", "N", "y"]
    else:
        values = _VALUES_BY_COLUMN.get(column, ["1", "2", "NONE", "NA"])
    return rng.choice([*values, *values, None, ""])


def random_rows(rng: random.Random, table: str, count: int) -> list[dict]:
    """Generate random rows, plus exact duplicates and duplicates with one column resampled."""
    rows = [
        {column: _random_value(rng, column) for column in COLUMNS[table]}
        for _ in range(count)
    ]
    for row in rng.sample(rows, count // 5):
        column = rng.choice(COLUMNS[table])
        rows += [row, row | {column: _random_value(rng, column)}]
    rng.shuffle(rows)
    return rows


def _random_csv(rng: random.Random, table: str) -> str:
    columns = rng.sample(COLUMNS[table], len(COLUMNS[table]) - rng.randrange(2))
    columns = [f"extra_{n}" for n in range(rng.choice([0, 1, 9]))] + columns
    numbers = ["-007", "2147483648", " 1", "1e3", "9" * 20]
    rows = [
        {column: value and "".join(value.splitlines()) for column, value in row.items()}
        | {f"extra_{n}": number for n, number in enumerate(numbers)}
        for row in random_rows(rng, table, rng.choice([0, 5, 10, 10]))
    ]
    line_sep = rng.choice(["\n", "\r\n"])
    bad_lines = (
        [line_sep, f"12,1{line_sep}", f" {line_sep}", "13" + ",1" * 60] if rows else []
    )
    return csv_text(columns, rows, line_sep) + "".join(bad_lines)


def _random_revisions(rng: random.Random, units: list[dict]) -> list[dict]:
    # 02:30 on this date falls in the US daylight saving time gap.
    start = datetime(2024, 3, 10, 2, 30)
    delays = [
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(microseconds=-1),
    ]
    revisions = []
    for revision_id, record in enumerate(random_rows(rng, "units", 60) + units[:15]):
        hours = rng.choice([-72, -3, 0, 0, 22])
        filed_at = start + timedelta(hours=hours)
        timestamps = {
            "filed_at": rng.choice([filed_at, filed_at, filed_at, None]),
            "received_at": filed_at
            + (delays[-1] if hours == -72 else rng.choice(delays)),
        }
        revisions += [record | timestamps | {"revision_id": revision_id}] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(revisions)
    return revisions


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        name: random_rows(rng, name, _ROW_COUNTS.get(name, 60)) for name in COLUMNS
    }
    # Add a few well-formed two-unit crashes, which random sampling would rarely produce.
    for crash_id, unit_nbr in product(["70", "71", "72"], "12"):
        key = {"crash_id": crash_id, "unit_nbr": unit_nbr}
        unit_row = key | {"contrib_factr_1_id": "GLARE" if unit_nbr == "1" else "NONE"}
        person_row = key | {
            "prsn_type_id": "DRIVER",
            "prsn_age": rng.choice(["19", "20"]),
        }
        tables["units"].append(unit_row)
        tables["persons"].append(person_row)
    tables["units"].append({"vin": "A" * 17, "veh_make_id": "SEEN IN NO CRASH"})
    tables["unit_revisions"] = _random_revisions(rng, tables["units"])
    deliveries = [
        {ARCHIVE_MEMBERS[name]: _random_csv(rng, name) for name in COLUMNS}
        for _ in range(5)
    ]
    tables["archives"] = packed(
        {
            f"in/{i}.zip": zip_bytes(files.items())
            for i, files in enumerate(deliveries * 2)
        }
    )
    tables["csv_files"] = [
        {
            "file_path": f"in/{i}/{name}",
            "delivered_at": SAMPLE_TIMESTAMP,
            "csv_text": text,
        }
        for i, files in enumerate([*deliveries, {"notes.csv": "A.b,`c`,a.B\n1,x,y\n"}])
        for name, text in files.items()
    ]
    # Write multiple files per table so duplicates and hot keys start in different partitions.
    for name, rows in tables.items():
        append_rows(folder, name, rows[::2])
    return write_tables(folder, **{name: rows[1::2] for name, rows in tables.items()})
