"""Categorical values from police crash reports, and column expressions derived from them.

Missing data can be a null, a sentinel such as ``NA`` or a numeric code. These are kept distinct
because each job handles them differently. Label comparisons are case- and whitespace-sensitive.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.functions.numbers import add_numeric_strings, as_integer, is_full_match
from wreckon.schema import ALL_FACTOR_COLUMNS, FACTOR_COLUMNS

# Sentinel values for missing data. The double space in the last one matches the source form.
SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
UNKNOWN_VALUES = ("NA", "UNKNOWN")
# Licence types treated as unlicensed and as fully licensed.
NO_LICENCE = ("NA", "UNKNOWN", "UNLICENSED")
FULL_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Coverage types treated as insured: proof shown at the scene, or any form of insurance.
PROVEN_INSURANCE = ("PROOF OF LIABILITY INSURANCE",)
ANY_INSURANCE = (
    "PROOF OF LIABILITY INSURANCE",
    "INSURANCE BINDER",
    "LIABILITY INSURANCE POLICY",
)
# Values indicating that no contributing factor was recorded.
NO_FACTOR = ("NA", "NONE")
# Injury severity groups.
SEVERE_INJURIES = ("SERIOUS", "KILLED")
NON_SEVERE_INJURIES = ("UNHURT", "POSSIBLE", "MINOR")
# Values above this are codes for an unknown age.
MAX_AGE = 120


def is_known(column: str, sentinels: Sequence[str] = ("NA",)) -> Column:
    """Check that the value is not one of the sentinels. As a filter, this also drops nulls."""
    return ~F.col(column).isin(*sentinels)


def as_boolean(column: str) -> Column:
    return F.when(F.col(column) == "Y", True).when(F.col(column) == "N", False)


def casualties() -> Column:
    """Sum a unit's injury and death counts. Return null if either cannot be parsed."""
    return add_numeric_strings("tot_injry_cnt", "death_cnt")


def damage_level(column: str = "veh_dmag_scl_1_id") -> Column:
    """Return 0 for ``NO DAMAGE``, the label's digit if it has exactly one, or null otherwise."""
    digit = F.regexp_extract(column, r"\A[^0-9]*([0-9])[^0-9]*\z", 1)
    return F.when(F.col(column) == "NO DAMAGE", 0).when(
        digit != "", digit.try_cast("int")
    )


def is_damaged_above(level: int) -> Column:
    """Check whether either damage scale column contains a digit greater than `level`."""
    if not 0 <= level <= 8:
        raise ValueError(f"The damage level must be from 0 to 8, not {level}.")
    pattern = f"[{level + 1}-9]"
    return F.col("veh_dmag_scl_1_id").rlike(pattern) | F.col("veh_dmag_scl_2_id").rlike(
        pattern
    )


def is_two_wheeler() -> Column:
    return F.col("veh_body_styl_id").contains("MOTORCYCLE")


def has_factor(keyword: str, columns: Sequence[str] = FACTOR_COLUMNS) -> Column:
    """Check whether any of a unit's contributing factors contains `keyword`."""
    return reduce(operator.or_, (F.col(column).contains(keyword) for column in columns))


def contributing_factors(columns: Sequence[str] = ALL_FACTOR_COLUMNS) -> Column:
    """Return a unit's contributing factors as an array, by default including the possible one."""
    return F.filter(F.array(*columns), lambda factor: ~factor.isin(*NO_FACTOR))


def normalize_vin() -> Column:
    """Return the upper-cased VIN, or null if it is not 17 alphanumeric characters."""
    return F.when(is_full_match("vin", "[A-Za-z0-9]{17}"), F.upper("vin"))


def parse_age() -> Column:
    age = as_integer("prsn_age")
    return F.when(age.between(0, MAX_AGE), age)


def was_killed() -> Column:
    return as_integer("death_cnt") == 1


def is_killed_male() -> Column:
    return (F.col("prsn_gndr_id") == "MALE") & was_killed()


def is_any_driver() -> Column:
    """Check whether the person is a driver, including riders of two-wheelers."""
    return F.col("prsn_type_id").startswith("DRIVER")


def is_car_driver() -> Column:
    return F.col("prsn_type_id") == "DRIVER"


def is_driver_killed_without_airbag() -> Column:
    return is_car_driver() & (F.col("prsn_airbag_id") == "NOT DEPLOYED") & was_killed()


def has_full_licence() -> Column:
    return F.col("drvr_lic_type_id").isin(*FULL_LICENCES)


def is_hit_and_run_charge() -> Column:
    return F.upper("charge").contains("HIT AND RUN")


def is_speeding_charge() -> Column:
    """Check whether the charge contains ``SPEED``. Case-sensitive, unlike the hit-and-run check."""
    return F.col("charge").contains("SPEED")


def mentions_no_damage(text: Column) -> Column:
    """Check whether a property note contains ``NO DAMAGE`` or ``NONE``, even within a word."""
    return text.contains("NO DAMAGE") | text.contains("NONE")
