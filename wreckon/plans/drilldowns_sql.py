"""SQL equivalents of the drill-down queries."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import CHARGES, PERSONS, UNITS, rank_query
from wreckon.plans import analyses_sql


def _select_units(columns: str, condition: str = "true") -> str:
    return f"SELECT crash_id, unit_nbr, {columns} FROM {UNITS} WHERE {condition}"


def _select_persons(columns: str, condition: str = "true") -> str:
    return f"SELECT crash_id, unit_nbr, {columns} FROM {PERSONS} WHERE {condition}"


FILTER_RECORDS = f"FROM {PERSONS} WHERE prsn_gndr_id = 'MALE' AND {sql.KILLED}"
KILLED_PERSONS = _select_persons("prsn_gndr_id, death_cnt", sql.KILLED)
DRIVERS_KILLED_WITHOUT_AIRBAG = f"FROM {PERSONS} WHERE {sql.KILLED_WITHOUT_AIRBAG}"
PERSON_CASUALTIES = _select_persons(
    f"tot_injry_cnt, death_cnt, {sql.CASUALTIES} AS casualties"
)
DRIVER_LICENCES = _select_persons(
    "drvr_lic_type_id, drvr_lic_state_id, drvr_lic_cls_id"
)
CAR_DRIVERS_LICENCE_TYPES = _select_persons(
    "drvr_lic_type_id", "prsn_type_id = 'DRIVER'"
)
FULLY_LICENSED_PERSONS = _select_persons("drvr_lic_type_id", sql.FULL_LICENCE)
PERSONS_WITH_ZIP = _select_persons("drvr_zip", "drvr_zip IS NOT NULL")

SPEEDING_CHARGES = f"FROM {CHARGES} WHERE charge LIKE '%SPEED%'"
HIT_AND_RUN_CHARGES = f"FROM {CHARGES} WHERE {sql.HIT_AND_RUN}"

UNITS_WITHOUT_IDENTIFIERS = (
    f"SELECT * EXCLUDE (vin, ownr_zip, veh_transp_dest) FROM {UNITS}"
)
UNITS_WITH_DAMAGE_LEVEL = _select_units(
    f"veh_dmag_scl_1_id, {sql.level()} AS damage_level"
)
BADLY_DAMAGED_UNITS = _select_units(
    "veh_dmag_scl_1_id, veh_dmag_scl_2_id", sql.SEVERE_DAMAGE
)
ALCOHOL_RELATED_UNITS = _select_units(
    "contrib_factr_1_id, contrib_factr_2_id", sql.ALCOHOL
)
UNITS_OF_BODY_STYLE = _select_units(
    "veh_body_styl_id", "veh_body_styl_id = 'POLICE MOTORCYCLE'"
)
UNITS_WITH_KNOWN_BODY_STYLE = _select_units(
    "veh_body_styl_id", f"veh_body_styl_id NOT IN {sql.SENTINELS}"
)
UNITS_WITH_KNOWN_COLOUR = _select_units("veh_color_id", "veh_color_id <> 'NA'")
UNITS_IN_COMMON_COLOURS = _select_units(
    "veh_color_id", f"veh_color_id IN ({analyses_sql.COMMON_COLOURS})"
)

_CODE = sql.cast_integer("veh_lic_state_id")
UNITS_WITH_CODED_PLATE_STATE = _select_units(
    f"veh_lic_state_id, {_CODE} AS code", "code IS NOT NULL"
)
UNITS_WITHOUT_CODED_PLATE_STATE = _select_units("veh_lic_state_id", f"{_CODE} IS NULL")

UNITS_PER_PLATE_STATE = f"""
    SELECT veh_lic_state_id, count(*) AS "count" FROM ({UNITS_WITHOUT_CODED_PLATE_STATE}) GROUP BY 1
"""
COMMON_PLATE_STATES = rank_query(
    UNITS_PER_PLATE_STATE, '"count"', "veh_lic_state_id", last=25
)
MOST_COMMON_PLATE_STATE = (
    f"SELECT veh_lic_state_id FROM ({COMMON_PLATE_STATES}) WHERE place = 1"
)
PLATE_STATES_NEAR_CUTOFF = rank_query(
    UNITS_PER_PLATE_STATE, '"count"', "veh_lic_state_id", first=21, last=30
)

COMMON_PLATE_STATE_LIST = f"""
    SELECT to_json(coalesce(list(veh_lic_state_id ORDER BY place), []))::VARCHAR AS states
    FROM ({COMMON_PLATE_STATES})
"""

ALCOHOL_ZIP_CODE_LIST = f"""
    SELECT coalesce(string_agg(drvr_zip, ',' ORDER BY place), '') AS zip_codes
    FROM ({analyses_sql.ALCOHOL_ZIP_CODES})
"""

TWO_WHEELER_COUNT = (
    f"SELECT count(*) AS two_wheelers FROM ({analyses_sql.TWO_WHEELERS})"
)

NO_DAMAGE_CRASH_COUNT = f"""
    SELECT count(DISTINCT [crash_id]) AS crashes FROM damages WHERE {sql.NO_DAMAGE_NOTE}
"""

MAKES_BY_CRASH = "SELECT DISTINCT crash_id, veh_make_id FROM units"

DAMAGE_NOTES_BY_MAKE = """
    SELECT DISTINCT crash_id, damaged_property, veh_make_id FROM damages JOIN units USING (crash_id)
"""

MULTI_VEHICLE_CRASHES = (
    f'SELECT crash_id, count(*) AS "count" FROM {UNITS} GROUP BY 1 HAVING count(*) > 5'
)

UNIT_PERSON_PAIRS_BY_CRASH = f"""
    SELECT crash_id AS unit_crash_id, crash_id AS person_crash_id,
           count(DISTINCT u) AS unit_rows, count(DISTINCT p) AS person_rows, count(*) AS pairs
    FROM {UNITS} u JOIN {PERSONS} p USING (crash_id) GROUP BY crash_id
"""

SPEEDING_TRIPLES_BY_LICENCE_AND_MAKE = f"""
    SELECT drvr_lic_type_id, veh_make_id, count(*) AS "count"
    FROM ({SPEEDING_CHARGES}) JOIN {PERSONS} USING (crash_id) JOIN {UNITS} USING (crash_id)
    GROUP BY drvr_lic_type_id, veh_make_id
"""

TOP_K_ETHNICITIES_BY_BODY_STYLE = f"""
    SELECT *, row_number() OVER (
        PARTITION BY veh_body_styl_id ORDER BY "count" DESC, prsn_ethnicity_id)::INTEGER AS place
    FROM ({analyses_sql.ETHNICITIES_BY_BODY_STYLE}) QUALIFY place <= 3
"""

CASUALTIES_PER_MAKE = f"""
    SELECT veh_make_id, count(*) AS unit_rows, sum({sql.CASUALTIES}) AS tot_casualties
    FROM {UNITS} WHERE veh_make_id <> 'NA' GROUP BY veh_make_id
"""

CASUALTY_RATES_PER_MAKE = f"""
    SELECT veh_make_id AS make, unit_rows AS vehicles, tot_casualties AS casualties,
           tot_casualties / unit_rows AS casualties_per_vehicle
    FROM ({CASUALTIES_PER_MAKE})
"""

MAKES_BY_CASUALTIES = f"""
    SELECT veh_make_id, tot_casualties FROM ({CASUALTIES_PER_MAKE})
    ORDER BY tot_casualties DESC NULLS LAST, veh_make_id
"""
