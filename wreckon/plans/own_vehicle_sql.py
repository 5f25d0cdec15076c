"""SQL implementations of the unit-level analyses."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import (
    CHARGES,
    DAMAGES,
    USING_UNIT_KEY,
    UNITS,
    rank_query,
)
from wreckon.plans.analyses_sql import COMMON_COLOURS

BOOKED_TWO_WHEELERS = f"""
    SELECT crash_id, unit_nbr, count(*) AS charge_rows
    FROM {CHARGES} SEMI JOIN (FROM units WHERE veh_body_styl_id LIKE '%MOTORCYCLE%') {USING_UNIT_KEY}
    GROUP BY crash_id, unit_nbr
"""

FATAL_NO_AIRBAG_OWN_MAKES = rank_query(
    f"""
    SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS vehicles
    FROM units SEMI JOIN (FROM persons WHERE {sql.KILLED_WITHOUT_AIRBAG}) {USING_UNIT_KEY}
    WHERE veh_make_id <> 'NA' GROUP BY veh_make_id
    """,
    "vehicles",
    "veh_make_id",
    last=5,
)

LICENSED_HIT_AND_RUN_VEHICLES = f"""
    SELECT crash_id, unit_nbr,
           coalesce(bool_or(veh_hnr_fl = 'Y'), false) AS flagged,
           coalesce(bool_or({sql.HIT_AND_RUN}), false) AS charged
    FROM units JOIN persons {USING_UNIT_KEY} LEFT JOIN charges {USING_UNIT_KEY}
    WHERE prsn_type_id LIKE 'DRIVER%' AND {sql.FULL_LICENCE}
    GROUP BY crash_id, unit_nbr HAVING flagged OR charged
"""

STATES_BY_CRASHES_WITHOUT_FEMALES = rank_query(
    """
    SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crashes
    FROM persons ANTI JOIN (FROM persons WHERE prsn_gndr_id = 'FEMALE') USING (crash_id)
    WHERE crash_id IS NOT NULL AND drvr_lic_state_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY drvr_lic_state_id
    """,
    "crashes",
    "drvr_lic_state_id",
)

OWN_VEHICLE_ETHNICITY_BY_BODY_STYLE = f"""
    SELECT *, uses / sum(uses) OVER (PARTITION BY veh_body_styl_id) AS share
    FROM (
        SELECT veh_body_styl_id, prsn_ethnicity_id, count(DISTINCT (crash_id, unit_nbr)) AS uses
        FROM units JOIN persons {USING_UNIT_KEY}
        WHERE veh_body_styl_id NOT IN {sql.SENTINELS} AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
        GROUP BY veh_body_styl_id, prsn_ethnicity_id)
    QUALIFY row_number() OVER (
        PARTITION BY veh_body_styl_id ORDER BY uses DESC, prsn_ethnicity_id) = 1
"""

ALCOHOL_CRASHES_BY_DRIVER_ZIP = rank_query(
    f"""
    SELECT left(drvr_zip, 5) AS zip5, count(DISTINCT crash_id) AS crashes,
           count(DISTINCT crash_id) FILTER ({sql.ALCOHOL} OR contrib_factr_p1_id LIKE '%ALCOHOL%')
               AS alcohol_crashes
    FROM persons JOIN units {USING_UNIT_KEY}
    WHERE prsn_type_id LIKE 'DRIVER%' AND regexp_full_match(drvr_zip, '[0-9]{{5}}(-[0-9]{{4}})?')
    GROUP BY zip5
    """,
    "alcohol_crashes",
    "zip5",
)

INSURED_SEVERE_CRASHES_WITHOUT_DAMAGE = f"""
    SELECT crash_id, count(*) AS severe_units,
           (SELECT count(*) FROM {DAMAGES} d WHERE d.crash_id = u.crash_id) AS damage_notes
    FROM {UNITS} u
    ANTI JOIN (FROM damages WHERE NOT regexp_matches(upper(damaged_property), 'NO DAMAGE|NONE'))
        USING (crash_id)
    WHERE crash_id IS NOT NULL AND {sql.SEVERE_DAMAGE} AND {sql.INSURED}
    GROUP BY crash_id
"""

SPEEDING_MAKES_BY_OFFENCE_STATES = rank_query(
    f"""
    SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS vehicles
    FROM units
    SEMI JOIN (FROM charges WHERE upper(charge) LIKE '%SPEED%') {USING_UNIT_KEY}
    SEMI JOIN (FROM persons WHERE {sql.FULL_LICENCE}) {USING_UNIT_KEY}
    WHERE veh_make_id <> 'NA' AND veh_color_id IN ({COMMON_COLOURS}) AND veh_lic_state_id IN (
        SELECT veh_lic_state_id
        FROM {CHARGES}
        JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id FROM units) {USING_UNIT_KEY}
        WHERE regexp_full_match(veh_lic_state_id, '[A-Z][A-Z]') AND veh_lic_state_id <> 'NA'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25)
    GROUP BY veh_make_id
    """,
    "vehicles",
    "veh_make_id",
    last=5,
)

CASUALTY_COUNTERPARTS = f"""
    SELECT p.crash_id AS person_crash_id, p.unit_nbr AS person_unit_nbr, prsn_type_id,
           prsn_injry_sev_id, p.death_cnt AS person_death_cnt, u.crash_id AS other_crash_id,
           u.unit_nbr AS other_unit_nbr, veh_make_id, veh_body_styl_id,
           u.death_cnt AS other_death_cnt
    FROM {sql.PERSONS} p JOIN {sql.UNITS} u ON p.crash_id = u.crash_id AND p.unit_nbr <> u.unit_nbr
    WHERE prsn_injry_sev_id IN ('KILLED', 'SERIOUS')
"""
