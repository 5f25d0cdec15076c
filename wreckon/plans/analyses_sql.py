"""Reference SQL for the thirteen analyses and their answers, using plain, unoptimized joins."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import CHARGES, DAMAGES, PERSONS, UNITS, rank_query

MALE_FATALITY_CRASHES = f"""
    SELECT crash_id, count(*) AS "count" FROM {PERSONS}
    WHERE prsn_gndr_id = 'MALE' AND {sql.KILLED}
    GROUP BY crash_id HAVING count(*) > 2
"""

TWO_WHEELERS = "SELECT DISTINCT * FROM units WHERE veh_body_styl_id LIKE '%MOTORCYCLE%'"

MAKES_IN_FATAL_NO_AIRBAG_CRASHES = f"""
    SELECT DISTINCT crash_id, veh_make_id FROM units
    WHERE crash_id IN (SELECT crash_id FROM persons WHERE {sql.KILLED_WITHOUT_AIRBAG})
"""

FATAL_NO_AIRBAG_MAKES = rank_query(
    f"""
    SELECT veh_make_id, count(*) AS "count" FROM ({MAKES_IN_FATAL_NO_AIRBAG_CRASHES}) GROUP BY 1
    """,
    '"count"',
    "veh_make_id",
    last=5,
)

LICENSED_HIT_AND_RUN = f"""
    SELECT DISTINCT crash_id, drvr_lic_type_id, charge FROM persons JOIN charges USING (crash_id)
    WHERE prsn_type_id = 'DRIVER' AND drvr_lic_type_id NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
      AND {sql.HIT_AND_RUN}
"""

TOP_STATE_NON_FEMALE = f"""
    SELECT drvr_lic_state_id, count(*) AS "count" FROM {PERSONS} WHERE prsn_gndr_id <> 'FEMALE'
    GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
"""

CASUALTY_MAKES = rank_query(
    f"""
    SELECT veh_make_id, sum({sql.CASUALTIES}) AS tot_casualties FROM {UNITS}
    WHERE veh_make_id <> 'NA' GROUP BY veh_make_id
    """,
    "tot_casualties",
    "veh_make_id",
    first=3,
    last=5,
)

ETHNICITIES_BY_BODY_STYLE = f"""
    SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS "count"
    FROM {UNITS} JOIN {PERSONS} USING (crash_id)
    WHERE veh_body_styl_id NOT IN {sql.SENTINELS} AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY veh_body_styl_id, prsn_ethnicity_id
"""

TOP_ETHNICITY_BY_BODY_STYLE = rank_query(
    f"""
    FROM ({ETHNICITIES_BY_BODY_STYLE}) QUALIFY row_number() OVER (
        PARTITION BY veh_body_styl_id ORDER BY "count" DESC, prsn_ethnicity_id) = 1
    """,
    '"count"',
    "veh_body_styl_id",
)

ALCOHOL_PAIRS_BY_ZIP = f"""
    SELECT drvr_zip, count(*) AS "count" FROM {UNITS} JOIN {PERSONS} USING (crash_id)
    WHERE drvr_zip IS NOT NULL AND {sql.ALCOHOL} GROUP BY drvr_zip
"""

ALCOHOL_ZIP_CODES = rank_query(ALCOHOL_PAIRS_BY_ZIP, '"count"', "drvr_zip", last=5)

NO_PROPERTY_DAMAGE_UNITS = f"""
    SELECT * FROM {UNITS} JOIN {DAMAGES} USING (crash_id) WHERE {sql.NO_DAMAGE_NOTE}
"""

INSURED_SEVERE_NO_PROPERTY = f"""
    {NO_PROPERTY_DAMAGE_UNITS} AND {sql.SEVERE_DAMAGE}
    AND fin_resp_type_id = 'PROOF OF LIABILITY INSURANCE'
"""

ANY_INSURANCE_SEVERE_NO_PROPERTY = (
    f"{NO_PROPERTY_DAMAGE_UNITS} AND {sql.SEVERE_DAMAGE} AND {sql.INSURED}"
)

COMMON_STATES = f"""
    SELECT veh_lic_state_id FROM {UNITS} WHERE {sql.cast_integer("veh_lic_state_id")} IS NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 25
"""

COMMON_COLOURS = f"""
    SELECT veh_color_id FROM {UNITS} WHERE veh_color_id <> 'NA'
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
"""

SPEEDING_MAKES = rank_query(
    f"""
    SELECT veh_make_id, count(*) AS "count"
    FROM {CHARGES} JOIN {PERSONS} USING (crash_id) JOIN {UNITS} USING (crash_id)
    WHERE charge LIKE '%SPEED%' AND {sql.FULL_LICENCE}
      AND veh_lic_state_id IN ({COMMON_STATES}) AND veh_color_id IN ({COMMON_COLOURS})
    GROUP BY veh_make_id
    """,
    '"count"',
    "veh_make_id",
    last=5,
)

BODY_STYLE_BREAKDOWN = f"""
    SELECT prsn_ethnicity_id, count(*) AS "count" FROM {UNITS} JOIN {PERSONS} USING (crash_id)
    WHERE veh_body_styl_id = 'POLICE MOTORCYCLE' GROUP BY prsn_ethnicity_id
"""

_ROW_COUNT = "count(*)"
_CRASH_COUNT = "count(DISTINCT crash_id)"
_MAKE_LIST = "string_agg(veh_make_id, ', ' ORDER BY place)"
_STYLE_ETHNICITY_LIST = (
    "string_agg(veh_body_styl_id || '=' || prsn_ethnicity_id, '; ' ORDER BY place)"
)
_ANSWERS = [
    (MALE_FATALITY_CRASHES, _ROW_COUNT),
    (TWO_WHEELERS, _ROW_COUNT),
    (FATAL_NO_AIRBAG_MAKES, _MAKE_LIST),
    (LICENSED_HIT_AND_RUN, _ROW_COUNT),
    (TOP_STATE_NON_FEMALE, "min(drvr_lic_state_id)"),
    (CASUALTY_MAKES, _MAKE_LIST),
    (TOP_ETHNICITY_BY_BODY_STYLE, _STYLE_ETHNICITY_LIST),
    (ALCOHOL_ZIP_CODES, "string_agg(drvr_zip, ',' ORDER BY place)"),
    (INSURED_SEVERE_NO_PROPERTY, _CRASH_COUNT),
    (SPEEDING_MAKES, _MAKE_LIST),
    (BODY_STYLE_BREAKDOWN, 'coalesce(sum("count"), 0)'),
    (ANY_INSURANCE_SEVERE_NO_PROPERTY, _CRASH_COUNT),
    (NO_PROPERTY_DAMAGE_UNITS, _CRASH_COUNT),
]

STUDY_ANSWERS = sql.union_all(f"""
    SELECT {number} AS analysis, count(*) AS result_rows, coalesce({answer}::VARCHAR, '') AS answer
    FROM ({query})
    """ for number, (query, answer) in enumerate(_ANSWERS, 1))
