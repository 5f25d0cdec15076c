"""Plain SQL implementations of the rankings, cross-tabulations and co-occurrence counts."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import (
    CASUALTIES,
    CHARGES,
    USING_UNIT_KEY,
    PERSONS,
    UNITS,
    rank_query,
)

TOP_MAKES_PER_OWNER_ZIP = f"""
    SELECT ownr_zip,
           row_number() OVER (PARTITION BY ownr_zip ORDER BY count(*) DESC, veh_make_id)::INTEGER
               AS place,
           veh_make_id, count(*) AS "count"
    FROM {UNITS} WHERE ownr_zip IS NOT NULL AND veh_make_id <> 'NA'
    GROUP BY ownr_zip, veh_make_id QUALIFY place <= 3
"""

CRASHES_RANKED_BY_CASUALTIES = f"""
    SELECT row_number() OVER (ORDER BY sum({CASUALTIES}) DESC NULLS LAST, crash_id) AS place,
           crash_id, sum({CASUALTIES}) AS tot_casualties
    FROM {UNITS} WHERE crash_id IS NOT NULL GROUP BY crash_id
"""

CASUALTY_CUBE = f"""
    SELECT grouping(veh_make_id, veh_body_styl_id, veh_lic_state_id)::INTEGER AS rolled_up,
           veh_make_id, veh_body_styl_id, veh_lic_state_id, count(*) AS unit_rows,
           count(DISTINCT crash_id) AS crashes, sum({CASUALTIES}) AS tot_casualties
    FROM {UNITS} GROUP BY CUBE (veh_make_id, veh_body_styl_id, veh_lic_state_id) HAVING count(*) > 0
"""

_CRASH_FACTORS = """
    SELECT DISTINCT crash_id, factor FROM (
        SELECT crash_id,
               unnest([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id]) AS factor
        FROM units)
    WHERE crash_id IS NOT NULL AND factor NOT IN ('NA', 'NONE')
"""

CONTRIBUTING_FACTOR_RANKING = rank_query(
    f"""
    SELECT factor, count(*) AS crashes, count(fatal) AS fatal_crashes,
           count(fatal) / count(*) AS fatal_share
    FROM ({_CRASH_FACTORS}) LEFT JOIN (
        SELECT DISTINCT crash_id, true AS fatal FROM units WHERE {sql.cast_integer("death_cnt")} > 0
    ) USING (crash_id)
    GROUP BY factor
    """,
    "crashes",
    "factor",
)

FREQUENT_FACTOR_SETS = f"""
    WITH RECURSIVE present AS (
        SELECT *, count(DISTINCT crash_id) OVER () AS population FROM ({_CRASH_FACTORS})
    ), grown AS (
        SELECT DISTINCT crash_id, population, []::VARCHAR[] AS members FROM present
        UNION ALL
        SELECT crash_id, grown.population, list_append(members, factor)
        FROM grown JOIN present USING (crash_id)
        WHERE len(members) = 0 OR factor > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, factor)
            >= greatest(5, grown.population / 10000)
    )
    SELECT array_to_string(members, '|') AS factors, len(members)::INTEGER AS set_size,
           count(*) AS crashes, count(*) / population AS support
    FROM grown WHERE len(members) > 0 GROUP BY members, population
"""

MAKE_PAIRS_IN_CRASHES = """
    WITH present AS (
        SELECT crash_id, veh_make_id AS make, count(*) OVER (PARTITION BY veh_make_id) AS own
        FROM units WHERE crash_id IS NOT NULL AND veh_make_id <> 'NA' GROUP BY crash_id, veh_make_id
    )
    SELECT a.make AS make_a, b.make AS make_b, count(*) AS crashes,
           count(*) * (SELECT count(DISTINCT crash_id) FROM present) / (a.own * b.own) AS lift
    FROM present a JOIN present b USING (crash_id) WHERE a.make < b.make
    GROUP BY a.make, b.make, a.own, b.own
"""

CHARGE_TERMS = f"""
    WITH worded AS (
        SELECT *, [upper(w) FOR w IN regexp_extract_all(charge, '[A-Za-z0-9]+')] AS tokens
        FROM {CHARGES}
    ), terms AS (
        SELECT crash_id, charge, words, unnest(list_distinct([
            array_to_string(tokens[i:i + words - 1], ' ') FOR i IN range(1, len(tokens) - words + 2)
        ])) AS term
        FROM (SELECT *, unnest([1, 2, 3]) AS words FROM worded)
    )
    SELECT term, words, count(*) AS charge_rows, count(DISTINCT crash_id) AS crashes,
           count(*) FILTER (charge NOT LIKE '%SPEED%' AND NOT {sql.HIT_AND_RUN}) AS unfiltered_rows
    FROM terms GROUP BY term, words HAVING count(*) >= 2
"""

LICENCE_CONDITION_OUTCOMES = f"""
    SELECT kind, entry, count(*) AS drivers, count(c.hit) AS charged, count(k.hit) AS killed
    FROM (
        SELECT crash_id, unit_nbr, 'endorsement' AS kind, drvr_lic_endors_id AS entry
        FROM endorsements
        UNION SELECT crash_id, unit_nbr, 'restriction', drvr_lic_restric_id FROM restrictions)
    LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr, 1 AS hit FROM charges) c {USING_UNIT_KEY}
    LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr, 1 AS hit FROM persons WHERE {sql.KILLED}) k
        {USING_UNIT_KEY}
    WHERE {sql.HAS_UNIT_KEY} AND entry IS NOT NULL GROUP BY kind, entry
"""

AIRBAG_FATALITY_BY_DAMAGE = f"""
    SELECT damage_level,
           count(*) FILTER (deployed) AS deployed_drivers,
           avg(died) FILTER (deployed) AS deployed_death_rate,
           count(*) FILTER (NOT deployed) AS undeployed_drivers,
           avg(died) FILTER (NOT deployed) AS undeployed_death_rate
    FROM (
        SELECT *, prsn_airbag_id LIKE 'DEPLOYED%' AS deployed, if({sql.KILLED}, 1, 0) AS died
        FROM {PERSONS})
    JOIN (SELECT crash_id, unit_nbr, max({sql.level()}) AS damage_level FROM units GROUP BY ALL)
        {USING_UNIT_KEY}
    WHERE prsn_type_id = 'DRIVER' AND (deployed OR prsn_airbag_id = 'NOT DEPLOYED')
      AND damage_level IS NOT NULL
    GROUP BY damage_level
"""

UNRECORDED_ALCOHOL_BY_STATE = f"""
    SELECT drvr_lic_state_id, count(DISTINCT (crash_id, unit_nbr)) AS over_limit,
           over_limit - count(DISTINCT (crash_id, unit_nbr)) FILTER ({sql.ALCOHOL}) AS unrecorded,
           unrecorded / over_limit AS unrecorded_share
    FROM persons JOIN units {USING_UNIT_KEY}
    WHERE prsn_type_id LIKE 'DRIVER%' AND {sql.cast_decimal("prsn_bac_test_rslt")} >= 0.08
    GROUP BY drvr_lic_state_id
"""

FAULT_RATIO_BY_AGE = f"""
    WITH roles AS (
        SELECT crash_id, unit_nbr, max(if(
            upper(trim(contrib_factr_1_id, ' ')) NOT IN ('NA', 'NONE')
            OR upper(trim(contrib_factr_2_id, ' ')) NOT IN ('NA', 'NONE'),
            1, 0)) AS caused
        FROM units WHERE {sql.HAS_UNIT_KEY} GROUP BY crash_id, unit_nbr
        WINDOW crash AS (PARTITION BY crash_id)
        QUALIFY count(*) OVER crash = 2 AND sum(caused) OVER crash = 1
    ), drivers AS (
        SELECT DISTINCT crash_id, unit_nbr, {sql.cast_integer("prsn_age")} // 10 * 10 AS age_from
        FROM persons
        WHERE prsn_type_id LIKE 'DRIVER%' AND {sql.cast_integer("prsn_age")} BETWEEN 0 AND 120
    )
    SELECT age_from, sum(caused)::BIGINT AS at_fault, count(*) - at_fault AS blameless,
           at_fault / nullif(blameless, 0) AS fault_ratio
    FROM drivers JOIN roles {USING_UNIT_KEY} GROUP BY age_from
"""
