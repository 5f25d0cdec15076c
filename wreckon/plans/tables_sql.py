"""Plain SQL implementations of the derived tables."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import (
    CHARGES,
    USING_UNIT_KEY,
    PERSONS,
    UNITS,
    cast_integer,
    level,
)
from wreckon.schema import ALL_FACTOR_COLUMNS, TABLES

TYPED_UNITS = f"""
    SELECT crash_id, unit_nbr, ownr_zip, {cast_integer("veh_mod_year")} AS veh_mod_year,
           {cast_integer("tot_injry_cnt")} AS tot_injry_cnt, {cast_integer("death_cnt")} AS death_cnt,
           CASE veh_parked_fl WHEN 'Y' THEN true WHEN 'N' THEN false END AS veh_parked_fl,
           CASE veh_hnr_fl WHEN 'Y' THEN true WHEN 'N' THEN false END AS veh_hnr_fl,
           greatest({level("veh_dmag_scl_1_id")}, {level("veh_dmag_scl_2_id")}) AS damage_level
    FROM {UNITS}
"""

CASUALTIES_BY_POSITION = f"""
    SELECT crash_id, unit_nbr, veh_make_id, {sql.CASUALTIES} AS tot_casualties_cnt FROM {UNITS}
"""

FLATTEN_FACTOR_FIELDS = sql.union_all(
    f"SELECT crash_id, unit_nbr, '{column}' AS column_name, {column} AS field_value FROM {UNITS}"
    for column in ALL_FACTOR_COLUMNS
)

CHARGE_LISTS_PER_CRASH = f"""
    SELECT crash_id, count(charge) AS wordings,
           coalesce(string_agg(charge, ', ' ORDER BY filed DESC, charge), '') AS charge_list
    FROM (SELECT crash_id, charge, count(*) AS filed FROM {CHARGES} GROUP BY crash_id, charge)
    WHERE crash_id IS NOT NULL GROUP BY crash_id
"""


def _crash_subquery(measure: str, table: str) -> str:
    return f"(SELECT {measure} FROM {sql.distinct(table)} t WHERE t.crash_id = crashes.crash_id)"


def _unit_total(column: str) -> str:
    return f"coalesce({_crash_subquery(f'sum({cast_integer(column)})', 'units')}, 0)::BIGINT"


CRASH_SUMMARY = f"""
    SELECT crash_id,
           {", ".join(f"{_crash_subquery('count(*)', table)} AS {table[:-1]}_rows" for table in TABLES)},
           {_unit_total("tot_injry_cnt")} AS injuries,
           {_unit_total("death_cnt")} AS deaths,
           coalesce({_crash_subquery(f"bool_or({sql.ALCOHOL})", "units")}, false) AS alcohol,
           coalesce({_crash_subquery("bool_or(charge LIKE '%SPEED%')", "charges")}, false) AS speeding,
           coalesce({_crash_subquery(f"bool_or({sql.HIT_AND_RUN})", "charges")}, false) AS hit_and_run
    FROM ({" UNION ".join(f"SELECT crash_id FROM {table}" for table in TABLES)}) crashes
    WHERE crash_id IS NOT NULL
"""


def _unit_list_subquery(column: str, table: str) -> str:
    agg_expr = f"string_agg(DISTINCT {column}, '|' ORDER BY {column})"
    return (
        f"(SELECT crash_id, unit_nbr, {agg_expr} AS listed FROM {table} GROUP BY ALL)"
    )


UNIT_DRIVER_TABLE = f"""
    SELECT u.crash_id, u.unit_nbr, vin, veh_make_id, veh_body_styl_id,
           u.death_cnt AS unit_death_cnt,
           prsn_type_id, prsn_age, prsn_gndr_id, drvr_lic_type_id, drvr_zip,
           p.death_cnt AS person_death_cnt, coalesce(filed, 0) AS charge_rows,
           coalesce(e.listed, '') AS endorsement_list, coalesce(r.listed, '') AS restriction_list
    FROM {UNITS} u
    LEFT JOIN {PERSONS} p {USING_UNIT_KEY}
    LEFT JOIN (SELECT crash_id, unit_nbr, count(*) AS filed FROM {CHARGES} GROUP BY ALL) {USING_UNIT_KEY}
    LEFT JOIN {_unit_list_subquery("drvr_lic_endors_id", "endorsements")} e {USING_UNIT_KEY}
    LEFT JOIN {_unit_list_subquery("drvr_lic_restric_id", "restrictions")} r {USING_UNIT_KEY}
"""
