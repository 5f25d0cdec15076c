"""SQL equivalents of the cleaning row counts and the default validation rules."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import cast_integer
from wreckon.plans.quality_sql import LABEL_VARIANTS
from wreckon.schema import COLUMNS, TABLES

_RULES = [
    ("persons", "age", f"{cast_integer('prsn_age')} BETWEEN 0 AND 120"),
    ("persons", "killed", f"prsn_injry_sev_id <> 'KILLED' OR {sql.KILLED}"),
    (
        "units",
        "counts",
        f"{cast_integer('tot_injry_cnt')} >= 0 AND {cast_integer('death_cnt')} >= 0",
    ),
    ("units", "model_year", f"{cast_integer('veh_mod_year')} < 9999"),
]

CHECK_RECORD_RULES = sql.union_all(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (holds) AS passed_rows,
           count(*) FILTER (NOT holds) AS failed_rows, count(*) - count(holds) AS unknown_rows
    FROM (SELECT {condition} AS holds FROM {sql.distinct(table)})
    """ for table, rule, condition in _RULES)


def _mended(table: str) -> str:
    struct_fields = ", ".join(
        (
            f"""{column}: coalesce((
            SELECT usual_label FROM variants
            WHERE table_name = '{table}' AND column_name = '{column}' AND variant = {column}
        ), {column})"""
            if column.endswith("_id")
            else f"{column}: {column}"
        )
        for column in COLUMNS[table]
    )
    return f"(SELECT t AS raw, {{{struct_fields}}} AS mended FROM {table} t)"


def _retained_count_sql(table: str) -> str:
    if table == "units":
        return "SELECT count(*) FROM kept_units"
    unit_condition = (
        "AND raw.unit_nbr = u.unit_nbr" if "unit_nbr" in COLUMNS[table] else ""
    )
    return f"""
        SELECT count(DISTINCT mended) FROM {_mended(table)}
        JOIN kept_units u ON raw.crash_id = u.crash_id {unit_condition}
    """


_COUNTS = sql.union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS raw_rows,
           count(*) FILTER (mended IS DISTINCT FROM raw) AS mended_rows,
           count(DISTINCT mended) AS records, ({_retained_count_sql(table)}) AS kept_rows
    FROM {_mended(table)}
    """ for table in TABLES)

CLEAN_CRASH_TABLES = f"""
    WITH variants AS MATERIALIZED ({LABEL_VARIANTS}),
    kept_units AS (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE {sql.HAS_UNIT_KEY})
    SELECT table_name, raw_rows, mended_rows, raw_rows - records AS repeated_rows,
           records - kept_rows AS set_aside_rows, kept_rows
    FROM ({_COUNTS})
"""
