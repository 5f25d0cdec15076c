"""SQL implementations of the data quality checks."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import UNITS, cast_integer
from wreckon.plans.ingest_sql import CSV_RECORDS
from wreckon.schema import COLUMNS, ARCHIVE_MEMBERS, TABLES

_EXPECTED_SCHEMAS = ", ".join(
    f"('{table}', '{ARCHIVE_MEMBERS[table]}', {COLUMNS[table]})" for table in TABLES
)


def _list_difference(left: str, right: str) -> str:
    difference = f"[n FOR n IN list_distinct({left}) IF NOT list_contains({right}, n)]"
    return f"coalesce(array_to_string(list_sort({difference}), ','), '')"


VALIDATE_CSV_FILES = f"""
    {CSV_RECORDS}
    SELECT file_path, table_name, count(fields) AS records,
           count(*) FILTER (len(fields) < len(names)) AS short_records,
           count(*) FILTER (len(fields) > len(names)) AS long_records,
           {_list_difference("expected", "names")} AS missing_columns,
           {_list_difference("names", "expected")} AS unknown_columns
    FROM headers
    JOIN (VALUES {_EXPECTED_SCHEMAS}) t(table_name, member, expected) ON ends_with(file_path, member)
    LEFT JOIN records USING (file_path)
    GROUP BY file_path, table_name, names, expected
"""

COLUMN_PROFILE = sql.union_all(f"""
    SELECT '{table}' AS table_name, column_name, count(cell) AS total_rows,
           count(cell) - count(value) AS null_rows,
           count(*) FILTER (value IN {sql.SENTINELS}) AS sentinel_rows,
           count({cast_integer("value")}) AS integer_rows,
           count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
    FROM unnest({columns}) names(column_name) LEFT JOIN (
        SELECT column_name, value, 1 AS cell
        FROM {sql.distinct(table)} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    GROUP BY column_name
    """ for table, columns in COLUMNS.items())

_UNIT_TESTS = """
    WHEN unit_nbr IS NULL THEN 'null_unit'
    WHEN NOT EXISTS (FROM units u WHERE u.crash_id = t.crash_id AND u.unit_nbr = t.unit_nbr)
        THEN 'unknown_unit'
"""

ORPHAN_ROWS_AUDIT = sql.union_all(f"""
    SELECT '{table}' AS table_name, status, count(*) AS row_count FROM (
        SELECT CASE
            WHEN crash_id IS NULL THEN 'null_crash'
            WHEN NOT EXISTS (FROM units u WHERE u.crash_id = t.crash_id) THEN 'unknown_crash'
            {_UNIT_TESTS if "unit_nbr" in COLUMNS[table] else ""}
            ELSE 'matched' END AS status
        FROM {sql.distinct(table)} t)
    GROUP BY status
    """ for table in TABLES if table != "units")

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in sorted(COLUMNS["units"])
)

CONFLICTING_UNIT_KEYS = f"""
    SELECT crash_id, unit_nbr, count(*) AS versions,
           concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
    FROM {UNITS} WHERE {sql.HAS_UNIT_KEY} GROUP BY crash_id, unit_nbr HAVING count(*) > 1
"""

RECONCILE_INJURY_COUNTS = f"""
    SELECT crash_id, unit_nbr, tot_injry_cnt, death_cnt, reason FROM (
        SELECT *, CASE
            WHEN serious + minor + possible + injured + dead IS NULL THEN 'unreadable'
            WHEN least(serious, minor, possible, injured, dead) < 0 THEN 'negative'
            WHEN injured <> serious + minor + possible THEN 'total_mismatch'
            WHEN dead = 0 AND EXISTS (
                FROM persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
                AND {cast_integer("p.death_cnt")} > 0) THEN 'death_missing' END AS reason
        FROM (
            SELECT *, {cast_integer("incap_injry_cnt")}::BIGINT AS serious,
                   {cast_integer("nonincap_injry_cnt")} AS minor,
                   {cast_integer("poss_injry_cnt")} AS possible,
                   {cast_integer("tot_injry_cnt")} AS injured, {cast_integer("death_cnt")} AS dead
            FROM {UNITS}) u)
    WHERE reason IS NOT NULL
"""

LABEL_VARIANTS = sql.union_all(f"""
    SELECT '{table}' AS table_name, column_name, variant,
           first(variant) OVER (
               PARTITION BY column_name, upper(trim(variant, ' ')) ORDER BY count(*) DESC, variant
           ) AS usual_label,
           count(*) AS variant_rows
    FROM {sql.distinct(table)} UNPIVOT (variant FOR column_name IN (COLUMNS('_id$')))
    WHERE column_name <> 'crash_id' GROUP BY column_name, variant QUALIFY variant <> usual_label
    """ for table in TABLES)

REUSED_CITATION_NUMBERS = f"""
    SELECT citation_nbr, count(DISTINCT crash_id) AS crashes,
           min(crash_id) AS first_crash_id, max(crash_id) AS last_crash_id
    FROM charges WHERE citation_nbr <> '' AND citation_nbr NOT IN {sql.SENTINELS}
    GROUP BY citation_nbr HAVING crashes > 1
"""

CANDIDATE_KEY_AUDIT = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, '{",".join(key)}' AS key_columns,
           coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS largest_group,
           coalesce(sum(n) FILTER (({" || ".join(key)}) IS NULL), 0)::BIGINT AS null_key_rows,
           repeated_keys + null_key_rows = 0 AS is_key
    FROM (SELECT {", ".join(key)}, count(*) AS n FROM {sql.distinct(table)} GROUP BY ALL)
    """
    for table in TABLES
    for key in (
        ["crash_id"],
        ["crash_id", "unit_nbr"],
        ["crash_id", "unit_nbr", "prsn_nbr"],
    )
    if key[-1] in COLUMNS[table]
)
