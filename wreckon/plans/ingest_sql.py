"""SQL equivalents of the ingestion jobs, excluding those that read ZIP archives."""

from wreckon.functions import sql_text as sql
from wreckon.schema import COLUMNS, TABLES

LOAD_CRASH_CATALOG = sql.union_all(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows,
           count(*) AS kept_rows, count(DISTINCT crash_id) AS crashes
    FROM {sql.distinct(table)}
    """ for table in TABLES)

DEDUP_ROWS = "SELECT DISTINCT * FROM units"

# Shared CTEs: ``headers`` holds each file's column ``names``, and ``records`` each row's ``fields``.
CSV_RECORDS = r"""
    WITH lines AS (
        SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
        FROM (SELECT file_path, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM csv_files)
    ), split AS (
        SELECT *, [
            nullif(if(regexp_full_match(f, '".*"'), replace(f[2:-2], '\"', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ] AS fields
        FROM lines
    ), headers AS (
        SELECT file_path, [lower(f) FOR f IN fields] AS names FROM split WHERE line_number = 1
    ), records AS (
        SELECT file_path, fields FROM split WHERE line_number > 1 AND line <> ''
    )
"""

SCAN_CSV = f"""
    {CSV_RECORDS}
    SELECT file_path,
           {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in COLUMNS["persons"])}
    FROM records JOIN headers USING (file_path)
    WHERE ends_with(file_path, 'Primary_Person_use.csv')
"""

SCAN_CSV_INFERRED = f"""
    {CSV_RECORDS}, cells AS (
        SELECT string_split(file_path, '/')[-1] AS file_name, column_name,
               fields[list_position(names, column_name)] AS cell,
               regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
               regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                   AS is_number
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
        LEFT JOIN records USING (file_path)
    )
    SELECT file_name, column_name,
           CASE WHEN count(cell) = 0 OR NOT bool_and(is_number) THEN 'string'
                WHEN NOT bool_and(is_whole) THEN 'double'
                WHEN count(try_cast(cell AS INTEGER)) = count(cell) THEN 'int'
                WHEN count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           count(cell) AS filled,
           CASE WHEN bool_and(is_number) THEN max(try_cast(cell AS DOUBLE)) END AS largest
    FROM cells GROUP BY file_name, column_name
"""

EXPORT_TABLE = sql.union_all(
    f"SELECT DISTINCT '{file_format}' AS file_format, nullif(COLUMNS(*), '') FROM charges"
    for file_format in ("csv", "json", "parquet", "orc")
)
