"""Plain SQL implementations of the revision jobs."""

from wreckon.functions import sql_text as sql
from wreckon.functions.sql_text import UNIT_COLUMNS

NEW_UNIT_ROWS = f"SELECT {UNIT_COLUMNS} FROM unit_revisions EXCEPT FROM units"

LATEST_REVISIONS = f"""
    SELECT revision_id, {UNIT_COLUMNS} FROM unit_revisions WHERE {sql.HAS_UNIT_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY filed_at DESC NULLS LAST, revision_id DESC) = 1
"""

MERGE_UNIT_REVISIONS = f"""
    SELECT {UNIT_COLUMNS}, revision_id FROM ({LATEST_REVISIONS})
    UNION ALL
    SELECT *, NULL FROM {sql.UNITS} ANTI JOIN unit_revisions {sql.USING_UNIT_KEY}
"""

UNIT_FIELD_CHANGES = f"""
    SELECT revision_id, column_name, crash_id, unit_nbr,
           lag(revision_id) OVER history AS previous_revision_id,
           lag(new_value) OVER history AS old_value, new_value
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM unit_revisions WHERE {sql.HAS_UNIT_KEY})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        COLUMNS(* EXCLUDE (revision_id, filed_at, crash_id, unit_nbr))))
    WINDOW history AS (
        PARTITION BY crash_id, unit_nbr, column_name ORDER BY filed_at NULLS FIRST, revision_id)
    QUALIFY previous_revision_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
