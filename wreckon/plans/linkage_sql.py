"""SQL equivalents of the record linkage jobs, using recursive CTEs and self-joins."""

from wreckon.functions import sql_text as sql

_VIN_RECORDS = f"""(
    SELECT upper(vin) AS vin, crash_id, unit_nbr, veh_make_id FROM units WHERE {sql.VALID_VIN}
)"""

_CRASH_LINKS = f"""
    SELECT DISTINCT x.crash_id AS a, y.crash_id AS b
    FROM {_VIN_RECORDS} x JOIN {_VIN_RECORDS} y USING (vin) WHERE x.crash_id <> y.crash_id
"""

# Connected components of ``nodes``: propagate the minimum label along ``links`` until convergence.
_COMPONENTS = """
    components(node, label) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT b, min(changed.label)
        FROM components changed JOIN links ON a = changed.node
        JOIN recurring.components held ON held.node = b
        WHERE changed.label < held.label GROUP BY b
    )
"""

REPEAT_CRASH_VEHICLES = f"""
    SELECT vin, count(DISTINCT s.crash_id) AS crashes,
           count(DISTINCT c.crash_id) AS charged_crashes,
           count(DISTINCT nullif(veh_make_id, 'NA')) AS makes,
           min(s.crash_id) AS first_crash_id, max(s.crash_id) AS last_crash_id
    FROM {_VIN_RECORDS} s LEFT JOIN charges c {sql.USING_UNIT_KEY}
    WHERE s.crash_id IS NOT NULL GROUP BY vin HAVING crashes >= 2
"""

LINKED_CRASH_GROUPS = f"""
    WITH RECURSIVE
    nodes AS (SELECT DISTINCT crash_id AS node FROM units WHERE crash_id IS NOT NULL),
    links AS ({_CRASH_LINKS}), {_COMPONENTS}
    SELECT node AS crash_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
    FROM components
"""

HOPS_FROM_HIT_AND_RUN = f"""
    WITH RECURSIVE links AS ({_CRASH_LINKS}),
    reached(crash_id, hops, origin_crash_id) USING KEY (crash_id) AS (
        SELECT DISTINCT crash_id, 0, crash_id FROM charges
        WHERE crash_id IS NOT NULL AND {sql.HIT_AND_RUN}
        UNION ALL
        SELECT b, min(hops) + 1, min(origin_crash_id) FROM reached JOIN links ON a = crash_id
        WHERE b NOT IN (SELECT crash_id FROM recurring.reached) GROUP BY b
    )
    FROM reached
"""

VIN_NEAR_MATCHES = f"""
    WITH masked AS (
        SELECT *, left(vin, differs_at - 1) || '?' || substr(vin, differs_at + 1) AS mask
        FROM (
            SELECT vin, count(DISTINCT crash_id) AS crashes, unnest(range(1, 18)) AS differs_at
            FROM {_VIN_RECORDS} GROUP BY vin)
    )
    SELECT a.vin AS vin_a, b.vin AS vin_b, a.differs_at::INTEGER AS differs_at,
           a.crashes AS crashes_a, b.crashes AS crashes_b
    FROM masked a JOIN masked b USING (mask) WHERE a.vin < b.vin
"""

TOW_OPERATOR_SPELLINGS = f"""
    WITH RECURSIVE nodes AS (
        SELECT upper(trim(veh_transp_name, ' ')) AS node, count(*) AS unit_rows FROM {sql.UNITS}
        WHERE node NOT IN ('', 'NA') GROUP BY node
    ), shortened AS (
        SELECT node, gap, left(node, gap) || substr(node, gap + 2) AS rest
        FROM (SELECT node, unnest(range(length(node))) AS gap FROM nodes)
    ), links AS (
        SELECT x.node AS a, y.node AS b FROM shortened x JOIN shortened y USING (gap, rest)
        UNION SELECT node, rest FROM shortened WHERE rest IN (SELECT node FROM nodes)
        UNION SELECT rest, node FROM shortened WHERE rest IN (SELECT node FROM nodes)
    ), {_COMPONENTS}
    SELECT node AS spelling,
           first(node) OVER (PARTITION BY label ORDER BY unit_rows DESC, node) AS canonical,
           unit_rows, sum(unit_rows) OVER (PARTITION BY label)::BIGINT AS group_rows
    FROM components JOIN nodes USING (node)
"""
