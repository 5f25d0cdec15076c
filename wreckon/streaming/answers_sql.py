"""Reference SQL for the expected output of the streaming jobs once all input is processed."""

from wreckon.functions.sql_text import rank_query
from wreckon.plans.drilldowns_sql import CASUALTIES_PER_MAKE

CASUALTY_RANKING = rank_query(CASUALTIES_PER_MAKE, "tot_casualties", "veh_make_id")

DAILY_REVISIONS = """
    SELECT filed_at::DATE AS filed_day, count(*) AS revisions,
           count(*) FILTER (received_at > filed_at + INTERVAL 24 HOUR) AS late_revisions,
           floor(max(epoch_us(received_at) - epoch_us(filed_at)) / 1e6)::BIGINT AS max_delay_seconds
    FROM (SELECT DISTINCT revision_id, filed_at, received_at FROM unit_revisions)
    GROUP BY filed_day
"""
