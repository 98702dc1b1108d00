"""DuckDB SQL for the operational checks."""

from reachline.plans.funnel_sql import QUALITY_SLA
from reachline.plans.quality_sql import (
    ALL_RAW_ROWS,
    FEED_LAYOUTS,
    LAYER_ROW_COUNTS,
    SOURCE_CROSS_CHECK,
)
from reachline.reports.views import VIEW_MEASURES

INGEST_FRESHNESS = f"""
WITH latest AS (
    SELECT target_table, max(load_timestamp) AS last_loaded
    FROM ({FEED_LAYOUTS}) LEFT JOIN ({ALL_RAW_ROWS}) USING (target_table) GROUP BY ALL
)
SELECT *,
       (epoch(TIMESTAMP '2026-07-01' - date_trunc('hour', last_loaded)) / 3600)::BIGINT
           AS hours_since_load,
       if(hours_since_load <= 24, 'OK', 'BREACH') AS freshness_status
FROM latest ORDER BY hours_since_load DESC NULLS FIRST
"""

LOAD_GAPS = f"""
WITH loaded AS (
    SELECT DISTINCT target_table, load_timestamp::DATE AS day FROM ({ALL_RAW_ROWS})
), missed AS (
    SELECT target_table, unnest(range(min(day), DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM loaded GROUP BY target_table
    EXCEPT FROM loaded
)
SELECT target_table, min(day) AS first_missed, max(day) AS last_missed, count() AS missed_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY target_table ORDER BY day))::INT AS island
      FROM missed)
GROUP BY target_table, island
"""

REFRESHES = """
SELECT qualified_name AS dynamic_table_name, statement_id, refresh_start_time, target_lag_sec,
       epoch(date_trunc('second', refresh_end_time) - date_trunc('second', data_timestamp))::BIGINT
           AS lag_sec,
       ifnull(lag_sec > 2 * target_lag_sec, false) AS is_slow
FROM warehouse_history
WHERE lower(qualified_name[:9]) = 'outreach.' AND refresh_start_time IS NOT NULL
"""

_LAST_WEEK_REFRESHES = (
    f"SELECT * FROM ({REFRESHES}) WHERE refresh_start_time > TIMESTAMP '2026-06-24'"
)
_LAST_MONTH_STATEMENTS = (
    "SELECT * FROM warehouse_history WHERE start_time > TIMESTAMP '2026-06-01'"
)

REFRESH_LAG = f"""
SELECT dynamic_table_name, target_lag_sec, avg(lag_sec) AS mean_lag_sec,
       max(lag_sec) AS max_lag_sec,
       if(max_lag_sec > 2 * target_lag_sec, 'BREACH', 'OK') AS lag_status
FROM ({_LAST_WEEK_REFRESHES}) GROUP BY dynamic_table_name, target_lag_sec
"""

SUSTAINED_LAG = f"""
SELECT dynamic_table_name, count() FILTER (is_slow AND was_slow) AS consecutive_breaches
FROM (SELECT *, lag(is_slow) OVER (
          PARTITION BY dynamic_table_name ORDER BY refresh_start_time, statement_id) AS was_slow
      FROM ({_LAST_WEEK_REFRESHES}))
GROUP BY ALL
"""

USAGE_TRACKING = rf"""
SELECT statement_id, query_text, user_name, start_time, total_elapsed_time FROM ({_LAST_MONTH_STATEMENTS})
WHERE regexp_matches(lower(query_text), '(?s)semantic\.vw.')
ORDER BY start_time DESC, statement_id DESC LIMIT 200
"""

RETIREMENT_GATE = f"""
SELECT *, notice_days >= 90 AND recent_queries = 0 AS can_retire
FROM (
    SELECT object_name, DATE '2026-07-01' - noticed::DATE AS notice_days,
           (SELECT count() FROM ({_LAST_MONTH_STATEMENTS})
            WHERE regexp_matches(
                lower(query_text), '(?s)' || replace(lower(object_name), '_', '.')))
               AS recent_queries
    FROM (VALUES ('FACT_PROGRAM_RECONCILIATION', '2026-03-03'),
                 ('FACT_FUNNEL_RECONCILIATION', '2026-02-01'),
                 ('DEPRECATED_VW_DAILY_DROPS', '2026-06-01')) deprecations (object_name, noticed)
)
"""

# Split the query text on dots: one token ends with the layer name, the next starts with the object name.
_OBJECT_REFERENCES = rf"""
SELECT statement_id, user_name, start_time, upper(regexp_extract(piece, '\w+$')) AS layer,
       upper(regexp_extract(next_piece, '^\w+')) AS object_name
FROM (SELECT *, unnest(string_split(query_text, '.')) AS piece,
             unnest(string_split(query_text, '.')[2:]) AS next_piece
      FROM ({_LAST_MONTH_STATEMENTS}) WHERE qualified_name IS NULL)
WHERE object_name <> ''
"""

GOLD_DIRECT_ACCESS = f"""
SELECT user_name, object_name, count(DISTINCT statement_id) AS statements,
       max(start_time) AS last_used
FROM ({_OBJECT_REFERENCES}) WHERE layer = 'GOLD' AND user_name IS DISTINCT FROM 'svc_analyst' GROUP BY ALL
"""

VIEW_USAGE = f"""
SELECT view_name, view_name IN {list(VIEW_MEASURES)} AS is_published,
       count(DISTINCT statement_id) AS statements, count(DISTINCT user_name) AS users,
       max(start_time) AS last_used
FROM (SELECT *, lower(object_name) AS view_name FROM ({_OBJECT_REFERENCES}) WHERE layer = 'SEMANTIC')
FULL JOIN (SELECT unnest({list(VIEW_MEASURES)}) AS view_name) USING (view_name)
GROUP BY view_name
"""

HEALTH_REPORT = f"""
SELECT check_name, subject, observed, breached FROM (
    SELECT 'ingest_freshness', target_table, hours_since_load::DOUBLE, freshness_status = 'BREACH'
    FROM ({INGEST_FRESHNESS})
    UNION ALL
    SELECT 'refresh_lag', dynamic_table_name, max_lag_sec, lag_status = 'BREACH'
    FROM ({REFRESH_LAG})
    UNION ALL
    SELECT 'quality_sla', from_checkpoint_name, unexplained_pct, quality_status = 'SLA_BREACH'
    FROM ({QUALITY_SLA})
    UNION ALL
    SELECT 'source_cross_check', check_name,
           recomputed_count - automation_studio_reported_count AS gap, ifnull(gap <> 0, true)
    FROM ({SOURCE_CROSS_CHECK})
    UNION ALL
    SELECT 'layer_row_counts', 'subscriber', silver_row_count - gold_row_count,
           list_unique([bronze_row_count, silver_row_count, gold_row_count]) > 1
    FROM ({LAYER_ROW_COUNTS})
    UNION ALL
    SELECT 'usage_tracking', 'views', count(), false FROM ({USAGE_TRACKING})
) findings (check_name, subject, observed, breached)
"""
