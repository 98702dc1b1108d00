"""DuckDB SQL for the data quality checks."""

from reachline.model.feeds import FEEDS
from reachline.plans.checkpoints_sql import (
    FUNNEL_CHECKPOINTS,
    KNOWN_CHECKPOINTS,
    EXCLUSION_CASE,
)
from reachline.plans.silver_sql import LATEST_PROFILE_ORDER, SUBSCRIBER
from reachline.plans.star_sql import DIM_CHECKPOINT, DIM_SUBSCRIBER

ALL_RAW_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT *, '{feed.label}' AS target_table FROM {feed.table}" for feed in FEEDS
)

FEED_LAYOUTS = " UNION ALL ".join(
    f"SELECT '{feed.file_name}' AS source_file, '{feed.label}' AS target_table,"
    f" {list(feed.columns)} AS column_names"
    for feed in FEEDS
)

LAYER_ROW_COUNTS = f"""
SELECT count() FILTER (layer = 1) AS bronze_row_count,
       count() FILTER (layer = 2) AS silver_row_count,
       count() FILTER (layer = 3) - 1 AS gold_row_count
FROM (SELECT 1 AS layer FROM raw_hcp_subscriber
      UNION ALL SELECT 2 FROM ({SUBSCRIBER}) UNION ALL SELECT 3 FROM ({DIM_SUBSCRIBER}))
"""

SUBSCRIBER_KEY_PROBLEMS = f"""
SELECT subscriber_key,
       (SELECT count() FROM raw_hcp_subscriber p WHERE p.subscriber_key = s.subscriber_key)
           AS hcp_rows,
       (SELECT count() FROM raw_subscribers c WHERE c.subscriber_key = s.subscriber_key)
           AS status_rows,
       count() AS silver_rows, if(subscriber_key = 'UNKNOWN', 'RESERVED', 'REPEATED') AS problem
FROM ({SUBSCRIBER}) s WHERE subscriber_key IS NOT NULL
GROUP BY subscriber_key HAVING silver_rows > 1 OR subscriber_key = 'UNKNOWN'
"""

FACT_GRAIN_BREAKS = f"""
SELECT subscriber_key, checkpoint_key, count() AS row_count,
       count(DISTINCT event_status) AS distinct_statuses
FROM ({KNOWN_CHECKPOINTS}) GROUP BY ALL HAVING row_count > 1
"""

ORPHAN_KEYS_BY_FEED = f"""
WITH known AS (
    SELECT subscriber_key FROM raw_hcp_subscriber WHERE subscriber_key IS NOT NULL
), judged AS (
    SELECT target_table, subscriber_key, load_timestamp,
           subscriber_key IS NOT NULL AND subscriber_key NOT IN (FROM known) AS is_orphan,
           upper(trim(subscriber_key, ' ')) IN (SELECT upper(trim(subscriber_key, ' ')) FROM known)
               AS is_alike
    FROM ({ALL_RAW_ROWS})
)
SELECT target_table, count(load_timestamp) AS total_rows,
       total_rows - count(subscriber_key) AS null_key_rows,
       count() FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT subscriber_key) FILTER (is_orphan) AS orphan_keys,
       count() FILTER (is_orphan AND is_alike) AS recoverable_rows
FROM ({FEED_LAYOUTS}) LEFT JOIN judged USING (target_table)
WHERE target_table NOT IN ('RAW_HCP_SUBSCRIBER', 'RAW_AUTOMATION_ACTIVITY_LOG')
GROUP BY target_table
"""

LATE_ARRIVAL_PROFILE = f"""
WITH delays AS (
    SELECT target_table,
           load_timestamp::DATE - coalesce(event_date, unsub_date_utc, entry_timestamp)::DATE
               AS delay_days
    FROM ({ALL_RAW_ROWS})
    WHERE target_table IN (
        'RAW_SENT', 'RAW_BOUNCE', 'RAW_OPEN', 'RAW_CLICK', 'RAW_UNSUBSCRIBE', 'RAW_JOURNEY_STATUS')
), shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY target_table, delay_days IS NULL ORDER BY delay_days)
                  AS share
    FROM delays
)
SELECT target_table, delay_days, count() AS row_count,
       max(share) FILTER (delay_days IS NOT NULL) AS cumulative_share
FROM shares GROUP BY target_table, delay_days
"""

SOURCE_CROSS_CHECK = f"""
WITH filters AS (
    SELECT checkpoint_key, checkpoint_name AS activity_name,
           ['Consent & DNC filter', 'Specialty eligibility filter', 'Tier / engagement filter',
            'Final send-ready filter'][checkpoint_key - 1] AS check_name
    FROM ({DIM_CHECKPOINT}) WHERE checkpoint_key BETWEEN 2 AND 5
), latest AS (
    FROM raw_automation_activity_log
    QUALIFY row_number() OVER (
        PARTITION BY activity_name
        ORDER BY run_timestamp DESC NULLS LAST, run_id DESC NULLS LAST,
                 excluded_count DESC NULLS LAST) = 1
)
SELECT check_name, count() FILTER (event_status = 'EXCLUDED') AS recomputed_count,
       excluded_count AS automation_studio_reported_count
FROM filters LEFT JOIN latest USING (activity_name)
LEFT JOIN ({FUNNEL_CHECKPOINTS}) USING (checkpoint_key)
GROUP BY check_name, excluded_count
"""

# Recompute audience eligibility as of each run's timestamp.
SOURCE_CROSS_CHECK_BY_RUN = f"""
WITH runs AS (
    SELECT activity_name, run_id, run_timestamp, checkpoint_key,
           max(excluded_count) AS reported_count
    FROM raw_automation_activity_log JOIN ({DIM_CHECKPOINT}) ON checkpoint_name = activity_name
    WHERE checkpoint_key BETWEEN 2 AND 5 AND run_timestamp IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT subscriber_key, load_timestamp, {EXCLUSION_CASE} AS stop,
           row_number() OVER (ORDER BY {LATEST_PROFILE_ORDER}) AS precedence
    FROM raw_hcp_subscriber
), judged AS (
    SELECT run_timestamp, subscriber_key, stop
    FROM (SELECT DISTINCT run_timestamp FROM runs) JOIN ranked ON load_timestamp <= run_timestamp
    QUALIFY subscriber_key IS NULL
         OR precedence = min(precedence) OVER (PARTITION BY run_timestamp, subscriber_key)
), exclusions AS (
    SELECT run_timestamp, stop[1] AS checkpoint_key, 1 AS one FROM judged
    WHERE stop[1] = 2 OR (stop IS NOT NULL AND subscriber_key IS NOT NULL)
    UNION ALL
    SELECT run_timestamp, 5, 1 FROM judged JOIN raw_listsubscribers USING (subscriber_key)
    WHERE stop IS NULL AND list_status = 'Held' AND load_timestamp <= run_timestamp
)
SELECT activity_name, run_id, run_timestamp, reported_count, count(one) AS recomputed_count,
       recomputed_count - reported_count AS difference
FROM runs LEFT JOIN exclusions USING (run_timestamp, checkpoint_key)
GROUP BY activity_name, run_id, run_timestamp, reported_count
"""

ACTIVITY_LOG_PROBLEMS = f"""
WITH reports AS (
    SELECT DISTINCT run_id, checkpoint_key, activity_name, input_count, output_count, excluded_count
    FROM raw_automation_activity_log JOIN ({DIM_CHECKPOINT}) ON checkpoint_name = activity_name
    WHERE checkpoint_key BETWEEN 2 AND 5 AND run_id IS NOT NULL
), steps AS (
    SELECT *, count() OVER (PARTITION BY run_id, checkpoint_key) AS variants FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY run_id, checkpoint_key
        ORDER BY input_count DESC NULLS LAST, output_count DESC NULLS LAST,
                 excluded_count DESC NULLS LAST) = 1
), judged AS (
    SELECT s.run_id, s.activity_name,
           unnest([if(s.variants > 1, 'CONFLICT', NULL),
                   if(s.input_count + s.output_count + s.excluded_count IS NULL,
                      'INCOMPLETE', NULL),
                   if(s.output_count + s.excluded_count <> s.input_count, 'ARITHMETIC', NULL),
                   if(earlier.output_count <> s.input_count, 'HANDOVER', NULL)]) AS problem,
           s.input_count, s.output_count, s.excluded_count, earlier.output_count AS previous_output
    FROM steps s
    LEFT JOIN steps earlier
        ON earlier.run_id = s.run_id AND earlier.checkpoint_key = s.checkpoint_key - 1
)
SELECT * FROM judged WHERE problem IS NOT NULL
"""

DUPLICATE_CLUSTERS = """
WITH RECURSIVE held AS (
    SELECT subscriber_key,
           if(regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000', 'npi ' || npi, NULL)
               AS id
    FROM raw_hcp_subscriber WHERE subscriber_key IS NOT NULL
    UNION
    SELECT subscriber_key, if(regexp_full_match(address, '[^@]+@[^@]+'), 'mail ' || address, NULL)
    FROM (SELECT *, lower(trim(email_address, ' ')) AS address FROM raw_subscribers)
    WHERE subscriber_key IS NOT NULL
), links AS (
    SELECT DISTINCT a.subscriber_key AS here, b.subscriber_key AS there
    FROM held a JOIN held b USING (id)
), reachable (subscriber_key, here) AS (
    SELECT subscriber_key, subscriber_key FROM held
    UNION
    SELECT subscriber_key, there FROM reachable JOIN links USING (here)
)
SELECT subscriber_key, min(here) AS cluster_key, count(DISTINCT here) AS cluster_size
FROM reachable GROUP BY subscriber_key
"""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,]*),"""

PARSED_RECORDS = f"""
SELECT file_path, record_no, source_file, target_table, column_names,
       record_no = min(record_no) OVER file AS is_header,
       count() OVER file - 1 AS data_records, max(landed_at) OVER file AS load_timestamp,
       [nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
        FOR text IN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
FROM landing_records JOIN ({FEED_LAYOUTS}) ON source_file = string_split(file_path, '/')[-1]
WINDOW file AS (PARTITION BY file_path)
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

REJECTED_VALUES = rf"""
SELECT file_path, record_no, column_name, bad_value, data_records AS rows_withheld
FROM (SELECT *, unnest(column_names) AS column_name, unnest(fields) AS bad_value
      FROM ({PARSED_RECORDS}) WHERE NOT is_header)
WHERE bad_value IS NOT NULL AND CASE
    WHEN column_name IN ('input_count', 'output_count', 'excluded_count')
        THEN NOT regexp_full_match(bad_value, '[+-]?\d+') OR try_cast(bad_value AS BIGINT) IS NULL
    WHEN column_name IN ('event_date', 'entry_timestamp', 'run_timestamp', 'unsub_date_utc')
        THEN NOT regexp_full_match(bad_value, '{_TIMESTAMP_PATTERN}')
             OR try_cast(bad_value AS TIMESTAMP) IS NULL
END
"""

SHAPE_DRIFT = f"""
SELECT file_path, len(column_names) AS expected_fields,
       max(len(fields)) FILTER (is_header) AS header_fields,
       bool_or(is_header AND [lower(ifnull(name, '')) FOR name IN fields] = column_names)
           AS header_matches,
       count() FILTER (NOT is_header) AS data_records,
       count() FILTER (NOT is_header AND len(fields) < len(column_names)) AS short_records,
       count() FILTER (NOT is_header AND len(fields) > len(column_names)) AS long_records
FROM ({PARSED_RECORDS}) GROUP BY file_path, expected_fields
"""
