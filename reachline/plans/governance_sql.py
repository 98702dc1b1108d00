"""DuckDB SQL for the role-based access control, data retention and compliance reports."""

from reachline.plans.silver_sql import (
    CURRENT_CONTACTS,
    IS_DO_NOT_CONTACT,
    PROFILE_PER_LOAD,
    SUBSCRIBER,
)
from reachline.plans.star_sql import DIM_SUBSCRIBER

_MASKED_NPI_EXPR = "'XXXXXXXXXX' || npi[-4:]"
_MASKED_EMAIL_EXPR = """
    if(contains(email_address[2:], '@'),
       email_address[1] || '***@' || string_split(email_address, '@')[-1], email_address)
"""

MASKED_NPI = f"""
SELECT 'DATA_ANALYST' AS role_name, subscriber_key, {_MASKED_NPI_EXPR} AS npi, load_timestamp
FROM raw_hcp_subscriber
UNION ALL SELECT 'PII_VIEWER', subscriber_key, npi, load_timestamp FROM raw_hcp_subscriber
"""

MASKED_EMAIL = f"""
SELECT 'DATA_ANALYST' AS role_name, subscriber_key, {_MASKED_EMAIL_EXPR} AS email_address, load_timestamp
FROM raw_subscribers
UNION ALL
SELECT 'BRAND_OPS_ADMIN', subscriber_key, email_address, load_timestamp FROM raw_subscribers
"""

GOVERNED_SUBSCRIBER = f"""
WITH subscriber AS ({SUBSCRIBER})
SELECT 'ACCOUNTADMIN' AS role_name, * FROM subscriber
UNION ALL
SELECT 'BRAND_OPS_ADMIN', * FROM subscriber WHERE business_unit_id = 'BU_PHARMA'
UNION ALL
SELECT 'DATA_ANALYST', * REPLACE ({_MASKED_NPI_EXPR} AS npi)
FROM subscriber WHERE business_unit_id = 'BU_VACCINES'
"""

_NPI_COUNT_EXPRS = f"count(npi), count() FILTER (npi = {_MASKED_NPI_EXPR})"

POLICY_ATTACHMENTS = f"""
SELECT * FROM (
    SELECT 'BRONZE.RAW_HCP_SUBSCRIBER', 'NPI', 'MASK_NPI', false, {_NPI_COUNT_EXPRS}
    FROM raw_hcp_subscriber
    UNION ALL
    SELECT 'BRONZE.RAW_SUBSCRIBERS', 'EMAIL_ADDRESS', 'MASK_EMAIL', false, count(email_address),
           count() FILTER (email_address = {_MASKED_EMAIL_EXPR})
    FROM raw_subscribers
    UNION ALL
    SELECT 'SILVER.SUBSCRIBER', 'NPI', 'MASK_NPI', true, {_NPI_COUNT_EXPRS} FROM ({SUBSCRIBER})
    UNION ALL
    SELECT 'SILVER.SUBSCRIBER', 'BUSINESS_UNIT_ID', 'RAP_BUSINESS_UNIT', true,
           count(business_unit_id), 0
    FROM ({SUBSCRIBER})
    UNION ALL
    SELECT 'GOLD.DIM_SUBSCRIBER', 'NPI', 'MASK_NPI', false, {_NPI_COUNT_EXPRS} FROM ({DIM_SUBSCRIBER})
) bindings (table_name, column_name, policy_name, is_required, governed_values, readable_values)
"""

ANONYMIZED_PROFILES = """
WITH leavers AS (FROM raw_subscribers WHERE subscriber_status = 'Unsubscribed')
SELECT * FROM raw_hcp_subscriber ANTI JOIN leavers USING (subscriber_key)
UNION ALL
SELECT * REPLACE ('ANONYMIZED' AS npi)
FROM raw_hcp_subscriber SEMI JOIN leavers USING (subscriber_key)
"""

EXPIRED_CONTACTS = f"""
WITH expired AS (
    SELECT subscriber_key, max(unsub_date_utc) AS unsubscribed_at
    FROM raw_unsubscribe JOIN ({CURRENT_CONTACTS}) USING (subscriber_key)
    WHERE subscriber_status = 'Unsubscribed'
    GROUP BY subscriber_key HAVING unsubscribed_at < TIMESTAMP '2026-07-01' - INTERVAL 400 DAY
)
SELECT *,
       (SELECT count() FROM raw_hcp_subscriber p
        WHERE p.subscriber_key = e.subscriber_key AND npi <> 'ANONYMIZED') AS npi_rows,
       (SELECT count() FROM raw_hcp_subscriber p
        WHERE p.subscriber_key = e.subscriber_key
          AND (first_name IS NOT NULL OR last_name IS NOT NULL)) AS name_rows,
       (SELECT count(email_address) FROM raw_subscribers c
        WHERE c.subscriber_key = e.subscriber_key) AS email_rows
FROM expired e
"""

SENDS_AFTER_OPT_OUT = """
SELECT subscriber_key, opted_out_at, count() AS late_sends, count(DISTINCT job_id) AS late_jobs,
       min(event_date) AS first_late_send, max(event_date) AS last_late_send
FROM raw_sent
JOIN (SELECT subscriber_key, min(unsub_date_utc) AS opted_out_at FROM raw_unsubscribe GROUP BY ALL)
    USING (subscriber_key)
WHERE event_date > opted_out_at GROUP BY ALL
"""

SENDS_AFTER_HARD_BOUNCE = """
SELECT subscriber_key, bounced_at, count() AS late_sends, count(DISTINCT job_id) AS late_jobs,
       min(event_date) AS first_late_send, max(event_date) AS last_late_send,
       EXISTS (FROM raw_listsubscribers l
               WHERE l.subscriber_key = s.subscriber_key AND list_status = 'Held') AS is_held
FROM raw_sent s
JOIN (SELECT subscriber_key, min(event_date) AS bounced_at FROM raw_bounce
      WHERE bounce_category ILIKE 'hard bounce' GROUP BY ALL) USING (subscriber_key)
WHERE event_date > bounced_at GROUP BY subscriber_key, bounced_at
"""

CONSENT_AT_SEND_TIME = f"""
WITH sends AS (
    SELECT job_id, subscriber_key, event_date,
           (SELECT max(p.load_timestamp) FROM raw_hcp_subscriber p
            WHERE p.subscriber_key = s.subscriber_key AND p.load_timestamp <= s.event_date)
               AS load_timestamp
    FROM raw_sent s
)
SELECT job_id, subscriber_key, event_date, load_timestamp AS profile_loaded_at, consent_status,
       CASE WHEN load_timestamp IS NULL THEN 'NO_PROFILE'
            WHEN consent_status IS DISTINCT FROM 'Opted-In' THEN 'NO_CONSENT'
            WHEN {IS_DO_NOT_CONTACT} THEN 'DO_NOT_CONTACT' ELSE 'ALLOWED' END AS verdict
FROM sends LEFT JOIN ({PROFILE_PER_LOAD}) USING (subscriber_key, load_timestamp)
"""

OPT_OUT_ATTRIBUTION = """
WITH moments AS (
    SELECT DISTINCT subscriber_key, unsub_date_utc FROM raw_unsubscribe
    WHERE subscriber_key IS NOT NULL AND unsub_date_utc IS NOT NULL
)
SELECT m.subscriber_key, unsub_date_utc,
       count(event_date) OVER (PARTITION BY m.subscriber_key, unsub_date_utc) AS prior_sends,
       job_id, event_date AS sent_at,
       (epoch_us(unsub_date_utc) - epoch_us(event_date)) // 1000000 AS seconds_to_opt_out
FROM moments m
LEFT JOIN raw_sent s ON s.subscriber_key = m.subscriber_key AND event_date <= unsub_date_utc
QUALIFY row_number() OVER (
    PARTITION BY m.subscriber_key, unsub_date_utc
    ORDER BY event_date DESC, job_id DESC NULLS LAST) = 1
"""

VISIBILITY_AFTER_EDITS = f"""
WITH granted (stage, role_name, unit) AS (
    VALUES (0, 'ACCOUNTADMIN', NULL), (0, 'BRAND_OPS_ADMIN', 'BU_PHARMA'),
           (1, 'ACCOUNTADMIN', NULL), (1, 'BRAND_OPS_ADMIN', 'BU_PHARMA'),
           (1, 'DATA_ANALYST', 'BU_PHARMA'), (1, 'DATA_ANALYST', 'BU_VACCINES'),
           (1, 'PII_VIEWER', 'BU_DEVICES'),
           (2, 'ACCOUNTADMIN', NULL), (2, 'DATA_ANALYST', 'BU_VACCINES'),
           (2, 'PII_VIEWER', 'BU_DEVICES')
)
SELECT stage::BIGINT AS stage, role_name, business_unit_id, count() AS visible_rows,
       count(npi) FILTER (role_name <> 'DATA_ANALYST' OR npi = {_MASKED_NPI_EXPR}) AS clear_npi_rows
FROM ({SUBSCRIBER}) JOIN granted ON unit IS NULL OR unit = business_unit_id
GROUP BY ALL
"""
