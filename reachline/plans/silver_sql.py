"""DuckDB SQL for the Silver tables."""

LATEST_PROFILE_ORDER = """
    load_timestamp DESC, npi DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    specialty DESC NULLS LAST, hcp_tier DESC NULLS LAST, license_state DESC NULLS LAST,
    institution_name DESC NULLS LAST, consent_status DESC NULLS LAST,
    do_not_contact_flag DESC NULLS LAST, business_unit_id DESC NULLS LAST, brand_id DESC NULLS LAST,
    import_date DESC NULLS LAST, source_file_name DESC
"""

IS_DO_NOT_CONTACT = "coalesce(upper(do_not_contact_flag) = 'TRUE', false)"

CURRENT_PROFILES = f"""
SELECT * FROM raw_hcp_subscriber
QUALIFY row_number() OVER (PARTITION BY subscriber_key ORDER BY {LATEST_PROFILE_ORDER}) = 1
     OR subscriber_key IS NULL
"""

PROFILE_PER_LOAD = f"""
SELECT * FROM raw_hcp_subscriber
WHERE subscriber_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscriber_key, load_timestamp ORDER BY {LATEST_PROFILE_ORDER}) = 1
"""

CURRENT_CONTACTS = """
SELECT * FROM raw_subscribers
WHERE subscriber_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscriber_key
    ORDER BY load_timestamp DESC, subscriber_id DESC NULLS LAST, email_address DESC NULLS LAST,
             subscriber_status DESC NULLS LAST, date_joined DESC NULLS LAST) = 1
"""

_SUBSCRIBER_COLUMNS = f"""
    p.* EXCLUDE (import_date, source_file_name, load_timestamp)
        REPLACE ({IS_DO_NOT_CONTACT} AS do_not_contact_flag),
    ifnull(c.subscriber_status, 'Active') AS subscriber_status
"""

SUBSCRIBER = f"""
SELECT {_SUBSCRIBER_COLUMNS}
FROM raw_hcp_subscriber p LEFT JOIN raw_subscribers c USING (subscriber_key)
"""

CURRENT_SUBSCRIBER = f"""
SELECT {_SUBSCRIBER_COLUMNS}
FROM ({CURRENT_PROFILES}) p LEFT JOIN ({CURRENT_CONTACTS}) c USING (subscriber_key)
"""

SUBSCRIBER_HISTORY = f"""
WITH loads AS (
    SELECT subscriber_key, specialty, hcp_tier, consent_status, {IS_DO_NOT_CONTACT} AS flagged,
           load_timestamp AS valid_from
    FROM ({PROFILE_PER_LOAD})
), starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY subscriber_key ORDER BY valid_from)
    QUALIFY lag(flagged) OVER w IS DISTINCT FROM flagged
         OR lag(specialty) OVER w IS DISTINCT FROM specialty
         OR lag(hcp_tier) OVER w IS DISTINCT FROM hcp_tier
         OR lag(consent_status) OVER w IS DISTINCT FROM consent_status
)
SELECT subscriber_key, row_number() OVER w AS version_no, specialty, hcp_tier, consent_status,
       flagged AS do_not_contact_flag, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY subscriber_key ORDER BY valid_from)
"""

ACTIVITY_LOG = "SELECT * EXCLUDE (load_timestamp) FROM raw_automation_activity_log"

JOURNEY_STATUS = "SELECT * EXCLUDE (load_timestamp) FROM raw_journey_status"

SUPPRESSION_STATE = "SELECT * EXCLUDE (load_timestamp) FROM raw_listsubscribers"

OUTREACH_ATTEMPT = """
SELECT job_id, subscriber_key, 'EMAIL' AS channel, event_date AS attempt_timestamp FROM raw_sent
"""

REACHED_EVENTS = """
SELECT subscriber_key, 'REACHED' AS event_type, NULL::VARCHAR AS event_detail,
       event_date AS event_timestamp
FROM raw_sent ANTI JOIN raw_bounce USING (subscriber_key)
"""

OUTREACH_EVENT = f"""
{REACHED_EVENTS}
UNION ALL
SELECT subscriber_key, event_type, coalesce(bounce_category, unsub_reason, link_name),
       coalesce(event_date, unsub_date_utc)
FROM (
    SELECT *, 'FAILED' AS event_type FROM raw_bounce
    UNION ALL BY NAME SELECT *, 'OPTED_OUT' AS event_type FROM raw_unsubscribe
    UNION ALL BY NAME SELECT *, 'OPENED' AS event_type FROM raw_open
    UNION ALL BY NAME SELECT *, 'CLICKED' AS event_type FROM raw_click
)
"""
