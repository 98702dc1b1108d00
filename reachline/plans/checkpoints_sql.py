"""DuckDB reference SQL for checkpoint rows: subscriber key, checkpoint, reason and status."""

from reachline.plans.silver_sql import (
    CURRENT_PROFILES,
    IS_DO_NOT_CONTACT,
    OUTREACH_EVENT,
)

IS_PASSED = "ifnull(event_status IN ('ENTERED', 'PASSED', 'SENT', 'REACHED', 'OPENED', 'CLICKED'), false)"
IS_EXCLUDED = "ifnull(event_status = 'EXCLUDED', false)"
IS_FAILED = "ifnull(event_status IN ('FAILED', 'OPTED_OUT'), false)"
IS_LOST = f"({IS_EXCLUDED} OR {IS_FAILED})"
FLAG_COLUMNS = f"{IS_PASSED} AS passed_flag, {IS_EXCLUDED} AS excluded_flag, {IS_FAILED} AS failed_flag"

# Evaluates to [checkpoint_key, reason_key] for an excluded profile, or null for an eligible one.
EXCLUSION_CASE = f"""
    CASE WHEN consent_status <> 'Opted-In' THEN [2, 1]
         WHEN {IS_DO_NOT_CONTACT} THEN [2, 2]
         WHEN consent_status IS NULL THEN [2, -1]
         WHEN ifnull(specialty, '') NOT IN ('Oncology', 'Cardiology', 'Endocrinology') THEN [3, 3]
         WHEN hcp_tier = 'Tier3' THEN [4, 4]
    END
"""

FUNNEL_CHECKPOINTS = f"""
WITH judged AS (
    SELECT subscriber_key, {EXCLUSION_CASE} AS stop FROM ({CURRENT_PROFILES})
), listed AS (
    SELECT subscriber_key, list_status IS NOT DISTINCT FROM 'Held' AS held
    FROM judged LEFT JOIN raw_listsubscribers USING (subscriber_key)
    WHERE stop IS NULL AND subscriber_key IS NOT NULL
), steps (subscriber_key, step, reason, status) AS (
    SELECT subscriber_key, step, if(step = stop[1], stop[2], -1),
           if(step = stop[1], 'EXCLUDED', if(step = 1, 'ENTERED', 'PASSED'))
    FROM (SELECT *, unnest(generate_series(1, ifnull(stop[1], 4))) AS step FROM judged)
    WHERE step <= 2 OR subscriber_key IS NOT NULL
    UNION ALL
    SELECT subscriber_key, 5, if(held, 5, -1), if(held, 'EXCLUDED', 'PASSED') FROM listed
    UNION ALL
    SELECT subscriber_key, 6, -1, journey_status
    FROM listed JOIN raw_journey_status USING (subscriber_key) WHERE NOT held
    UNION ALL
    SELECT subscriber_key, 7, -1, 'SENT' FROM raw_sent GROUP BY subscriber_key
    UNION ALL
    SELECT subscriber_key, if(event_type IN ('FAILED', 'REACHED'), 8, 9),
           ifnull(MAP {{'FAILED': 6, 'OPTED_OUT': 7}}[event_type], -1), event_type
    FROM ({OUTREACH_EVENT})
)
SELECT subscriber_key, step::BIGINT AS checkpoint_key, reason::BIGINT AS reason_key,
       status AS event_status
FROM steps
"""

FLAGGED_CHECKPOINTS = f"SELECT *, {FLAG_COLUMNS} FROM ({FUNNEL_CHECKPOINTS})"

KNOWN_CHECKPOINTS = f"""
SELECT * FROM ({FUNNEL_CHECKPOINTS}) SEMI JOIN raw_hcp_subscriber USING (subscriber_key)
"""

_SELECT_BY_CHECKPOINT = f"SELECT * FROM ({FUNNEL_CHECKPOINTS}) WHERE checkpoint_key ="
ENTRY_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 1"
CONSENT_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 2"
SPECIALTY_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 3"
TIER_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 4"
SUPPRESSION_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 5"
JOURNEY_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 6"
ATTEMPT_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 7"
CONTACT_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 8"
ENGAGEMENT_CHECKPOINT = f"{_SELECT_BY_CHECKPOINT} 9"
