"""DuckDB SQL for the HCP-, segment- and institution-level reports."""

from reachline.plans.checkpoints_sql import (
    FUNNEL_CHECKPOINTS,
    IS_LOST,
    IS_PASSED,
    KNOWN_CHECKPOINTS,
    EXCLUSION_CASE,
)
from reachline.plans.silver_sql import (
    CURRENT_CONTACTS,
    CURRENT_PROFILES,
    LATEST_PROFILE_ORDER,
    IS_DO_NOT_CONTACT,
)
from reachline.plans.star_sql import DIM_REASON

FUNNEL_BY_SEGMENT = f"""
WITH placed AS (
    SELECT checkpoint_key, event_status, p.subscriber_key AS matched_key, specialty, hcp_tier,
           if(p.subscriber_key IS NULL, 'UNKNOWN', p.business_unit_id) AS business_unit_id
    FROM ({FUNNEL_CHECKPOINTS}) c
    LEFT JOIN ({CURRENT_PROFILES}) p ON c.subscriber_key = p.subscriber_key
)
SELECT 3 - grouping(business_unit_id) - grouping(specialty) - grouping(hcp_tier) AS segment_level,
       business_unit_id, specialty, hcp_tier, checkpoint_key, count() AS row_count,
       count() FILTER ({IS_LOST}) AS lost_rows, count(DISTINCT matched_key) AS hcps
FROM placed GROUP BY checkpoint_key, ROLLUP (business_unit_id, specialty, hcp_tier)
"""

FUNNEL_DISTINCT_HCPS = f"""
WITH visits AS (
    SELECT subscriber_key, checkpoint_key, bool_or({IS_PASSED}) AS passed,
           bool_or({IS_LOST}) AS lost
    FROM ({KNOWN_CHECKPOINTS}) GROUP BY ALL
), streaks AS (
    SELECT *, sum(passed::INT) OVER (PARTITION BY subscriber_key ORDER BY checkpoint_key) AS passes
    FROM visits
)
SELECT checkpoint_key, count(subscriber_key) AS hcps, count() FILTER (passed) AS passed_hcps,
       count() FILTER (lost) AS lost_hcps,
       count() FILTER (passes = checkpoint_key) AS unbroken_hcps
FROM range(1, 10) steps (checkpoint_key) LEFT JOIN streaks USING (checkpoint_key)
GROUP BY checkpoint_key
"""

HCP_FINAL_OUTCOME = f"""
WITH visits AS ({KNOWN_CHECKPOINTS}), first_losses AS (
    SELECT DISTINCT subscriber_key, checkpoint_key AS first_loss_checkpoint, reason_key
    FROM visits WHERE {IS_LOST}
    QUALIFY rank() OVER (PARTITION BY subscriber_key ORDER BY checkpoint_key) = 1
)
SELECT subscriber_key, furthest_checkpoint, first_loss_checkpoint, reason_key, responsible_party
FROM (SELECT subscriber_key, max(checkpoint_key) AS furthest_checkpoint FROM visits GROUP BY ALL)
LEFT JOIN first_losses USING (subscriber_key) LEFT JOIN ({DIM_REASON}) USING (reason_key)
"""

UNEXPLAINED_LOSS_HCPS = f"""
WITH visits AS ({FUNNEL_CHECKPOINTS})
SELECT subscriber_key, checkpoint_key AS from_checkpoint_key, count() AS stranded_rows,
       EXISTS (FROM raw_hcp_subscriber p WHERE p.subscriber_key = here.subscriber_key) AS is_known
FROM visits here
WHERE subscriber_key IS NOT NULL AND checkpoint_key < 9 AND NOT {IS_LOST} AND NOT EXISTS (
    FROM visits later
    WHERE later.subscriber_key = here.subscriber_key
      AND later.checkpoint_key = here.checkpoint_key + 1)
GROUP BY subscriber_key, checkpoint_key
"""

TOP_LOSS_INSTITUTIONS = f"""
WITH staff AS (
    SELECT subscriber_key, institution_name,
           count() OVER (PARTITION BY institution_name) AS institution_hcps
    FROM ({CURRENT_PROFILES}) WHERE subscriber_key IS NOT NULL AND institution_name IS NOT NULL
), losses AS (
    SELECT reason_key, institution_name, institution_hcps,
           count(DISTINCT subscriber_key) AS lost_hcps
    FROM ({FUNNEL_CHECKPOINTS}) JOIN staff USING (subscriber_key) WHERE reason_key > 0 GROUP BY ALL
)
SELECT reason_key,
       row_number() OVER (PARTITION BY reason_key ORDER BY lost_hcps DESC, institution_name)
           AS loss_rank,
       institution_name, lost_hcps, institution_hcps, lost_hcps / institution_hcps AS loss_rate
FROM losses QUALIFY loss_rank <= 10
"""

_READY_KEYS = f"""
SELECT subscriber_key FROM ({FUNNEL_CHECKPOINTS})
WHERE checkpoint_key = 5 AND event_status = 'PASSED'
"""

SEND_READY_AUDIENCE = f"""
SELECT subscriber_key, business_unit_id, brand_id, specialty, hcp_tier, email_address,
       (SELECT count() FROM raw_listsubscribers l
        WHERE l.subscriber_key = p.subscriber_key AND list_status = 'Held') AS held_rows
FROM ({CURRENT_PROFILES}) p LEFT JOIN ({CURRENT_CONTACTS}) USING (subscriber_key)
WHERE subscriber_key IN ({_READY_KEYS})
"""

SENDS_TO_EXCLUDED_HCPS = f"""
WITH exclusions AS (
    SELECT DISTINCT subscriber_key, checkpoint_key, reason_key
    FROM ({FUNNEL_CHECKPOINTS}) ANTI JOIN ({_READY_KEYS}) USING (subscriber_key)
    WHERE event_status = 'EXCLUDED' AND checkpoint_key <= 5
)
SELECT subscriber_key, checkpoint_key, reason_key, count() AS sends,
       count(DISTINCT job_id) AS jobs, max(event_date) AS last_send
FROM exclusions JOIN raw_sent USING (subscriber_key) GROUP BY ALL
"""

RULE_CHANGE_IMPACT = f"""
WITH lists AS (
    SELECT subscriber_key, count() = count() FILTER (list_status = 'Held') AS all_held,
           count() = count() FILTER (list_status IN ('Held', 'Bounced', 'Unsubscribed')) AS all_bad
    FROM raw_listsubscribers GROUP BY subscriber_key
), people AS (
    SELECT *, consent_status IS DISTINCT FROM 'Opted-In' OR {IS_DO_NOT_CONTACT} AS refuses,
           ifnull(specialty, '') AS field
    FROM ({CURRENT_PROFILES}) LEFT JOIN lists USING (subscriber_key)
    WHERE subscriber_key IS NOT NULL
)
SELECT CASE WHEN refuses THEN 'CONSENT'
            WHEN field NOT IN ('Oncology', 'Cardiology', 'Endocrinology') THEN 'SPECIALTY'
            WHEN hcp_tier = 'Tier3' THEN 'TIER'
            WHEN all_held THEN 'SUPPRESSED' ELSE 'READY' END AS current_outcome,
       CASE WHEN refuses THEN 'CONSENT'
            WHEN field NOT IN ('Oncology', 'Cardiology', 'Nephrology', 'Neurology') THEN 'SPECIALTY'
            WHEN all_bad THEN 'SUPPRESSED' ELSE 'READY' END AS proposed_outcome,
       count() AS hcps
FROM people GROUP BY ALL
"""

TIER3_RECENT_ENGAGEMENT = f"""
WITH events AS (
    SELECT *, event_date > TIMESTAMP '2026-07-01' - INTERVAL 90 DAY AS is_recent
    FROM (SELECT subscriber_key, event_date, 'open' AS kind FROM raw_open
          UNION ALL SELECT subscriber_key, event_date, 'click' FROM raw_click)
)
SELECT subscriber_key, count() FILTER (is_recent AND kind = 'open') AS recent_opens,
       count() FILTER (is_recent AND kind = 'click') AS recent_clicks,
       max(event_date) AS last_engaged_at, count() FILTER (is_recent) > 0 AS recently_engaged
FROM ({FUNNEL_CHECKPOINTS}) LEFT JOIN events USING (subscriber_key)
WHERE reason_key = 4 GROUP BY subscriber_key
"""

# Recompute each key's readiness on each of its load dates, using all its rows loaded by that date.
READINESS_CHANGES = f"""
WITH days AS (
    SELECT subscriber_key, load_timestamp::DATE AS day FROM raw_hcp_subscriber
    UNION SELECT subscriber_key, load_timestamp::DATE FROM raw_listsubscribers
), profiled AS (
    SELECT subscriber_key, day, {EXCLUSION_CASE} AS stop
    FROM days JOIN raw_hcp_subscriber USING (subscriber_key) WHERE load_timestamp::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_key, day ORDER BY {LATEST_PROFILE_ORDER}) = 1
), listed AS (
    SELECT subscriber_key, day, bool_and(list_status IS NOT DISTINCT FROM 'Held') AS all_held
    FROM days JOIN raw_listsubscribers USING (subscriber_key) WHERE load_timestamp::DATE <= day
    GROUP BY ALL
), flips AS (
    SELECT subscriber_key, day, ifnull(stop, if(all_held, [5, 5], NULL)) AS loss
    FROM profiled LEFT JOIN listed USING (subscriber_key, day)
    QUALIFY (loss IS NULL)
        <> lag(loss IS NULL, 1, false) OVER (PARTITION BY subscriber_key ORDER BY day)
)
SELECT subscriber_key, day AS change_date,
       CASE WHEN loss IS NOT NULL THEN 'DROPPED'
            WHEN day = min(day) OVER (PARTITION BY subscriber_key) THEN 'JOINED'
            ELSE 'RETURNED' END AS change_type,
       loss[1]::BIGINT AS checkpoint_key, loss[2]::BIGINT AS reason_key, responsible_party
FROM flips LEFT JOIN ({DIM_REASON}) r ON r.reason_key = loss[2]
"""
