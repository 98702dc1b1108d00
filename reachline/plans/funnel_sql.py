"""DuckDB SQL for the funnel and lineage reports."""

from reachline.plans.checkpoints_sql import (
    FUNNEL_CHECKPOINTS,
    IS_EXCLUDED,
    IS_FAILED,
    IS_LOST,
    EXCLUSION_CASE,
)
from reachline.plans.silver_sql import LATEST_PROFILE_ORDER
from reachline.plans.star_sql import DIM_CHECKPOINT, DIM_REASON

LABELLED_CHECKPOINTS = f"""
SELECT * FROM ({FUNNEL_CHECKPOINTS})
JOIN ({DIM_CHECKPOINT}) USING (checkpoint_key) JOIN ({DIM_REASON}) USING (reason_key)
"""

HCP_FUNNEL = f"""
SELECT step_sequence, checkpoint_name, built_from, count() AS hcps_at_checkpoint,
       count() FILTER ({IS_EXCLUDED}) AS excluded, count() FILTER ({IS_FAILED}) AS failed
FROM ({LABELLED_CHECKPOINTS}) GROUP BY ALL ORDER BY step_sequence
"""

WHERE_AND_WHY_LOST = f"""
SELECT checkpoint_name, reason_description, responsible_party, responsible_party_type,
       if(reason_key IN (5, 6), 'Unexpected', 'Intentional') AS loss_classification,
       count() AS hcps_affected
FROM ({LABELLED_CHECKPOINTS}) WHERE reason_key > 0 GROUP BY ALL ORDER BY hcps_affected DESC
"""

LOSS_ROOT_CAUSE = f"""
SELECT responsible_party_type, count() AS hcps_affected
FROM ({LABELLED_CHECKPOINTS}) WHERE reason_key > 0 GROUP BY ALL ORDER BY hcps_affected DESC
"""

COMPLIANCE_LOSS = f"""
SELECT * FROM ({WHERE_AND_WHY_LOST}) WHERE responsible_party = 'Compliance_Team'
"""

BRAND_OPS_LOSS = (
    f"SELECT * FROM ({WHERE_AND_WHY_LOST}) WHERE responsible_party = 'Brand_Ops'"
)

UNKNOWN_POPULATION = f"""
SELECT checkpoint_name, count() AS unknown_hcp_count
FROM ({LABELLED_CHECKPOINTS}) WHERE reason_key < 0 AND {IS_LOST} GROUP BY ALL
"""

CHECKPOINT_SUMMARY = f"""
SELECT checkpoint_key, step_sequence, checkpoint_name, count() AS total_at_checkpoint,
       count() FILTER ({IS_LOST}) AS explained_loss
FROM ({LABELLED_CHECKPOINTS}) GROUP BY ALL
"""

# DuckDB's `/` is floating-point division, so round to hundredths using integer arithmetic.
FUNNEL_RECONCILIATION = f"""
WITH transitions AS (
    SELECT checkpoint_key AS from_checkpoint_key, lead(checkpoint_key) OVER w AS to_checkpoint_key,
           checkpoint_name AS from_checkpoint_name,
           lead(checkpoint_name) OVER w AS to_checkpoint_name,
           total_at_checkpoint AS input_count, lead(total_at_checkpoint) OVER w AS output_count,
           input_count - output_count AS raw_difference, explained_loss AS explained_difference,
           raw_difference - explained_loss AS unexplained_difference
    FROM ({CHECKPOINT_SUMMARY}) WINDOW w AS (ORDER BY checkpoint_key)
)
SELECT *, (sign(unexplained_difference)
           * ((abs(unexplained_difference) * 20000 + input_count) // (2 * input_count))
           * 0.01)::DECIMAL(18, 2) AS unexplained_pct
FROM transitions WHERE to_checkpoint_key = from_checkpoint_key + 1 ORDER BY from_checkpoint_key
"""

UNRECONCILED_TRANSITIONS = f"""
SELECT * FROM ({FUNNEL_RECONCILIATION}) WHERE raw_difference <> explained_difference
"""

QUALITY_SLA = f"""
SELECT from_checkpoint_name, to_checkpoint_name, unexplained_pct,
       if(unexplained_pct > 5, 'SLA_BREACH', 'OK') AS quality_status
FROM ({FUNNEL_RECONCILIATION}) ORDER BY unexplained_pct DESC
"""

EXECUTIVE_SUMMARY = f"""
SELECT printf(
    '%s started with %d HCPs, passed %d through, explained the loss of %d via known policy/consent'
    || ' reasons, and left %d (%s%%) unexplained -- %s',
    from_checkpoint_name, input_count, output_count, explained_difference, unexplained_difference,
    unexplained_pct::VARCHAR,
    if(unexplained_pct > 5, 'this exceeds the quality SLA and needs investigation.',
       'this is within the acceptable quality SLA.')) AS summary_sentence
FROM ({FUNNEL_RECONCILIATION}) ORDER BY from_checkpoint_key
"""

# Replicate each row into its load month and all later months, then recompute the funnel per month.
FUNNEL_BY_MONTH = f"""
WITH everything AS (
    SELECT *, 'profile' AS feed FROM raw_hcp_subscriber
    UNION ALL BY NAME SELECT *, 'list' AS feed FROM raw_listsubscribers
    UNION ALL BY NAME SELECT *, 'journey' AS feed FROM raw_journey_status
    UNION ALL BY NAME SELECT *, 'SENT' AS feed FROM raw_sent
    UNION ALL BY NAME SELECT *, 'FAILED' AS feed FROM raw_bounce
    UNION ALL BY NAME SELECT *, 'OPENED' AS feed FROM raw_open
    UNION ALL BY NAME SELECT *, 'CLICKED' AS feed FROM raw_click
    UNION ALL BY NAME SELECT *, 'OPTED_OUT' AS feed FROM raw_unsubscribe
), months AS (
    SELECT DISTINCT date_trunc('month', load_timestamp)::DATE AS month_start FROM everything
), known AS NOT MATERIALIZED (
    SELECT * FROM months JOIN everything ON load_timestamp < month_start + INTERVAL 1 MONTH
), judged AS (
    SELECT month_start, subscriber_key, {EXCLUSION_CASE} AS stop FROM known WHERE feed = 'profile'
    QUALIFY subscriber_key IS NULL OR row_number() OVER (
        PARTITION BY month_start, subscriber_key ORDER BY {LATEST_PROFILE_ORDER}) = 1
), listed AS (
    SELECT month_start, subscriber_key, list_status IS NOT DISTINCT FROM 'Held' AS held
    FROM judged
    LEFT JOIN (SELECT * FROM known WHERE feed = 'list') USING (month_start, subscriber_key)
    WHERE stop IS NULL AND subscriber_key IS NOT NULL
), steps (month_start, step, event_status) AS (
    SELECT month_start, step, if(step = stop[1], 'EXCLUDED', 'PASSED')
    FROM (SELECT *, unnest(generate_series(1, ifnull(stop[1], 4))) AS step FROM judged)
    WHERE step <= 2 OR subscriber_key IS NOT NULL
    UNION ALL
    SELECT month_start, 5, if(held, 'EXCLUDED', 'PASSED') FROM listed
    UNION ALL
    SELECT month_start, 6, journey_status FROM listed JOIN known USING (month_start, subscriber_key)
    WHERE NOT held AND feed = 'journey'
    UNION ALL
    SELECT month_start, 7, 'SENT' FROM known WHERE feed = 'SENT'
    GROUP BY month_start, subscriber_key
    UNION ALL
    SELECT month_start, 8, 'REACHED' FROM (SELECT * FROM known WHERE feed = 'SENT')
    ANTI JOIN (SELECT * FROM known WHERE feed = 'FAILED') USING (month_start, subscriber_key)
    UNION ALL
    SELECT month_start, if(feed = 'FAILED', 8, 9), feed FROM known
    WHERE feed IN ('FAILED', 'OPENED', 'CLICKED', 'OPTED_OUT')
)
SELECT month_start, step::BIGINT AS checkpoint_key, count() AS row_count,
       count() FILTER ({IS_EXCLUDED}) AS excluded, count() FILTER ({IS_FAILED}) AS failed
FROM steps GROUP BY ALL
"""

HCP_LINEAGE = f"""
SELECT if(c.subscriber_key IN (SELECT subscriber_key FROM raw_hcp_subscriber),
          c.subscriber_key, 'UNKNOWN') AS subscriber_key,
       step_sequence, checkpoint_name, event_status, reason_description, responsible_party
FROM ({LABELLED_CHECKPOINTS}) c ORDER BY 1, 2
"""

LINEAGE_LOOKUP = f"""
SELECT * FROM ({HCP_LINEAGE}) WHERE subscriber_key = 'HCP00002' ORDER BY step_sequence
"""
