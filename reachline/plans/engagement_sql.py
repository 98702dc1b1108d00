"""DuckDB SQL for delivery and engagement reports, plus exact results for validating estimates."""

from reachline.plans.silver_sql import CURRENT_CONTACTS

MESSAGES = """
SELECT job_id, subscriber_key, min(event_date) AS sent_at,
       EXISTS (FROM raw_bounce r WHERE r.job_id = s.job_id AND r.subscriber_key = s.subscriber_key)
           AS was_bounced,
       EXISTS (FROM raw_open r WHERE r.job_id = s.job_id AND r.subscriber_key = s.subscriber_key)
           AS was_opened,
       EXISTS (FROM raw_click r WHERE r.job_id = s.job_id AND r.subscriber_key = s.subscriber_key)
           AS was_clicked,
       EXISTS (FROM raw_bounce r WHERE r.subscriber_key = s.subscriber_key) AS ever_bounced
FROM raw_sent s WHERE job_id IS NOT NULL AND subscriber_key IS NOT NULL
GROUP BY job_id, subscriber_key
"""

SEND_JOB_PERFORMANCE = f"""
SELECT job_id, count() AS recipients, count() FILTER (was_bounced) AS bounced,
       recipients - bounced AS delivered, count() FILTER (NOT ever_bounced) AS funnel_reached,
       count() FILTER (was_opened) AS opened, count() FILTER (was_clicked) AS clicked,
       opened / nullif(delivered, 0) AS open_rate
FROM ({MESSAGES}) GROUP BY job_id
"""

DOMAIN_DELIVERABILITY = f"""
WITH events AS (
    SELECT subscriber_key, false AS is_bounce, NULL AS bounce_category FROM raw_sent
    UNION ALL SELECT subscriber_key, true, bounce_category FROM raw_bounce
)
SELECT nullif(trim(lower(regexp_extract(email_address, '@([^@]*)$', 1)), ' '), '') AS mail_domain,
       count() FILTER (NOT is_bounce) AS sends, count() FILTER (is_bounce) AS bounces,
       count() FILTER (lower(bounce_category) = 'hard bounce') AS hard_bounces,
       count(DISTINCT subscriber_key) FILTER (is_bounce) AS bounced_keys,
       bounces / nullif(sends, 0) AS bounce_rate
FROM events LEFT JOIN ({CURRENT_CONTACTS}) USING (subscriber_key) GROUP BY mail_domain
"""

JOURNEY_COHORT_ENGAGEMENT = """
WITH entrants AS (
    SELECT subscriber_key, min(entry_timestamp) AS entered_at,
           date_trunc('month', entered_at)::DATE AS cohort_month
    FROM raw_journey_status WHERE subscriber_key IS NOT NULL GROUP BY subscriber_key
), events AS (
    SELECT subscriber_key, event_date FROM raw_open
    UNION ALL SELECT subscriber_key, event_date FROM raw_click
)
SELECT cohort_month, date_diff('month', cohort_month, event_date::DATE) AS months_since,
       cohort_size, count(DISTINCT subscriber_key) AS engaged_hcps,
       engaged_hcps / cohort_size AS engaged_share
FROM (SELECT *, count() OVER (PARTITION BY cohort_month) AS cohort_size FROM entrants)
JOIN events USING (subscriber_key)
WHERE event_date >= entered_at GROUP BY cohort_month, months_since, cohort_size
"""

EXACT_DISTINCT_REACH = """
SELECT event_type, date_trunc('month', event_date)::DATE AS month_start, count() AS event_rows,
       count(DISTINCT subscriber_key) AS hcps
FROM (SELECT 'SENT' AS event_type, subscriber_key, event_date FROM raw_sent
      UNION ALL SELECT 'OPENED', subscriber_key, event_date FROM raw_open
      UNION ALL SELECT 'CLICKED', subscriber_key, event_date FROM raw_click)
WHERE subscriber_key IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_type, ROLLUP (month_start)
"""

SORTED_OPEN_DELAYS = f"""
SELECT date_trunc('month', sent_at)::DATE AS month_start, list(delay ORDER BY delay) AS delays
FROM (
    SELECT sent_at, (epoch_us(min(event_date)) - epoch_us(sent_at)) / 1e6 AS delay
    FROM ({MESSAGES}) JOIN raw_open USING (job_id, subscriber_key)
    WHERE event_date >= sent_at GROUP BY job_id, subscriber_key, sent_at
) GROUP BY ALL
"""

OPENS_PER_KEY = """
SELECT subscriber_key, count() AS opens FROM raw_open WHERE subscriber_key IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_RATES = f"""
SELECT subscriber_key, count() AS jobs, avg(was_opened::INT) AS open_rate,
       avg(was_clicked::INT) AS click_rate
FROM ({MESSAGES}) GROUP BY subscriber_key HAVING jobs >= 5
"""


def _build_baseline_scores_sql(
    response_table: str, outcome_column: str, score_expr: str
) -> str:
    """Build SQL that scores post-cutoff messages by the subscriber's smoothed historical rate."""
    return f"""
    WITH earlier AS (
        SELECT DISTINCT job_id, subscriber_key, EXISTS (
            FROM {response_table} r
            WHERE r.job_id = s.job_id AND r.subscriber_key = s.subscriber_key
              AND r.load_timestamp < TIMESTAMP '2026-04-01') AS hit
        FROM raw_sent s
        WHERE load_timestamp < TIMESTAMP '2026-04-01' AND job_id IS NOT NULL
          AND event_date IS NOT NULL
    ), later AS (
        SELECT job_id, subscriber_key, {outcome_column} AS outcome,
               (SELECT count() FROM earlier e WHERE e.subscriber_key = m.subscriber_key)
                   AS messages,
               (SELECT count() FROM earlier e WHERE e.subscriber_key = m.subscriber_key AND hit)
                   AS hits
        FROM ({MESSAGES}) m WHERE sent_at >= TIMESTAMP '2026-04-01'
    )
    SELECT job_id, subscriber_key, outcome, ({score_expr})::DOUBLE AS score FROM later
    """


BASELINE_OPEN_SCORES = _build_baseline_scores_sql(
    "raw_open", "was_opened", "(hits + 1) / (messages + 3)"
)

BASELINE_BOUNCE_SCORES = _build_baseline_scores_sql(
    "raw_bounce", "was_bounced", "(hits + 0.03) / (messages + 1)"
)
