"""DuckDB SQL for the outputs of the refresh jobs."""

from reachline.plans import funnel_sql, silver_sql, star_sql

SILVER_DESCRIPTION = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count() AS row_count, count(DISTINCT {key}) AS distinct_keys,
               count() - count({key}) AS null_keys, min({ts_col})::TIMESTAMP AS first_timestamp,
               max({ts_col})::TIMESTAMP AS last_timestamp
        FROM ({query})"""
    for name, query, key, ts_col in (
        ("subscriber", silver_sql.SUBSCRIBER, "subscriber_key", "NULL"),
        ("automation_activity_log", silver_sql.ACTIVITY_LOG, "run_id", "run_timestamp"),
        (
            "journey_status",
            silver_sql.JOURNEY_STATUS,
            "subscriber_key",
            "entry_timestamp",
        ),
        ("suppression_state", silver_sql.SUPPRESSION_STATE, "subscriber_key", "NULL"),
        (
            "outreach_attempt",
            silver_sql.OUTREACH_ATTEMPT,
            "subscriber_key",
            "attempt_timestamp",
        ),
        (
            "outreach_event",
            silver_sql.OUTREACH_EVENT,
            "subscriber_key",
            "event_timestamp",
        ),
    )
)

STAR_DESCRIPTION = f"""
SELECT brand_name, checkpoint_id, reason_code, event_status, count() AS fact_rows,
       count(DISTINCT nullif(subscriber_sk, -1)) AS subscribers,
       count() FILTER (subscriber_sk = -1) AS unresolved_rows
FROM ({star_sql.FACT})
JOIN ({star_sql.DIM_BU_BRAND}) USING (bu_brand_key)
JOIN ({star_sql.DIM_CHECKPOINT}) USING (checkpoint_key)
JOIN ({star_sql.DIM_REASON}) USING (reason_key)
GROUP BY ALL
"""

VIEW_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, count() AS row_count, sum({measure})::BIGINT AS measure_sum
        FROM ({query})"""
    for view, query, measure in (
        ("vw_hcp_funnel", funnel_sql.HCP_FUNNEL, "hcps_at_checkpoint"),
        ("vw_where_and_why_lost", funnel_sql.WHERE_AND_WHY_LOST, "hcps_affected"),
        ("vw_loss_root_cause_category", funnel_sql.LOSS_ROOT_CAUSE, "hcps_affected"),
        (
            "vw_unknown_unreconciled_population",
            funnel_sql.UNKNOWN_POPULATION,
            "unknown_hcp_count",
        ),
        ("vw_compliance_loss", funnel_sql.COMPLIANCE_LOSS, "hcps_affected"),
        ("vw_brand_ops_loss", funnel_sql.BRAND_OPS_LOSS, "hcps_affected"),
        (
            "vw_funnel_reconciliation",
            funnel_sql.FUNNEL_RECONCILIATION,
            "unexplained_difference",
        ),
        ("vw_hcp_lineage", funnel_sql.HCP_LINEAGE, "NULL::BIGINT"),
        ("vw_executive_summary", funnel_sql.EXECUTIVE_SUMMARY, "NULL::BIGINT"),
    )
)

RECONCILIATION_SNAPSHOT = f"""
SELECT *, TIMESTAMP '2026-07-01' AS computed_timestamp FROM ({funnel_sql.FUNNEL_RECONCILIATION})
"""

BRAND_MOVEMENT = f"""
WITH members AS (
    SELECT bu_brand_key, business_unit_id, brand_id FROM ({star_sql.ONBOARDED_BU_BRANDS})
), moved AS (
    SELECT f.*, ifnull(members.bu_brand_key, -1) AS new_key
    FROM ({star_sql.FACT}) f JOIN ({star_sql.DIM_SUBSCRIBER}) USING (subscriber_sk)
    LEFT JOIN members USING (business_unit_id, brand_id)
)
SELECT m.*, (SELECT count() FROM moved WHERE moved.bu_brand_key = m.bu_brand_key) AS rows_before,
       count(new_key) AS rows_after, count(DISTINCT nullif(subscriber_sk, -1)) AS hcps,
       count() FILTER (excluded_flag OR failed_flag) AS lost_rows
FROM members m LEFT JOIN moved ON new_key = m.bu_brand_key
GROUP BY m.bu_brand_key, m.business_unit_id, m.brand_id
"""

DASHBOARD_PANELS = f"""
SELECT 'vw_hcp_funnel' AS view_name, rank() OVER (ORDER BY step_sequence) AS position,
       checkpoint_name AS label, hcps_at_checkpoint AS measure
FROM ({funnel_sql.HCP_FUNNEL})
UNION ALL
SELECT 'vw_funnel_reconciliation', rank() OVER (ORDER BY from_checkpoint_key),
       from_checkpoint_name, unexplained_difference
FROM ({funnel_sql.FUNNEL_RECONCILIATION})
UNION ALL
SELECT 'vw_where_and_why_lost', rank() OVER (ORDER BY hcps_affected DESC),
       reason_description, hcps_affected
FROM ({funnel_sql.WHERE_AND_WHY_LOST})
UNION ALL
SELECT 'vw_loss_root_cause_category', rank() OVER (ORDER BY hcps_affected DESC),
       responsible_party_type, hcps_affected
FROM ({funnel_sql.LOSS_ROOT_CAUSE})
UNION ALL
SELECT 'vw_hcp_lineage', rank() OVER (ORDER BY step_sequence), event_status, step_sequence
FROM ({funnel_sql.HCP_LINEAGE}) WHERE subscriber_key = 'HCP00002'
"""
