"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from reachline.plans import (
    checkpoints,
    checkpoints_sql,
    engagement,
    engagement_sql,
    funnel,
    funnel_sql,
    governance,
    governance_sql,
    operations,
    operations_sql,
    people,
    people_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    silver,
    silver_sql,
    star,
    star_sql,
)
from tests.compare import start_comparisons

SQL_BY_PLAN = {
    silver.silver_subscriber: silver_sql.SUBSCRIBER,
    silver.current_subscriber: silver_sql.CURRENT_SUBSCRIBER,
    silver.subscriber_history: silver_sql.SUBSCRIBER_HISTORY,
    silver.silver_activity_log: silver_sql.ACTIVITY_LOG,
    silver.silver_journey_status: silver_sql.JOURNEY_STATUS,
    silver.silver_suppression_state: silver_sql.SUPPRESSION_STATE,
    silver.silver_outreach_attempt: silver_sql.OUTREACH_ATTEMPT,
    silver.reached_events: silver_sql.REACHED_EVENTS,
    silver.silver_outreach_event: silver_sql.OUTREACH_EVENT,
    checkpoints.funnel_checkpoints: checkpoints_sql.FUNNEL_CHECKPOINTS,
    checkpoints.flagged_checkpoints: checkpoints_sql.FLAGGED_CHECKPOINTS,
    checkpoints.entry_checkpoint: checkpoints_sql.ENTRY_CHECKPOINT,
    checkpoints.consent_checkpoint: checkpoints_sql.CONSENT_CHECKPOINT,
    checkpoints.specialty_checkpoint: checkpoints_sql.SPECIALTY_CHECKPOINT,
    checkpoints.tier_checkpoint: checkpoints_sql.TIER_CHECKPOINT,
    checkpoints.suppression_checkpoint: checkpoints_sql.SUPPRESSION_CHECKPOINT,
    checkpoints.journey_checkpoint: checkpoints_sql.JOURNEY_CHECKPOINT,
    checkpoints.attempt_checkpoint: checkpoints_sql.ATTEMPT_CHECKPOINT,
    checkpoints.contact_checkpoint: checkpoints_sql.CONTACT_CHECKPOINT,
    checkpoints.engagement_checkpoint: checkpoints_sql.ENGAGEMENT_CHECKPOINT,
    star.dim_checkpoint_seed: star_sql.CHECKPOINT_USAGE,
    star.dim_reason_seed: star_sql.REASON_USAGE,
    star.dim_bu_brand_onboard: star_sql.ONBOARDED_BU_BRANDS,
    star.dim_subscriber: star_sql.DIM_SUBSCRIBER,
    star.dim_subscriber_stable_merge: star_sql.MERGED_SUBSCRIBERS,
    star.fact_subscriber_checkpoint: star_sql.FACT,
    refresh.silver_refresh: refresh_sql.SILVER_DESCRIPTION,
    refresh.gold_refresh: refresh_sql.STAR_DESCRIPTION,
    refresh.brand_rollout: refresh_sql.BRAND_MOVEMENT,
    refresh.dashboard_session: refresh_sql.DASHBOARD_PANELS,
    refresh.semantic_views_sql: refresh_sql.VIEW_OVERVIEW,
    refresh.reconciliation_snapshot: refresh_sql.RECONCILIATION_SNAPSHOT,
    funnel.hcp_funnel: funnel_sql.HCP_FUNNEL,
    funnel.where_and_why_lost: funnel_sql.WHERE_AND_WHY_LOST,
    funnel.loss_root_cause: funnel_sql.LOSS_ROOT_CAUSE,
    funnel.compliance_loss: funnel_sql.COMPLIANCE_LOSS,
    funnel.brand_ops_loss: funnel_sql.BRAND_OPS_LOSS,
    funnel.unknown_population: funnel_sql.UNKNOWN_POPULATION,
    funnel.checkpoint_summary: funnel_sql.CHECKPOINT_SUMMARY,
    funnel.funnel_reconciliation: funnel_sql.FUNNEL_RECONCILIATION,
    funnel.unreconciled_transitions: funnel_sql.UNRECONCILED_TRANSITIONS,
    funnel.quality_sla: funnel_sql.QUALITY_SLA,
    funnel.executive_summary: funnel_sql.EXECUTIVE_SUMMARY,
    funnel.funnel_by_month: funnel_sql.FUNNEL_BY_MONTH,
    funnel.hcp_lineage: funnel_sql.HCP_LINEAGE,
    funnel.lineage_lookup: funnel_sql.LINEAGE_LOOKUP,
    people.funnel_by_segment: people_sql.FUNNEL_BY_SEGMENT,
    people.funnel_distinct_hcps: people_sql.FUNNEL_DISTINCT_HCPS,
    people.hcp_final_outcome: people_sql.HCP_FINAL_OUTCOME,
    people.unexplained_loss_hcps: people_sql.UNEXPLAINED_LOSS_HCPS,
    people.top_loss_institutions: people_sql.TOP_LOSS_INSTITUTIONS,
    people.send_ready_audience: people_sql.SEND_READY_AUDIENCE,
    people.audience_gains_and_losses: people_sql.READINESS_CHANGES,
    people.sends_to_excluded_hcps: people_sql.SENDS_TO_EXCLUDED_HCPS,
    people.rule_change_impact: people_sql.RULE_CHANGE_IMPACT,
    people.tier3_recent_engagement: people_sql.TIER3_RECENT_ENGAGEMENT,
    governance.masked_npi_read: governance_sql.MASKED_NPI,
    governance.masked_email_read: governance_sql.MASKED_EMAIL,
    governance.governed_subscriber_read: governance_sql.GOVERNED_SUBSCRIBER,
    governance.grant_and_revoke_access: governance_sql.VISIBILITY_AFTER_EDITS,
    governance.policy_attachment_audit: governance_sql.POLICY_ATTACHMENTS,
    governance.anonymize_unsubscribed_contacts: governance_sql.ANONYMIZED_PROFILES,
    governance.retention_expired_contacts: governance_sql.EXPIRED_CONTACTS,
    governance.sends_after_opt_out: governance_sql.SENDS_AFTER_OPT_OUT,
    governance.sends_after_hard_bounce: governance_sql.SENDS_AFTER_HARD_BOUNCE,
    governance.consent_at_send_time: governance_sql.CONSENT_AT_SEND_TIME,
    governance.opt_out_attribution: governance_sql.OPT_OUT_ATTRIBUTION,
    engagement.send_job_performance: engagement_sql.SEND_JOB_PERFORMANCE,
    engagement.domain_deliverability: engagement_sql.DOMAIN_DELIVERABILITY,
    engagement.journey_cohort_engagement: engagement_sql.JOURNEY_COHORT_ENGAGEMENT,
    quality.layer_row_counts: quality_sql.LAYER_ROW_COUNTS,
    quality.subscriber_key_check: quality_sql.SUBSCRIBER_KEY_PROBLEMS,
    quality.fact_grain_check: quality_sql.FACT_GRAIN_BREAKS,
    quality.orphan_keys_by_feed: quality_sql.ORPHAN_KEYS_BY_FEED,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    quality.source_cross_check: quality_sql.SOURCE_CROSS_CHECK,
    quality.source_cross_check_by_run: quality_sql.SOURCE_CROSS_CHECK_BY_RUN,
    quality.activity_log_problems: quality_sql.ACTIVITY_LOG_PROBLEMS,
    quality.duplicate_hcp_clusters: quality_sql.DUPLICATE_CLUSTERS,
    quality.rejected_values_report: quality_sql.REJECTED_VALUES,
    quality.feed_shape_drift: quality_sql.SHAPE_DRIFT,
    operations.ingest_freshness: operations_sql.INGEST_FRESHNESS,
    operations.load_gaps: operations_sql.LOAD_GAPS,
    operations.refresh_lag: operations_sql.REFRESH_LAG,
    operations.sustained_lag: operations_sql.SUSTAINED_LAG,
    operations.usage_tracking: operations_sql.USAGE_TRACKING,
    operations.view_usage: operations_sql.VIEW_USAGE,
    operations.retirement_gate: operations_sql.RETIREMENT_GATE,
    operations.gold_direct_access: operations_sql.GOLD_DIRECT_ACCESS,
    operations.health_check_run: operations_sql.HEALTH_REPORT,
}


@pytest.fixture(scope="module")
def comparisons(request, settings):
    yield from start_comparisons(request, settings, SQL_BY_PLAN)


@pytest.mark.parametrize("setting", ["given", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_PLAN)
def test_query_matches_reference_sql(comparisons, query, setting):
    comparisons[query, setting].result()
