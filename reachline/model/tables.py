"""Warehouse table names, in ``layer.table`` format."""

from reachline.model.feeds import Feed

LOAD_AUDIT = "bronze.file_load_audit"
LOADED_FILES = "bronze.loaded_files"
REJECTED_FILES = "bronze.rejected_files"

SUBSCRIBER = "silver.subscriber"
CURRENT_SUBSCRIBER = "silver.current_subscriber"
ACTIVITY_LOG = "silver.automation_activity_log"
JOURNEY_STATUS = "silver.journey_status"
SUPPRESSION_STATE = "silver.suppression_state"
OUTREACH_ATTEMPT = "silver.outreach_attempt"
OUTREACH_EVENT = "silver.outreach_event"

DIM_CHECKPOINT = "gold.dim_checkpoint"
DIM_REASON = "gold.dim_reason"
DIM_BU_BRAND = "gold.dim_bu_brand"
DIM_SUBSCRIBER = "gold.dim_subscriber"
FACT = "gold.fact_subscriber_checkpoint"
FACT_COUNTS = "gold.fact_subscriber_outcome"
KEY_PROBLEMS = "gold.subscriber_key_problems"
STABLE_SUBSCRIBER = "gold.dim_subscriber_stable"
RECONCILIATION_SNAPSHOT = "gold.reconciliation_snapshot"

GRANTS = "governance.role_bu_grants"

LIVE_FUNNEL = "live.funnel"
CONTACT_OUTCOME = "live.contact_outcome"
ELIGIBILITY = "live.eligibility"
DAILY_ENGAGEMENT = "live.daily_engagement"
SEND_BOUNCE_PAIRS = "live.send_bounce_pairs"
LAG_ALERTS = "live.lag_alerts"


def raw_table_name(feed: Feed) -> str:
    """Return the name of the Bronze table that a feed is appended to."""
    return f"bronze.{feed.table}"
