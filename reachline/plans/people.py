"""Funnel and eligibility reports by HCP, segment and institution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.plans.checkpoints import funnel_in
from reachline.plans.defaults import AS_OF
from reachline.reports import audience, people
from reachline.sources.raw import RawTables
from reachline.transforms.history import compute_readiness_changes
from reachline.transforms.star import Labels

# Proposed eligibility policy: more specialties, no tier filter, stricter suppression.
PROPOSED_RULES = EligibilityRules(
    approved_specialties=("Oncology", "Cardiology", "Nephrology", "Neurology"),
    barred_tiers=(),
    suppressing_statuses=("Held", "Bounced", "Unsubscribed"),
)


def funnel_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the funnel by business unit, specialty and tier, with subtotals."""
    return people.aggregate_by_segment(funnel_in(spark, folder))


def funnel_distinct_hcps(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct HCPs at each checkpoint, and those who passed every step up to that point."""
    return people.count_distinct_hcps(funnel_in(spark, folder).flag_counts())


def hcp_final_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per HCP: furthest checkpoint, first loss, reason and responsible party."""
    return people.compute_final_outcomes(
        funnel_in(spark, folder).flag_counts(), Labels.seeded(spark)
    )


def unexplained_loss_hcps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the HCPs that account for unexplained differences in the funnel reconciliation."""
    return people.find_unexplained_losses(funnel_in(spark, folder).flag_counts())


def top_loss_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten institutions by HCP losses for each reason."""
    return people.rank_institutions_by_loss(funnel_in(spark, folder))


def send_ready_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return HCPs who pass all four filters, with email address and any conflicting suppression."""
    return audience.send_ready(RawTables.in_folder(spark, folder))


def sends_to_excluded_hcps(spark: SparkSession, folder: str) -> DataFrame:
    """Find excluded HCPs who were emailed, which inflates downstream funnel counts."""
    return audience.find_sends_to_excluded(RawTables.in_folder(spark, folder))


def rule_change_impact(
    spark: SparkSession,
    folder: str,
    current: EligibilityRules = DEFAULT_RULES,
    proposed: EligibilityRules = PROPOSED_RULES,
) -> DataFrame:
    """Count the HCPs whose outcome would change under the proposed eligibility rules."""
    return audience.compute_rule_change_impact(
        RawTables.in_folder(spark, folder), current, proposed
    )


def tier3_recent_engagement(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the actual engagement of HCPs excluded as Tier 3 with no recent engagement."""
    return audience.compute_tier_exclusion_engagement(
        RawTables.in_folder(spark, folder), as_of
    )


def audience_gains_and_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily send-ready audience entries and exits, with reason and the team responsible for each loss."""
    changes_df = compute_readiness_changes(RawTables.in_folder(spark, folder))
    enriched_df = changes_df.join(
        broadcast(Labels.seeded(spark).reasons), "reason_key", "left"
    )
    return enriched_df.select(*changes_df.columns, "responsible_party")
