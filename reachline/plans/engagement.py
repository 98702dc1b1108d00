"""Delivery and engagement plans: exact metrics, sketch-based estimates and ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.learning import propensity, segments
from reachline.reports import engagement
from reachline.sources.raw import RawTables

# Models train on data loaded before this cutoff and score messages sent at or after it.
LEARNING_CUTOFF = datetime(2026, 4, 1)


def send_job_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery and engagement metrics per send job."""
    return engagement.compute_send_job_performance(RawTables.in_folder(spark, folder))


def domain_deliverability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounce metrics per recipient email domain."""
    return engagement.compute_domain_deliverability(RawTables.in_folder(spark, folder))


def journey_cohort_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly journey cohort that opens or clicks, by month since entry."""
    return engagement.compute_journey_cohort_engagement(
        RawTables.in_folder(spark, folder)
    )


def approx_distinct_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct recipients, openers and clickers, per month and overall."""
    raw = RawTables.in_folder(spark, folder)
    events_by_type = {"SENT": raw.sends, "OPENED": raw.opens, "CLICKED": raw.clicks}
    return engagement.estimate_distinct_reach(events_by_type)


def approx_open_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the delay from send to first open, per month."""
    raw = RawTables.in_folder(spark, folder)
    return engagement.estimate_open_delay_quantiles(raw.sends, raw.opens)


def approx_heavy_openers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the heavy hitters (scanners, monitoring mailboxes) with at least 1% of all opens."""
    return engagement.estimate_heavy_openers(RawTables.in_folder(spark, folder).opens)


def open_propensity_model(
    spark: SparkSession, folder: str, cutoff: datetime = LEARNING_CUTOFF
) -> DataFrame:
    """Return the predicted open probability and actual outcome of each post-cutoff message."""
    return propensity.score_open_propensity(RawTables.in_folder(spark, folder), cutoff)


def bounce_risk_model(
    spark: SparkSession, folder: str, cutoff: datetime = LEARNING_CUTOFF
) -> DataFrame:
    """Return the predicted bounce probability and actual outcome of each post-cutoff message."""
    return propensity.score_bounce_risk(RawTables.in_folder(spark, folder), cutoff)


def engagement_tier_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subscribers into three engagement tiers by open and click rate."""
    return segments.assign_segments(
        segments.compute_engagement_rates(RawTables.in_folder(spark, folder))
    )
