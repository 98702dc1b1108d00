"""Build the Silver tables from the raw tables without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from reachline.sources.raw import RawTables
from reachline.transforms import history, silver


def silver_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw profile to every status of its key, with a boolean do-not-contact flag."""
    raw = RawTables.in_folder(spark, folder)
    return silver.subscriber(raw.profiles, raw.contacts)


def current_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each HCP, which the Gold layer and all reports build on."""
    raw = RawTables.in_folder(spark, folder)
    return silver.current_subscriber(raw.profiles, raw.contacts)


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each HCP's eligibility attributes."""
    return history.build_subscriber_history(RawTables.in_folder(spark, folder).profiles)


def silver_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source system's log of filter runs."""
    return silver.as_delivered(RawTables.in_folder(spark, folder).activity_log)


def silver_journey_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journey entry records."""
    return silver.as_delivered(RawTables.in_folder(spark, folder).journeys)


def silver_suppression_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the list memberships with their status."""
    return silver.as_delivered(RawTables.in_folder(spark, folder).memberships)


def silver_outreach_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Return one outreach attempt per email sent."""
    return silver.outreach_attempt(RawTables.in_folder(spark, folder).sends)


def reached_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sends that count as delivered because their subscriber key has no bounces."""
    raw = RawTables.in_folder(spark, folder)
    return silver.build_reached_events(raw.sends, raw.bounces)


def silver_outreach_event(spark: SparkSession, folder: str) -> DataFrame:
    """Union bounces, opt-outs, opens, clicks and successful deliveries into one event table."""
    return silver.outreach_event(RawTables.in_folder(spark, folder))
