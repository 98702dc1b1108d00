"""Queries that return checkpoint rows for the whole funnel or for a single checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from reachline.model.checkpoints import Checkpoint
from reachline.sources.raw import RawTables
from reachline.transforms.funnel import Funnel
from reachline.transforms.outcomes import with_status_flags


def funnel_in(spark: SparkSession, folder: str) -> Funnel:
    """Build the funnel from a folder of raw tables, using the default eligibility rules."""
    return Funnel.from_raw(RawTables.in_folder(spark, folder))


def funnel_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each HCP's outcomes across the nine checkpoints, with the reason for each loss."""
    return funnel_in(spark, folder).rows()


def flagged_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return all checkpoint rows with passed, excluded and failed flags; at most one is set."""
    return with_status_flags(funnel_checkpoints(spark, folder))


def entry_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return one entry row per current profile."""
    return funnel_in(spark, folder).at(Checkpoint.ENTRY).rows()


def consent_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return consent filter outcomes. Passing requires consent and no do-not-contact flag."""
    return funnel_in(spark, folder).at(Checkpoint.CONSENT).rows()


def specialty_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return specialty filter outcomes for consenting HCPs. Only approved specialties pass."""
    return funnel_in(spark, folder).at(Checkpoint.SPECIALTY).rows()


def tier_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return tier filter outcomes for HCPs with an approved specialty. Barred tiers are excluded."""
    return funnel_in(spark, folder).at(Checkpoint.TIER).rows()


def suppression_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return one suppression outcome per eligible HCP and list membership. HCPs on no list pass."""
    return funnel_in(spark, folder).at(Checkpoint.SUPPRESSION).rows()


def journey_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journey entries of send-ready HCPs, using the journey status as event status."""
    return funnel_in(spark, folder).at(Checkpoint.JOURNEY).rows()


def attempt_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per distinct subscriber key with a send, regardless of filter outcomes."""
    return funnel_in(spark, folder).at(Checkpoint.ATTEMPT).rows()


def contact_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bounce, and one per send to a subscriber key that never bounced."""
    return funnel_in(spark, folder).at(Checkpoint.CONTACT).rows()


def engagement_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per open, click and opt-out event."""
    return funnel_in(spark, folder).at(Checkpoint.ENGAGEMENT).rows()
