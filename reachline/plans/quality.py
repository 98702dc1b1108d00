"""Data quality checks for grain, key integrity, late arrivals and landing files."""

from pyspark.sql import DataFrame, SparkSession

from reachline.model.checkpoints import FILTER_CHECKPOINTS
from reachline.reports import duplicates, landing, quality
from reachline.sources.raw import LANDING_RECORDS, RawTables, read_table
from reachline.transforms.funnel import Funnel
from reachline.transforms.star import Labels


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare subscriber row counts across the Bronze, Silver and Gold layers."""
    raw = RawTables.in_folder(spark, folder)
    return quality.layer_row_counts(raw.profiles, raw.contacts)


def subscriber_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find subscriber keys that are duplicated in Silver or collide with the unknown member."""
    raw = RawTables.in_folder(spark, folder)
    return quality.subscriber_key_problems(raw.profiles, raw.contacts)


def fact_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find HCP and checkpoint pairs with more than one row in the fact table."""
    raw = RawTables.in_folder(spark, folder)
    counts = Funnel.from_raw(raw).at(*quality.MULTI_ROW_CHECKPOINTS).counts()
    return quality.find_fact_grain_violations(counts, raw.profiles)


def orphan_keys_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per feed that match no HCP, and those that key normalization would recover."""
    return quality.count_orphan_keys_by_feed(RawTables.in_folder(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each event feed's arrival delay in days, to show how long metrics keep changing."""
    return quality.profile_late_arrivals(RawTables.in_folder(spark, folder))


def source_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the four filters' exclusion counts with the latest ones the source system logged."""
    raw = RawTables.in_folder(spark, folder)
    counts = Funnel.from_raw(raw).at(*FILTER_CHECKPOINTS).totals()
    return quality.source_cross_check(counts, raw.activity_log, Labels.seeded(spark))


def source_cross_check_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged filter run with exclusion counts recomputed as of its run timestamp."""
    raw = RawTables.in_folder(spark, folder)
    return quality.cross_check_source_by_run(raw, Labels.seeded(spark))


def activity_log_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged filter runs with missing or inconsistent counts."""
    activity_log = RawTables.in_folder(spark, folder).activity_log
    return quality.find_activity_log_inconsistencies(activity_log, Labels.seeded(spark))


def duplicate_hcp_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subscriber keys that belong to the same HCP, linked by NPI or email address."""
    raw = RawTables.in_folder(spark, folder)
    return duplicates.find_duplicate_clusters(raw.profiles, raw.contacts)


def rejected_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """List invalid values that cause a file to be rejected, with the number of rows withheld."""
    return landing.find_rejected_values(read_table(spark, folder, LANDING_RECORDS))


def feed_shape_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift per landing file: changed headers and mismatched field counts."""
    return landing.detect_schema_drift(read_table(spark, folder, LANDING_RECORDS))
