"""Operational monitoring: freshness, refresh lag, usage and the combined health report."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.governance.policies import DEFAULT_POLICIES, Policies
from reachline.plans.defaults import AS_OF
from reachline.reports import operations, quality
from reachline.reports.health import build_health_report
from reachline.reports.views import VIEW_MEASURES
from reachline.sources.raw import STATEMENT_LOG, RawTables, read_table
from reachline.transforms.funnel import Funnel

# Maps each deprecated object to the date its consumers were notified.
DEPRECATIONS = {
    "FACT_PROGRAM_RECONCILIATION": date(2026, 3, 3),
    "FACT_FUNNEL_RECONCILIATION": date(2026, 2, 1),
    "DEPRECATED_VW_DAILY_DROPS": date(2026, 6, 1),
}


def ingest_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether each raw table was loaded within the last 24 hours."""
    load_timestamps = operations.get_raw_load_timestamps(
        RawTables.in_folder(spark, folder)
    )
    return operations.ingest_freshness(load_timestamps, as_of)


def load_gaps(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Find the date ranges in which a raw table received no rows."""
    load_timestamps = operations.get_raw_load_timestamps(
        RawTables.in_folder(spark, folder)
    )
    return operations.find_load_gaps(load_timestamps, as_of)


def refresh_lag(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compare each derived table's refresh lag over the last week with its target lag."""
    return operations.refresh_lag(
        operations.get_recent_refreshes(_read_statement_log(spark, folder), as_of)
    )


def sustained_lag(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count how often each table exceeded twice its target lag on consecutive refreshes."""
    return operations.count_consecutive_lag_breaches(
        operations.get_recent_refreshes(_read_statement_log(spark, folder), as_of)
    )


def usage_tracking(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 200 latest statements that read the consumer views in the last 30 days."""
    return operations.usage_tracking(_read_statement_log(spark, folder), as_of)


def view_usage(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count the statements and users that read each consumer view in the last 30 days."""
    return operations.summarize_view_usage(
        _read_statement_log(spark, folder), VIEW_MEASURES, as_of
    )


def retirement_gate(
    spark: SparkSession,
    folder: str,
    deprecations: Mapping[str, date] = DEPRECATIONS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check which deprecated objects can be dropped (90 days' notice, no queries in 30 days)."""
    return operations.check_retirement_readiness(
        _read_statement_log(spark, folder), deprecations, as_of
    )


def gold_direct_access(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find consumers who query Gold tables directly instead of using the supported views."""
    return operations.find_gold_direct_access(_read_statement_log(spark, folder), as_of)


def health_check_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    policies: Policies = DEFAULT_POLICIES,
) -> DataFrame:
    """Combine the freshness, lag, quality, cross-check, row-count and usage checks in one report."""
    raw = RawTables.in_folder(spark, folder)
    funnel_counts = Funnel.from_raw(raw).totals()
    layer_counts = quality.layer_row_counts(raw.profiles, raw.contacts)
    return build_health_report(
        raw,
        funnel_counts,
        layer_counts,
        _read_statement_log(spark, folder),
        policies,
        as_of,
    )


def _read_statement_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT_LOG)
