"""Combine all health checks into a single report."""

from datetime import datetime

from pyspark.sql import DataFrame

from reachline.governance.policies import Policies
from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.operators.frames import aggregate, union_all
from reachline.reports import funnel, operations, quality
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Snapshot
from reachline.transforms.funnel import OUTCOME_COLUMNS
from reachline.transforms.star import Labels, Star


def check_warehouse_health(
    snapshot: Snapshot, statements: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the health report for a published warehouse snapshot."""
    return build_health_report(
        RawTables.stored(snapshot),
        Star.stored(snapshot).counts,
        quality.count_stored_layer_rows(snapshot),
        statements,
        Policies.stored(snapshot),
        as_of,
    )


def build_health_report(
    raw: RawTables,
    counts: DataFrame,
    layer_counts: DataFrame,
    statements: DataFrame,
    policies: Policies,
    as_of: datetime,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Return ``(check_name, subject, observed, breached)`` for all checks, evaluated at ``as_of``.

    Breaches are reported as rows and do not fail the run. A missing required policy raises.
    """
    policies.require_attached()
    labels = Labels.seeded(counts.sparkSession)
    totals = materialize(aggregate(counts, OUTCOME_COLUMNS, row_count="sum(row_count)"))
    reconciled = funnel.reconcile_checkpoints(
        funnel.summarize_checkpoints(totals, labels)
    )
    refreshes = operations.get_recent_refreshes(statements, as_of, levels=levels)
    count_diff_expr = "recomputed_count - automation_studio_reported_count"
    return union_all(
        [
            _format_check_results(
                "ingest_freshness",
                operations.ingest_freshness(
                    operations.get_raw_load_timestamps(raw), as_of, levels
                ),
                subject="target_table",
                observed="hours_since_load",
                breached="freshness_status = 'BREACH'",
            ),
            _format_check_results(
                "refresh_lag",
                operations.refresh_lag(refreshes),
                subject=operations.TABLE_NAME_COLUMN,
                observed="max_lag_sec",
                breached="lag_status = 'BREACH'",
            ),
            _format_check_results(
                "quality_sla",
                funnel.quality_sla(reconciled, levels),
                subject="from_checkpoint_name",
                observed="unexplained_pct",
                breached="quality_status = 'SLA_BREACH'",
            ),
            _format_check_results(
                "source_cross_check",
                quality.source_cross_check(totals, raw.activity_log, labels),
                subject="check_name",
                observed=count_diff_expr,
                breached=f"({count_diff_expr}) IS DISTINCT FROM 0",
            ),
            _format_check_results(
                "layer_row_counts",
                layer_counts,
                subject="'subscriber'",
                observed="silver_row_count - gold_row_count",
                breached="bronze_row_count != silver_row_count OR observed != 0",
            ),
            _format_check_results(
                "usage_tracking",
                operations.usage_tracking(statements, as_of, levels=levels),
                subject="'views'",
                observed="count(*)",
                breached="false",
            ),
        ]
    )


def _format_check_results(
    check_name: str, df: DataFrame, subject: str, observed: str, breached: str
) -> DataFrame:
    return df.selectExpr(
        f"'{check_name}' AS check_name",
        f"{subject} AS subject",
        f"double({observed}) AS observed",
        f"{breached} AS breached",
    )
