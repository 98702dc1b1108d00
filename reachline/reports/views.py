"""The supported consumer interface: nine named views over the star schema."""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.reports import funnel, lineage
from reachline.reports.operations import DATABASE
from reachline.transforms.star import Star

# Maps each view to its primary measure column, if it has one.
VIEW_MEASURES = {
    "vw_hcp_funnel": "hcps_at_checkpoint",
    "vw_where_and_why_lost": "hcps_affected",
    "vw_loss_root_cause_category": "hcps_affected",
    "vw_unknown_unreconciled_population": "unknown_hcp_count",
    "vw_compliance_loss": "hcps_affected",
    "vw_brand_ops_loss": "hcps_affected",
    "vw_funnel_reconciliation": "unexplained_difference",
    "vw_hcp_lineage": None,
    "vw_executive_summary": None,
}

# Spark temporary views cannot be schema-qualified, so the prefix is stripped from view names.
# Group 1 captures string literals and comments, which must be preserved.
_VIEW_SCHEMA_PREFIX_PATTERN = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/)"""
    rf"|(?<![\w.`])(?:`?{DATABASE}`?\s*\.\s*)?`?SEMANTIC`?\s*\.\s*(?=`?vw_)",
    re.IGNORECASE | re.DOTALL,
)

# Temporary views are shared by a session's threads, and a statement must not mix two versions.
_TEMP_VIEW_LOCK = threading.RLock()


def build_consumer_views(
    star: Star, service_levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> dict[str, DataFrame]:
    """Return the views by name. All are lazily evaluated over the same fact table version."""
    counts = star.counts
    losses = funnel.summarize_losses_by_reason(counts, star.labels)
    reconciled = funnel.reconcile_checkpoints(
        funnel.summarize_checkpoints(counts, star.labels)
    )
    return {
        "vw_hcp_funnel": funnel.hcp_funnel(counts, star.labels),
        "vw_where_and_why_lost": losses,
        "vw_loss_root_cause_category": funnel.summarize_loss_root_causes(losses),
        "vw_unknown_unreconciled_population": funnel.count_unknown_losses(
            counts, star.labels
        ),
        "vw_compliance_loss": funnel.filter_losses_by_team(
            losses, funnel.COMPLIANCE_TEAM
        ),
        "vw_brand_ops_loss": funnel.filter_losses_by_team(losses, funnel.BRAND_TEAM),
        "vw_funnel_reconciliation": reconciled,
        "vw_hcp_lineage": lineage.build_lineage_from_star(star),
        "vw_executive_summary": funnel.build_executive_summary(
            reconciled, service_levels
        ),
    }


def publish_views(
    star: Star, service_levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> None:
    """Register the views as temporary views. Call again after a refresh to pick up new data."""
    with _TEMP_VIEW_LOCK:
        for name, view in build_consumer_views(star, service_levels).items():
            view.createOrReplaceTempView(name)


@contextmanager
def published_views(star: Star) -> Iterator[Callable[[str, dict | None], DataFrame]]:
    """Yield a function that runs SQL statements against one consistent version of the views."""

    def run_sql(statement: str, args: dict | None) -> DataFrame:
        unqualified_sql = _VIEW_SCHEMA_PREFIX_PATTERN.sub(
            lambda match: match[1] or "", statement
        )
        return star.subscribers.sparkSession.sql(unqualified_sql, args)

    with _TEMP_VIEW_LOCK:
        publish_views(star)
        yield run_sql


def query_views(star: Star, statement: str, args: dict | None = None) -> DataFrame:
    """Run SQL against the views. Names are case-insensitive and may be qualified with SEMANTIC.

    ``args`` binds values to the statement's ``:name`` parameter markers.
    """
    with published_views(star) as run_sql:
        return run_sql(statement, args)
