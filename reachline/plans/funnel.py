"""Funnel and lineage reports computed directly from the raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.times import truncate_to_month
from reachline.model.checkpoints import LOSS_REASONS, Checkpoint, Reason
from reachline.model.feeds import KEY
from reachline.operators.skew import HotKeys
from reachline.plans.checkpoints import funnel_in
from reachline.reports import funnel, lineage
from reachline.sources.raw import RawTables
from reachline.transforms.history import compute_funnel_changes
from reachline.transforms.star import Labels


def hcp_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, excluded and failed rows at each checkpoint."""
    return funnel.hcp_funnel(funnel_in(spark, folder).totals(), Labels.seeded(spark))


def where_and_why_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize HCP losses by checkpoint, reason, responsible party and loss classification."""
    return _compute_losses_by_reason(spark, folder, LOSS_REASONS)


def loss_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate explained losses by responsible party type."""
    return funnel.summarize_loss_root_causes(where_and_why_lost(spark, folder))


def compliance_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize losses from missing consent, do-not-contact flags and opt-outs."""
    return _compute_losses_by_reason(
        spark, folder, funnel.get_team_reasons(funnel.COMPLIANCE_TEAM)
    )


def brand_ops_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize losses from the specialty and tier rules."""
    return _compute_losses_by_reason(
        spark, folder, funnel.get_team_reasons(funnel.BRAND_TEAM)
    )


def unknown_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count losses with no recorded reason: null consent and journey-reported losses."""
    counts = (
        funnel_in(spark, folder).at(Checkpoint.CONSENT, Checkpoint.JOURNEY).totals()
    )
    return funnel.count_unknown_losses(counts, Labels.seeded(spark))


def checkpoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and lost rows per checkpoint."""
    return funnel.summarize_checkpoints(
        funnel_in(spark, folder).totals(), Labels.seeded(spark)
    )


def funnel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Split the drop-off between consecutive checkpoints into explained and unexplained losses."""
    return funnel.reconcile_checkpoints(checkpoint_summary(spark, folder))


def unreconciled_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transitions with a nonzero unexplained difference."""
    return funnel.find_unreconciled_transitions(funnel_reconciliation(spark, folder))


def quality_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each transition's unexplained loss exceeds 5% of its input rows."""
    return funnel.quality_sla(funnel_reconciliation(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each transition and its SLA status in one plain-English sentence."""
    return funnel.build_executive_summary(funnel_reconciliation(spark, folder))


def funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel report as of the end of each month."""
    # No skew handling is needed: after monthly aggregation, even the hottest key has few rows.
    empty_hot_keys = HotKeys((KEY,), {})
    raw = RawTables.in_folder(spark, folder)
    return funnel.compute_funnel_by_month(
        compute_funnel_changes(
            raw, truncate_to_month("load_timestamp"), hot=empty_hot_keys
        )
    )


def hcp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each HCP's checkpoint lineage with reason descriptions and responsible teams."""
    return lineage.from_raw(RawTables.in_folder(spark, folder), Labels.seeded(spark))


def lineage_lookup(
    spark: SparkSession, folder: str, key: str = " HCP00002 "
) -> DataFrame:
    """Return the lineage of one HCP, ignoring leading and trailing whitespace in ``key``."""
    return lineage.look_up_in_raw(
        RawTables.in_folder(spark, folder), Labels.seeded(spark), key
    )


def _compute_losses_by_reason(
    spark: SparkSession, folder: str, reasons: Iterable[Reason]
) -> DataFrame:
    counts = funnel_in(spark, folder).lost_for(*reasons).totals()
    return funnel.summarize_losses_by_reason(counts, Labels.seeded(spark))
