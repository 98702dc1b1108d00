"""Funnel reports: losses by checkpoint and reason, and reconciliation between checkpoints.

The reports take checkpoint counts, from the fact table or directly from the funnel, and aggregate
them by dimension key before joining labels. They count rows, not distinct HCPs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reachline.functions.statuses import IS_EXCLUDED, IS_FAILED, IS_LOST
from reachline.model import members
from reachline.model.checkpoints import Checkpoint, Reason
from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.operators.frames import aggregate
from reachline.transforms.star import Labels

COMPLIANCE_TEAM = "Compliance_Team"
BRAND_TEAM = "Brand_Ops"

# Executive summary text. Downstream consumers quote it verbatim.
_SUMMARY_TEMPLATE = (
    "%s started with %s HCPs, passed %s through, explained the loss of %s"
    " via known policy/consent reasons, and left %s (%s%%) unexplained -- %s"
)
_SLA_BREACHED_TEXT = "this exceeds the quality SLA and needs investigation."
_SLA_MET_TEXT = "this is within the acceptable quality SLA."


def hcp_funnel(counts: DataFrame, labels: Labels) -> DataFrame:
    """Count total, excluded and failed rows at each non-empty checkpoint."""
    totals = aggregate(
        counts,
        ["checkpoint_key"],
        hcps_at_checkpoint="sum(row_count)",
        excluded=f"sum(if({IS_EXCLUDED}, row_count, 0))",
        failed=f"sum(if({IS_FAILED}, row_count, 0))",
    )
    return (
        totals.join(labels.checkpoints, "checkpoint_key")
        .selectExpr(
            "step_sequence", "checkpoint_name", "built_from", *totals.columns[1:]
        )
        .orderBy("step_sequence")
    )


def summarize_losses_by_reason(counts: DataFrame, labels: Labels) -> DataFrame:
    """Total the losses with a recorded reason, with owner and classification, largest first."""
    losses = aggregate(
        counts.where(f"{IS_LOST} AND reason_key != {Reason.NONE}"),
        ["checkpoint_key", "reason_key"],
        hcps_affected="sum(row_count)",
    )
    return (
        losses.join(labels.checkpoints, "checkpoint_key")
        .join(labels.reasons, "reason_key")
        .selectExpr(
            "checkpoint_name",
            "reason_description",
            "responsible_party",
            "responsible_party_type",
            "if(is_intentional, 'Intentional', 'Unexpected') AS loss_classification",
            "hcps_affected",
        )
        .orderBy(desc("hcps_affected"))
    )


def get_team_reasons(team: str) -> list[Reason]:
    """Return the loss reasons that ``team`` is responsible for."""
    return [
        Reason(key) for key, *_, party, _ in members.REASONS.members if party == team
    ]


def filter_losses_by_team(losses: DataFrame, team: str) -> DataFrame:
    """Filter the output of ``summarize_losses_by_reason`` to one team."""
    return losses.where(col("responsible_party") == team)


def summarize_loss_root_causes(losses: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_losses_by_reason`` by responsible party type."""
    totals = aggregate(
        losses, ["responsible_party_type"], hcps_affected="sum(hcps_affected)"
    )
    return totals.orderBy(desc("hcps_affected"))


def count_unknown_losses(counts: DataFrame, labels: Labels) -> DataFrame:
    """Count losses with no recorded reason, by checkpoint."""
    unknown_losses = counts.where(f"{IS_LOST} AND reason_key = {Reason.NONE}")
    totals = aggregate(
        unknown_losses, ["checkpoint_key"], unknown_hcp_count="sum(row_count)"
    )
    labeled_totals = totals.join(labels.checkpoints, "checkpoint_key")
    return labeled_totals.selectExpr("checkpoint_name", "unknown_hcp_count")


def summarize_checkpoints(counts: DataFrame, labels: Labels) -> DataFrame:
    """Count total and lost rows per checkpoint, as input to ``reconcile_checkpoints``."""
    totals = aggregate(
        counts,
        ["checkpoint_key"],
        total_at_checkpoint="sum(row_count)",
        explained_loss=f"sum(if({IS_LOST}, row_count, 0))",
    )
    steps = labels.checkpoints.where("step_sequence IS NOT NULL")
    return totals.join(steps, "checkpoint_key").selectExpr(
        "checkpoint_key", "step_sequence", "checkpoint_name", *totals.columns[1:]
    )


def reconcile_checkpoints(summary: DataFrame) -> DataFrame:
    """Split the drop-off between consecutive checkpoints into explained and unexplained loss.

    Both transitions of an empty checkpoint are omitted. Later checkpoints can have more rows than
    earlier ones, so differences can be negative.
    """
    # Each checkpoint starts one transition and ends another. Pair them with a group-by instead of
    # a self-join to avoid evaluating the summary and its upstream plan twice.
    endpoints = summary.selectExpr(
        "struct(*) AS step",
        "explode(array(step_sequence, step_sequence - 1)) AS transition",
    )
    transitions = aggregate(
        endpoints,
        ["transition"],
        earlier="any_value(step) FILTER (WHERE step.step_sequence = transition)",
        later="any_value(step) FILTER (WHERE step.step_sequence > transition)",
    )
    return (
        transitions.where("earlier IS NOT NULL AND later IS NOT NULL")
        .selectExpr(
            "earlier.checkpoint_key AS from_checkpoint_key",
            "later.checkpoint_key AS to_checkpoint_key",
            "earlier.checkpoint_name AS from_checkpoint_name",
            "later.checkpoint_name AS to_checkpoint_name",
            "earlier.total_at_checkpoint AS input_count",
            "later.total_at_checkpoint AS output_count",
            "input_count - output_count AS raw_difference",
            "earlier.explained_loss AS explained_difference",
            "raw_difference - explained_difference AS unexplained_difference",
            # Use decimal arithmetic so that halves are exact and round away from zero.
            "CAST(CAST(unexplained_difference * 100 AS decimal(19, 0))"
            " / CAST(input_count AS decimal(19, 0)) AS decimal(18, 2)) AS unexplained_pct",
        )
        .orderBy("from_checkpoint_key")
    )


def find_unreconciled_transitions(reconciled: DataFrame) -> DataFrame:
    """Return every transition with a non-zero unexplained difference, with no tolerance."""
    return reconciled.where("unexplained_difference != 0")


def quality_sla(
    reconciled: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Check whether each transition's unexplained loss is within the SLA threshold."""
    return reconciled.selectExpr(
        "from_checkpoint_name",
        "to_checkpoint_name",
        "unexplained_pct",
        f"if({_sla_breach_expr(levels)}, 'SLA_BREACH', 'OK') AS quality_status",
    ).orderBy(desc("unexplained_pct"))


def build_executive_summary(
    reconciled: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Build one plain-English sentence per transition, preserving the input order."""
    sla_text_expr = (
        f"if({_sla_breach_expr(levels)}, '{_SLA_BREACHED_TEXT}', '{_SLA_MET_TEXT}')"
    )
    format_args = (
        "from_checkpoint_name, input_count, output_count, explained_difference,"
        f" unexplained_difference, string(unexplained_pct), {sla_text_expr}"
    )
    return reconciled.selectExpr(
        f"format_string('{_SUMMARY_TEMPLATE}', {format_args}) AS summary_sentence"
    )


def compute_funnel_by_month(monthly_changes: DataFrame) -> DataFrame:
    """Compute the funnel counts as of the end of each month that had a load."""
    measures = ("row_count", "excluded", "failed")
    exploded_changes = monthly_changes.selectExpr(
        "*", f"explode(sequence({min(Checkpoint)}L, {max(Checkpoint)}L)) AS shown"
    )
    # Each window partition has only one row per calendar month.
    cumulative_window = "OVER (PARTITION BY shown ORDER BY period)"
    totals = aggregate(
        exploded_changes,
        ["period", "shown"],
        **{
            m: f"sum(sum(if(shown = checkpoint_key, {m}, 0))) {cumulative_window}"
            for m in measures
        },
    )
    return totals.where("row_count > 0").selectExpr(
        "period AS month_start", "shown AS checkpoint_key", *measures
    )


def _sla_breach_expr(levels: ServiceLevels) -> str:
    return f"unexplained_pct > {levels.max_unexplained_pct}"
