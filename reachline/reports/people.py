"""Funnel reports aggregated per HCP and per segment rather than per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reachline.functions.statuses import IS_LOST, IS_PASSED
from reachline.model.checkpoints import LOSS_REASONS, UNKNOWN, Checkpoint
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate
from reachline.transforms.funnel import Funnel
from reachline.transforms.silver import HAS_KEY
from reachline.transforms.star import Labels

SEGMENT_COLUMNS = ("business_unit_id", "specialty", "hcp_tier")

# Encode checkpoint sets as bitmasks so that a hash aggregate can merge them in place.
_CHECKPOINT_BIT = "shiftleft(1, int(checkpoint_key))"

# A key has an entry checkpoint row if and only if it is an HCP in the audience.
_IS_KNOWN = f"bool_or(checkpoint_key = {Checkpoint.ENTRY})"


def count_distinct_hcps(counts: DataFrame) -> DataFrame:
    """Count known HCPs per checkpoint: present, passed, lost, and passed at every step so far."""
    hcp_masks = aggregate(
        counts.where(HAS_KEY),
        [KEY],
        is_known=_IS_KNOWN,
        present=f"bit_or({_CHECKPOINT_BIT})",
        passed=f"bit_or(if({IS_PASSED}, {_CHECKPOINT_BIT}, 0))",
        lost=f"bit_or(if({IS_LOST}, {_CHECKPOINT_BIT}, 0))",
    )

    def build_counts_struct(checkpoint: Checkpoint) -> str:
        checkpoint_mask = 1 << checkpoint
        cumulative_mask = sum(1 << step for step in Checkpoint if step <= checkpoint)
        return (
            f"struct({checkpoint}L AS checkpoint_key,"
            f" count_if(present & {checkpoint_mask} > 0) AS hcps,"
            f" count_if(passed & {checkpoint_mask} > 0) AS passed_hcps,"
            f" count_if(lost & {checkpoint_mask} > 0) AS lost_hcps,"
            f" count_if(passed & {cumulative_mask} = {cumulative_mask}) AS unbroken_hcps)"
        )

    counts_expr = f"array({', '.join(map(build_counts_struct, Checkpoint))})"
    return aggregate(hcp_masks.where("is_known"), [], lines=counts_expr).selectExpr(
        "inline(lines)"
    )


def compute_final_outcomes(counts: DataFrame, labels: Labels) -> DataFrame:
    """Return each known HCP's furthest checkpoint and their first loss checkpoint and reason."""
    loss_checkpoint_expr = f"if({IS_LOST}, checkpoint_key, NULL)"
    hcp_outcomes = aggregate(
        counts.where(HAS_KEY),
        [KEY],
        is_known=_IS_KNOWN,
        furthest_checkpoint="max(checkpoint_key)",
        first_loss_checkpoint=f"min({loss_checkpoint_expr})",
        reason_key=f"min_by(reason_key, {loss_checkpoint_expr})",
    )
    labeled_outcomes = hcp_outcomes.where("is_known").join(
        broadcast(labels.reasons), "reason_key", "left"
    )
    return labeled_outcomes.selectExpr(
        KEY,
        "furthest_checkpoint",
        "first_loss_checkpoint",
        "reason_key",
        "responsible_party",
    )


def find_unexplained_losses(counts: DataFrame) -> DataFrame:
    """Find keys that have non-lost rows at one checkpoint but are missing from the next."""
    from_checkpoints = [
        checkpoint for checkpoint in Checkpoint if checkpoint < max(Checkpoint)
    ]
    counts_by_key = aggregate(
        counts.where(HAS_KEY).selectExpr(
            "*", f"if({IS_LOST}, 0, row_count) AS surviving"
        ),
        [KEY],
        is_known=_IS_KNOWN,
        present=f"bit_or({_CHECKPOINT_BIT})",
        **{
            f"at_{c}": f"sum(if(checkpoint_key = {c}, surviving, 0))"
            for c in from_checkpoints
        },
    )
    stack_args = ", ".join(f"{c}L, at_{c}" for c in from_checkpoints)
    return (
        counts_by_key.selectExpr(
            KEY,
            f"stack({len(from_checkpoints)}, {stack_args}) AS (from_checkpoint_key, stranded_rows)",
            "is_known",
            "present",
        )
        .where(
            "stranded_rows > 0 AND bit_get(present, int(from_checkpoint_key) + 1) = 0"
        )
        .drop("present")
    )


def aggregate_by_segment(funnel: Funnel) -> DataFrame:
    """Roll up rows, lost rows and HCPs per checkpoint by business unit, specialty and tier.

    ``segment_level`` is the number of attributes grouped by. Each key belongs to exactly one
    segment, so HCP counts are additive and no level needs a distinct count.
    """
    counts_by_key = aggregate(
        funnel.flag_counts(),
        [KEY, "checkpoint_key"],
        row_count="sum(row_count)",
        lost_rows=f"sum(if({IS_LOST}, row_count, 0))",
    )
    segments = funnel.profiles.selectExpr(KEY, *SEGMENT_COLUMNS, "1L AS hcps")
    segmented_counts = counts_by_key.join(segments, KEY, "left").withColumn(
        "business_unit_id", expr(f"if(hcps IS NULL, '{UNKNOWN}', business_unit_id)")
    )
    sum_exprs = {
        name: f"sum(coalesce({name}, 0))" for name in ("row_count", "lost_rows", "hcps")
    }
    segment_totals = aggregate(
        segmented_counts, ["checkpoint_key", *SEGMENT_COLUMNS], **sum_exprs
    )
    grouping_sets = [
        ["checkpoint_key", *SEGMENT_COLUMNS[:level]]
        for level in range(len(SEGMENT_COLUMNS) + 1)
    ]
    return (
        segment_totals.groupingSets(grouping_sets, "checkpoint_key", *SEGMENT_COLUMNS)
        .agg(
            expr(
                f"{len(SEGMENT_COLUMNS)}L - bit_count(grouping_id()) AS segment_level"
            ),
            *(expr(f"{sum_expr} AS {name}") for name, sum_expr in sum_exprs.items()),
        )
        .selectExpr("segment_level", *SEGMENT_COLUMNS, "checkpoint_key", *sum_exprs)
    )


def rank_institutions_by_loss(funnel: Funnel, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` institutions by lost HCPs for each reason, breaking ties by name."""
    reason_masks = aggregate(
        funnel.lost_for(*LOSS_REASONS).counts(),
        [KEY],
        reasons="bit_or(shiftleft(1, int(reason_key)))",
    )
    affiliated_hcps = funnel.profiles.where("institution_name IS NOT NULL")
    institution_counts = aggregate(
        affiliated_hcps.join(reason_masks, KEY, "left"),
        ["institution_name"],
        institution_hcps="count(*)",
        **{f"lost_{r}": f"count_if(bit_get(reasons, {r}) = 1)" for r in LOSS_REASONS},
    )
    stack_args = ", ".join(f"{r}L, lost_{r}" for r in LOSS_REASONS)
    unpivot_expr = (
        f"stack({len(LOSS_REASONS)}, {stack_args}) AS (reason_key, lost_hcps)"
    )
    # Spark's window group limit optimization keeps only each task's top rows before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY reason_key ORDER BY lost_hcps DESC, institution_name)"
    return (
        institution_counts.selectExpr("*", unpivot_expr)
        .where("lost_hcps > 0")
        .selectExpr("*", f"{rank_expr} AS loss_rank")
        .where(f"loss_rank <= {top_n:d}")
        .selectExpr(
            "reason_key",
            "bigint(loss_rank) AS loss_rank",
            "institution_name",
            "lost_hcps",
            "institution_hcps",
            "lost_hcps / institution_hcps AS loss_rate",
        )
    )
