"""Funnel rules that derive checkpoint rows from the state of a single key.

A key's state is the eligibility of its current profile plus a few counts of its other rows. The
batch funnel, its history and the streaming refresh all share these definitions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reachline.functions.statuses import IS_EXCLUDED, IS_FAILED, IS_LOST, IS_PASSED
from reachline.model import feeds
from reachline.model.checkpoints import Checkpoint, Reason
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate
from reachline.transforms.silver import HAS_KEY

# Count columns that are plain row counts of a single feed.
EVENT_COUNT_FEEDS = {
    "sends": feeds.SENDS,
    "bounces": feeds.BOUNCES,
    "opens": feeds.OPENS,
    "clicks": feeds.CLICKS,
    "opt_outs": feeds.OPT_OUTS,
}

# Journey status is free text. Where only its flag matters, it is reduced to these four counts.
JOURNEY_COUNT_CONDITIONS = {
    "journeys_passed": IS_PASSED,
    "journeys_excluded": IS_EXCLUDED,
    "journeys_failed": IS_FAILED,
    "journeys_other": f"NOT ({IS_PASSED} OR {IS_LOST})",
}


@dataclass(frozen=True)
class Outcome:
    """A possible result at a checkpoint.

    ``rows`` is a SQL expression for the number of rows a key has with this outcome, and ``needs``
    lists the event count columns that the expression references.
    """

    checkpoint: Checkpoint
    status: str
    rows: str
    reason: Reason = Reason.NONE
    needs: tuple[str, ...] = ()


def _make_passed_outcome(checkpoint: Checkpoint, status: str = "PASSED") -> Outcome:
    return Outcome(checkpoint, status, f"cleared >= {checkpoint}")


def _make_excluded_outcome(checkpoint: Checkpoint, reason: Reason) -> Outcome:
    condition = f"cleared = {checkpoint - 1} AND exclusion_reason = {reason}"
    return Outcome(checkpoint, "EXCLUDED", condition, reason)


def _make_per_event_outcome(
    count_column: str, checkpoint: Checkpoint, status: str, reason: Reason = Reason.NONE
) -> Outcome:
    return Outcome(checkpoint, status, count_column, reason, needs=(count_column,))


IS_ELIGIBLE = f"cleared = {Checkpoint.TIER}"

# An eligible HCP gets one ready row per list that does not suppress them, or one if on no list.
READY_ROWS = f"if({IS_ELIGIBLE}, if(lists = 0, 1, lists - held_rows), 0)"
_HELD_ROWS = f"if({IS_ELIGIBLE}, held_rows, 0)"

# A single bounce excludes all of a key's sends. Null keys are exempt, as their rows are unrelated.
_REACHED_ROWS = f"if(bounces > 0 AND {HAS_KEY}, 0, sends)"

# A profile with a null key can be evaluated for consent, but not tracked through later checkpoints.
NULL_KEY_OUTCOMES = (
    _make_passed_outcome(Checkpoint.ENTRY, "ENTERED"),
    _make_excluded_outcome(Checkpoint.CONSENT, Reason.NO_CONSENT),
    _make_excluded_outcome(Checkpoint.CONSENT, Reason.DO_NOT_CONTACT),
    _make_excluded_outcome(Checkpoint.CONSENT, Reason.NONE),
    _make_passed_outcome(Checkpoint.CONSENT),
)
AUDIENCE_OUTCOMES = (
    *NULL_KEY_OUTCOMES,
    _make_excluded_outcome(Checkpoint.SPECIALTY, Reason.SPECIALTY),
    _make_passed_outcome(Checkpoint.SPECIALTY),
    _make_excluded_outcome(Checkpoint.TIER, Reason.TIER),
    _make_passed_outcome(Checkpoint.TIER),
    Outcome(Checkpoint.SUPPRESSION, "EXCLUDED", _HELD_ROWS, Reason.SUPPRESSED),
    Outcome(Checkpoint.SUPPRESSION, "PASSED", READY_ROWS),
)
JOURNEY_FLAG_OUTCOMES = (
    Outcome(Checkpoint.JOURNEY, "PASSED", f"{READY_ROWS} * journeys_passed"),
    Outcome(Checkpoint.JOURNEY, "EXCLUDED", f"{READY_ROWS} * journeys_excluded"),
    Outcome(Checkpoint.JOURNEY, "FAILED", f"{READY_ROWS} * journeys_failed"),
    Outcome(Checkpoint.JOURNEY, "OTHER", f"{READY_ROWS} * journeys_other"),
)

# The remaining checkpoints record observed events, regardless of the eligibility filters.
DELIVERY_OUTCOMES = (
    Outcome(Checkpoint.ATTEMPT, "SENT", "sends > 0", needs=("sends",)),
    Outcome(Checkpoint.CONTACT, "REACHED", _REACHED_ROWS, needs=("sends", "bounces")),
    _make_per_event_outcome("bounces", Checkpoint.CONTACT, "FAILED", Reason.BOUNCED),
)
ENGAGEMENT = (
    _make_per_event_outcome("opens", Checkpoint.ENGAGEMENT, "OPENED"),
    _make_per_event_outcome("clicks", Checkpoint.ENGAGEMENT, "CLICKED"),
    _make_per_event_outcome(
        "opt_outs", Checkpoint.ENGAGEMENT, "OPTED_OUT", Reason.OPTED_OUT
    ),
)


def with_eligibility(
    profiles: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the three profile-only filters (consent, specialty, tier) on conformed profiles.

    Adds ``cleared``, the last checkpoint a profile passes up to the tier filter, and
    ``exclusion_reason`` for the next checkpoint. Null consent excludes with ``Reason.NONE``.
    """
    flagged = profiles.withColumns(
        {
            "_consents": col("consent_status").isin(*rules.accepted_consents),
            "_approved": col("specialty").isin(*rules.approved_specialties),
            "_barred": col("hcp_tier").isin(*rules.barred_tiers),
        }
    )
    exclusions = (
        (
            "consent_status IS NOT NULL AND NOT _consents",
            Checkpoint.ENTRY,
            Reason.NO_CONSENT,
        ),
        ("do_not_contact_flag", Checkpoint.ENTRY, Reason.DO_NOT_CONTACT),
        ("consent_status IS NULL", Checkpoint.ENTRY, Reason.NONE),
        ("_approved IS NOT TRUE", Checkpoint.CONSENT, Reason.SPECIALTY),
        ("_barred", Checkpoint.SPECIALTY, Reason.TIER),
    )
    cleared_cases = " ".join(
        f"WHEN {condition} THEN {checkpoint}L"
        for condition, checkpoint, _ in exclusions
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}L" for condition, _, reason in exclusions
    )
    return flagged.selectExpr(
        "* EXCEPT (_consents, _approved, _barred)",
        f"CASE {cleared_cases} ELSE {Checkpoint.TIER}L END AS cleared",
        f"CASE {reason_cases} ELSE {Reason.NONE}L END AS exclusion_reason",
    )


def is_held(rules: EligibilityRules = DEFAULT_RULES) -> Column:
    """Return whether a list membership suppresses its HCP. A null status yields null (not suppressed)."""
    return col("list_status").isin(*rules.suppressing_statuses)


def outcomes_array_expr(outcomes: Iterable[Outcome]) -> str:
    """Build a SQL array with one struct per outcome, including its ``row_count``, which may be 0."""
    structs = ", ".join(
        f"struct({o.checkpoint}L AS checkpoint_key, {o.reason}L AS reason_key,"
        f" '{o.status}' AS event_status, bigint({o.rows}) AS row_count)"
        for o in outcomes
    )
    return f"array({structs})"


def explode_outcomes(
    counts: DataFrame, keep_columns: Sequence[str], outcomes: Iterable[Outcome]
) -> DataFrame:
    """Explode each row of ``counts`` into one row per outcome."""
    return counts.selectExpr(*keep_columns, f"inline({outcomes_array_expr(outcomes)})")


def aggregate_outcomes(
    counts: DataFrame, group_columns: Sequence[str], outcomes: Iterable[Outcome]
) -> DataFrame:
    """Like ``explode_outcomes``, but sum the row counts per group before exploding."""
    outcome_by_column = {
        f"rows_{index}": outcome for index, outcome in enumerate(outcomes)
    }
    totals = aggregate(
        counts,
        group_columns,
        **{name: f"sum(bigint({o.rows}))" for name, o in outcome_by_column.items()},
    )
    return explode_outcomes(
        totals,
        group_columns,
        (replace(outcome, rows=name) for name, outcome in outcome_by_column.items()),
    )


def with_status_flags(df: DataFrame) -> DataFrame:
    """Add the fact table's three status flags. At most one is true per row."""
    return df.selectExpr(
        "*",
        f"{IS_PASSED} AS passed_flag",
        f"{IS_EXCLUDED} AS excluded_flag",
        f"{IS_FAILED} AS failed_flag",
    )
