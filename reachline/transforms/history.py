"""Point-in-time history of the audience and the funnel, based on load time."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from reachline.functions.statuses import IS_EXCLUDED, IS_FAILED
from reachline.model.checkpoints import Checkpoint, Reason
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import HotKeys
from reachline.operators.timeline import (
    Timeline,
    lead_value,
    forward_fill,
    lag_value,
    running_total,
)
from reachline.sources.raw import RawTables
from reachline.transforms import outcomes, silver
from reachline.transforms.outcomes import (
    EVENT_COUNT_FEEDS,
    JOURNEY_COUNT_CONDITIONS,
    Outcome,
)
from reachline.transforms.silver import HAS_KEY

TRACKED_COLUMNS = ("specialty", "hcp_tier", "consent_status", "do_not_contact_flag")


def get_profile_versions(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles to one row per key and load, with the load time as ``valid_from``."""
    with_valid_from = profiles.selectExpr("*", "load_timestamp AS valid_from")
    return silver.get_latest_profiles(with_valid_from, per=("valid_from",)).drop(
        "load_timestamp"
    )


def build_subscriber_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each HCP's eligibility attributes, without gaps or overlaps.

    A version starts whenever a tracked value differs from the previous load. ``valid_to`` is
    exclusive, and null for the current version.
    """
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    versions = get_profile_versions(profiles).selectExpr(
        KEY, *TRACKED_COLUMNS, "valid_from"
    )
    return (
        Timeline.of(versions, KEY, ["valid_from"], HotKeys.of(profiles, [KEY]))
        .scan(earlier=lag_value(tracked_struct))
        .where(f"NOT (earlier <=> {tracked_struct})")
        .scan(version_no=running_total("1"), valid_to=lead_value("valid_from"))
        .rows()
        .selectExpr(
            KEY,
            "version_no",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def compute_funnel_changes(
    raw: RawTables,
    period: str = "load_timestamp",
    only: Collection[Checkpoint] = tuple(Checkpoint),
    rules: EligibilityRules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute per-period deltas of each checkpoint's ``row_count``, ``excluded`` and ``failed``.

    ``period`` is a SQL expression over ``load_timestamp``. A running total of the result gives the
    funnel at any point in time, in one pass over the data rather than one pass per period: each
    key's counts are accumulated across its own loads, and each key state adds its rows when it
    starts and retracts them when the next state starts. Every period with a load is included, even
    if its deltas are zero.
    """

    def filter_outcomes(candidates: Iterable[Outcome]) -> list[Outcome]:
        return [outcome for outcome in candidates if outcome.checkpoint in only]

    loads = RawTables(lambda feed: raw[feed].selectExpr("*", f"{period} AS period"))
    retractable = filter_outcomes(
        (
            *outcomes.AUDIENCE_OUTCOMES,
            *outcomes.JOURNEY_FLAG_OUTCOMES,
            *outcomes.DELIVERY_OUTCOMES,
        )
    )
    states = (
        _build_key_state_timeline(loads, only, rules, hot)
        .rows()
        .selectExpr("*", "standing.*")
    )
    outcome_dfs = [
        outcomes.aggregate_outcomes(states, ["period", "until"], retractable)
    ]
    if append_only := filter_outcomes(outcomes.NULL_KEY_OUTCOMES):
        null_key_profiles = silver.keyless_profiles(loads.profiles, per=("period",))
        outcome_dfs.append(
            outcomes.aggregate_outcomes(
                outcomes.with_eligibility(null_key_profiles, rules),
                ["period"],
                append_only,
            )
        )
    if append_only := filter_outcomes(outcomes.ENGAGEMENT):
        events = union_all(
            loads[EVENT_COUNT_FEEDS[count_column]].selectExpr(
                "period", f"1 AS {count_column}"
            )
            for outcome in append_only
            for count_column in outcome.needs
        )
        outcome_dfs.append(outcomes.aggregate_outcomes(events, ["period"], append_only))

    deltas = union_all(outcome_dfs).selectExpr(
        "checkpoint_key",
        "event_status",
        "stack(2, period, row_count, until, -row_count) AS (period, row_count)",
    )
    return aggregate(
        deltas.where("period IS NOT NULL"),
        ["period", "checkpoint_key"],
        row_count="sum(row_count)",
        excluded=f"sum(if({IS_EXCLUDED}, row_count, 0))",
        failed=f"sum(if({IS_FAILED}, row_count, 0))",
    )


def compute_readiness_changes(
    raw: RawTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per key and day on which it JOINED, RETURNED to or DROPPED from the ready audience.

    Readiness is evaluated on all data loaded by the end of each day. DROPPED rows include the
    checkpoint and reason.
    """
    loads = RawTables(
        lambda feed: raw[feed]
        .where(HAS_KEY)
        .selectExpr("*", "date(load_timestamp) AS period")
    )
    # A key has at most two rows per calendar day here, so there are no hot keys.
    states = _build_key_state_timeline(
        loads, [Checkpoint.SUPPRESSION], rules, HotKeys((KEY,), {})
    )
    daily_states = (
        states.where("until IS DISTINCT FROM period")
        .rows()
        .selectExpr("*", "standing.*")
    )
    readiness = daily_states.selectExpr("*", f"{outcomes.READY_ROWS} > 0 AS is_ready")
    transitions = (
        Timeline(KEY, ("period",), readiness)
        .scan(
            was_ready=lag_value("is_ready"), ready_days=running_total("int(is_ready)")
        )
        .where("is_ready != coalesce(was_ready, false)")
    )
    reason_expr = f"if({outcomes.IS_ELIGIBLE}, {Reason.SUPPRESSED}, exclusion_reason)"
    return transitions.rows().selectExpr(
        KEY,
        "period AS change_date",
        "if(is_ready, if(ready_days = 1, 'JOINED', 'RETURNED'), 'DROPPED') AS change_type",
        "if(is_ready, NULL, cleared + 1) AS checkpoint_key",
        f"if(is_ready, NULL, {reason_expr}) AS reason_key",
    )


def _build_key_state_timeline(
    loads: RawTables,
    only: Collection[Checkpoint],
    rules: EligibilityRules,
    hot: HotKeys | None,
) -> Timeline:
    """Track each key's eligibility (``standing``) and running counts, valid from ``period`` to ``until``."""
    group_columns = [KEY, "period"]
    eligibility = outcomes.with_eligibility(
        silver.get_latest_profiles(loads.profiles, per=("period",)), rules
    )
    memberships = loads.memberships.withColumn("held", outcomes.is_held(rules))
    update_dfs = [
        eligibility.selectExpr(
            *group_columns, "struct(cleared, exclusion_reason) AS verdict"
        ),
        aggregate(
            memberships,
            group_columns,
            new_lists="count(*)",
            new_held_rows="count_if(held)",
        ),
    ]
    if Checkpoint.JOURNEY in only:
        journeys = loads.journeys.withColumnRenamed("journey_status", "event_status")
        count_exprs = {
            f"new_{name}": f"count_if({condition})"
            for name, condition in JOURNEY_COUNT_CONDITIONS.items()
        }
        update_dfs.append(aggregate(journeys, group_columns, **count_exprs))
    if Checkpoint.ATTEMPT in only or Checkpoint.CONTACT in only:
        update_dfs.append(aggregate(loads.sends, group_columns, new_sends="count(*)"))
        update_dfs.append(
            aggregate(loads.bounces, group_columns, new_bounces="count(*)")
        )

    updates = union_all(update_dfs)
    running_totals = {
        name.removeprefix("new_"): running_total(name)
        for name in updates.columns
        if name.startswith("new_")
    }
    timeline = Timeline.of(updates, KEY, ["period"], hot)
    return timeline.scan(
        standing=forward_fill("verdict"), until=lead_value("period"), **running_totals
    )
