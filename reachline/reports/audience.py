"""Audience eligibility reports and impact analysis for rule changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from reachline.functions.times import lookback_start_literal
from reachline.model.checkpoints import Checkpoint, Reason
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate, union_all
from reachline.sources.raw import RawTables
from reachline.transforms import silver
from reachline.transforms.funnel import Funnel
from reachline.transforms.outcomes import (
    IS_ELIGIBLE,
    READY_ROWS,
    is_held,
    with_eligibility,
)


def send_ready(raw: RawTables, rules: EligibilityRules = DEFAULT_RULES) -> DataFrame:
    """Return HCPs who pass all four filters, with their email address and held membership count."""
    emails = silver.get_latest_contacts(raw.contacts).selectExpr(KEY, "email_address")
    ready_hcps = Funnel.from_raw(raw, rules).audience.where(f"{READY_ROWS} > 0")
    return ready_hcps.join(emails, KEY, "left").selectExpr(
        KEY,
        "business_unit_id",
        "brand_id",
        "specialty",
        "hcp_tier",
        "email_address",
        "held_rows",
    )


def find_sends_to_excluded(
    raw: RawTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Find HCPs who are currently excluded by the filters but have been emailed at any time."""
    excluded_hcps = (
        Funnel.from_raw(raw, rules)
        .audience.where(f"{READY_ROWS} = 0")
        .selectExpr(
            KEY,
            "cleared + 1 AS checkpoint_key",
            f"if({IS_ELIGIBLE}, {Reason.SUPPRESSED}, exclusion_reason) AS reason_key",
        )
    )
    send_stats = aggregate(
        raw.sends,
        [KEY],
        sends="count(*)",
        jobs="count(DISTINCT job_id)",
        last_send="max(event_date)",
    )
    return excluded_hcps.join(send_stats, KEY)


def compute_rule_change_impact(
    raw: RawTables, current: EligibilityRules, proposed: EligibilityRules
) -> DataFrame:
    """Count HCPs for each pair of outcomes under the ``current`` and ``proposed`` rules."""
    rule_sets = {"current": current, "proposed": proposed}
    suppression_flags = aggregate(
        raw.memberships.withColumns(
            {f"{n}_held": is_held(r) for n, r in rule_sets.items()}
        ),
        [KEY],
        **{
            f"{name}_suppressed": f"bool_and({name}_held IS TRUE)" for name in rule_sets
        },
    )
    profiles = silver.get_latest_profiles(raw.profiles).join(
        suppression_flags, KEY, "left"
    )
    for name, rules in rule_sets.items():
        profiles = with_eligibility(profiles, rules).selectExpr(
            "* EXCEPT (cleared, exclusion_reason)",
            f"""CASE cleared + 1
                WHEN {Checkpoint.CONSENT} THEN 'CONSENT'
                WHEN {Checkpoint.SPECIALTY} THEN 'SPECIALTY'
                WHEN {Checkpoint.TIER} THEN 'TIER'
                ELSE if({name}_suppressed, 'SUPPRESSED', 'READY')
            END AS {name}_outcome""",
        )
    return aggregate(profiles, ["current_outcome", "proposed_outcome"], hcps="count(*)")


def compute_tier_exclusion_engagement(
    raw: RawTables,
    as_of: datetime,
    recent_days: int = 90,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Count recent opens and clicks for HCPs that the tier filter excludes for low engagement.

    The filter checks only the tier, so this shows how often its exclusion reason is inaccurate.
    """
    is_recent = f"event_date > {lookback_start_literal(as_of, recent_days)}"
    events = union_all(
        [
            raw.opens.selectExpr(KEY, "event_date", "false AS is_click"),
            raw.clicks.selectExpr(KEY, "event_date", "true AS is_click"),
        ]
    )
    engagement = aggregate(
        events,
        [KEY],
        opens=f"count_if({is_recent} AND NOT is_click)",
        clicks=f"count_if({is_recent} AND is_click)",
        last_engaged_at="max(event_date)",
    )
    eligibility = with_eligibility(silver.get_latest_profiles(raw.profiles), rules)
    return (
        eligibility.where(f"cleared + 1 = {Checkpoint.TIER}")
        .join(engagement, KEY, "left")
        .selectExpr(
            KEY,
            "coalesce(opens, 0) AS recent_opens",
            "coalesce(clicks, 0) AS recent_clicks",
            "last_engaged_at",
            "recent_opens + recent_clicks > 0 AS recently_engaged",
        )
    )
