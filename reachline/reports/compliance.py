"""Compliance reports: send-time eligibility checks and opt-out attribution."""

from pyspark.sql import DataFrame

from reachline.functions.statuses import IS_HARD_BOUNCE
from reachline.functions.times import whole_seconds_between
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.as_of import as_of_join
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import HotKeys, salted_join
from reachline.operators.timeline import Timeline, forward_fill, running_total
from reachline.sources.raw import RawTables
from reachline.transforms.history import get_profile_versions
from reachline.transforms.outcomes import is_held
from reachline.transforms.silver import HAS_KEY


def find_sends_after_opt_out(sends: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return subscribers who were emailed after their first opt-out, with no grace period."""
    first_opt_outs = aggregate(opt_outs, [KEY], opted_out_at="min(unsub_date_utc)")
    return _count_sends_after_cutoff(sends, first_opt_outs, "opted_out_at")


def find_sends_after_hard_bounce(
    raw: RawTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return subscribers emailed after their first hard bounce, flagging those held on any list.

    The suppression filter is meant to prevent these sends, but it only checks list statuses.
    """
    hard_bounces = raw.bounces.where(IS_HARD_BOUNCE)
    first_bounces = aggregate(hard_bounces, [KEY], bounced_at="min(event_date)")
    held_keys = (
        raw.memberships.where(is_held(rules))
        .selectExpr(KEY, "true AS is_held")
        .distinct()
    )
    return (
        _count_sends_after_cutoff(raw.sends, first_bounces, "bounced_at")
        .join(held_keys, KEY, "left")
        .fillna(False)
    )


def check_consent_at_send_time(
    sends: DataFrame, profiles: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Check each send for consent against the profile version in effect at send time."""
    versions = get_profile_versions(profiles).selectExpr(
        KEY,
        "valid_from",
        "struct(valid_from, consent_status, do_not_contact_flag) AS version",
    )
    hot_keys = HotKeys.of(sends.select(KEY).union(profiles.select(KEY)), [KEY])
    send_events = sends.selectExpr("job_id", KEY, "event_date")
    sends_with_profile = as_of_join(send_events, versions, KEY, "event_date", hot_keys)
    has_consent = sends_with_profile["version.consent_status"].isin(
        *rules.accepted_consents
    )
    return sends_with_profile.withColumn("consents", has_consent).selectExpr(
        *send_events.columns,
        "version.valid_from AS profile_loaded_at",
        "version.consent_status",
        """CASE
            WHEN version IS NULL THEN 'NO_PROFILE'
            WHEN consents IS NOT TRUE THEN 'NO_CONSENT'
            WHEN version.do_not_contact_flag THEN 'DO_NOT_CONTACT'
            ELSE 'ALLOWED'
        END AS verdict""",
    )


def attribute_opt_outs(opt_outs: DataFrame, sends: DataFrame) -> DataFrame:
    """Attribute each dated opt-out to the last send at or before it; highest job ID breaks ties."""
    opt_out_events = (
        opt_outs.selectExpr(KEY, "unsub_date_utc AS event_date").dropna().distinct()
    )
    hot_keys = HotKeys.of(
        sends.select(KEY).union(opt_outs.select(KEY)).where(HAS_KEY), [KEY]
    )
    dated_sends = sends.where("event_date IS NOT NULL").selectExpr(
        KEY, "event_date", "job_id"
    )
    # Most subscribers never opt out, so filter out their sends before the sort.
    candidate_sends = salted_join(
        dated_sends, opt_outs.select(KEY).distinct(), [KEY], "left_semi", hot_keys
    )
    events = union_all(
        [
            candidate_sends.selectExpr("*", "false AS is_opt_out"),
            opt_out_events.selectExpr("*", "true AS is_opt_out"),
        ]
    )
    return (
        Timeline.of(events, KEY, ["event_date", "is_opt_out", "job_id"], hot_keys)
        .scan(
            prior_sends=running_total("int(NOT is_opt_out)"),
            send=forward_fill("if(is_opt_out, NULL, struct(job_id, event_date))"),
        )
        .rows()
        .where("is_opt_out")
        .selectExpr(
            KEY,
            "event_date AS unsub_date_utc",
            "prior_sends",
            "send.job_id",
            "send.event_date AS sent_at",
            f"{whole_seconds_between('send.event_date', 'event_date')} AS seconds_to_opt_out",
        )
    )


def _count_sends_after_cutoff(
    sends: DataFrame, cutoffs: DataFrame, cutoff_col: str
) -> DataFrame:
    send_events = sends.where(HAS_KEY).selectExpr(KEY, "job_id", "event_date")
    return aggregate(
        salted_join(
            send_events, cutoffs, [KEY], condition=f"event_date > {cutoff_col}"
        ),
        [KEY, cutoff_col],
        late_sends="count(*)",
        late_jobs="count(DISTINCT job_id)",
        first_late_send="min(event_date)",
        last_late_send="max(event_date)",
    )
