"""Delivery and engagement metrics by send job, email domain, cohort and month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reachline.functions.addresses import mail_domain
from reachline.functions.statuses import IS_HARD_BOUNCE
from reachline.functions.times import truncate_to_month, seconds_between
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.raw import RawTables
from reachline.transforms import silver
from reachline.transforms.messages import (
    MESSAGE_KEY,
    get_first_sends,
    compute_message_flags,
)
from reachline.transforms.silver import HAS_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 KB per sketch.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5 / _MAX_TRACKED_OPENERS of the total row count.
_MAX_TRACKED_OPENERS = 3_000
_SKETCH_MERGE_GROUPS = 256


def compute_send_job_performance(raw: RawTables) -> DataFrame:
    """Count each send job's recipients and how many of them bounced, opened and clicked.

    ``funnel_reached`` applies the funnel's rule, under which a bounce on any job counts against all
    of that subscriber's jobs. Its gap to ``delivered`` shows how much that rule undercounts.
    """
    messages = compute_message_flags(
        raw.sends, bounced=raw.bounces, opened=raw.opens, clicked=raw.clicks
    )
    bounced_keys = (
        raw.bounces.select(KEY).distinct().selectExpr(KEY, "true AS ever_bounced")
    )
    hot_keys = HotKeys.of(raw.sends.where(HAS_KEY), [KEY])
    return aggregate(
        salted_join(messages.drop("sent_at"), bounced_keys, [KEY], "left", hot_keys),
        ["job_id"],
        recipients="count(*)",
        bounced="count_if(bounced)",
        delivered="count_if(NOT bounced)",
        funnel_reached="count_if(ever_bounced IS NULL)",
        opened="count_if(opened)",
        clicked="count_if(clicked)",
    ).selectExpr("*", "try_divide(opened, delivered) AS open_rate")


def compute_domain_deliverability(raw: RawTables) -> DataFrame:
    """Count sends and bounces by each subscriber's current email domain (null if there is none)."""
    events = union_all(
        [
            raw.sends.selectExpr(KEY, "false AS is_bounce", "false AS is_hard"),
            raw.bounces.selectExpr(
                KEY, "true AS is_bounce", f"{IS_HARD_BOUNCE} AS is_hard"
            ),
        ]
    )
    counts_by_key = aggregate(
        events,
        [KEY],
        sends="count_if(NOT is_bounce)",
        bounces="count_if(is_bounce)",
        hard_bounces="count_if(is_hard)",
    )
    return aggregate(
        counts_by_key.join(silver.get_latest_contacts(raw.contacts), KEY, "left"),
        [f"{mail_domain('email_address')} AS mail_domain"],
        sends="sum(sends)",
        bounces="sum(bounces)",
        hard_bounces="sum(hard_bounces)",
        bounced_keys=f"count_if({HAS_KEY} AND bounces > 0)",
    ).selectExpr("*", "try_divide(bounces, sends) AS bounce_rate")


def compute_journey_cohort_engagement(raw: RawTables) -> DataFrame:
    """Compute the share of each cohort active per month, cohorted by first journey entry month."""
    dated_entries = raw.journeys.where(f"{HAS_KEY} AND entry_timestamp IS NOT NULL")
    first_entries = aggregate(
        dated_entries, [KEY], entered_at="min(entry_timestamp)"
    ).selectExpr("*", f"{truncate_to_month('entered_at')} AS cohort_month")
    # A month counts if its last event is at or after entry, so one row per key and month suffices.
    active_months = aggregate(
        raw.opens.select(KEY, "event_date").union(raw.clicks.select(KEY, "event_date")),
        [KEY, f"{truncate_to_month('event_date')} AS active_month"],
        last_event="max(event_date)",
    )
    engaged_counts = aggregate(
        active_months.join(first_entries, KEY).where("last_event >= entered_at"),
        [
            "cohort_month",
            "bigint(months_between(active_month, cohort_month)) AS months_since",
        ],
        engaged_hcps="count(*)",
    )
    cohort_sizes = aggregate(first_entries, ["cohort_month"], cohort_size="count(*)")
    return engaged_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "engaged_hcps",
        "engaged_hcps / cohort_size AS engaged_share",
    )


def estimate_distinct_reach(events_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct keys per event type and month, plus an overall row with a null month.

    The overall row merges the monthly sketches, so the events are read once and never shuffled.
    """
    events = union_all(
        df.selectExpr(f"'{event_type}' AS event_type", KEY, "event_date").dropna()
        for event_type, df in events_by_type.items()
    )
    monthly_sketches = aggregate(
        events,
        ["event_type", f"{truncate_to_month('event_date')} AS month"],
        event_rows="count(*)",
        people=f"hll_sketch_agg(xxhash64({KEY}), {_DISTINCT_SKETCH_BITS})",
    )
    return aggregate(
        monthly_sketches.selectExpr("*", "explode(array(month, NULL)) AS month_start"),
        ["event_type", "month_start"],
        event_rows="sum(event_rows)",
        approx_hcps="hll_sketch_estimate(hll_union_agg(people))",
    )


def estimate_open_delay_quantiles(sends: DataFrame, opens: DataFrame) -> DataFrame:
    """Estimate monthly p50, p90 and p99 seconds from a message's first send to its next open."""
    dated_opens = opens.selectExpr(*MESSAGE_KEY, "event_date").dropna()
    first_opens = aggregate(
        salted_join(dated_opens, get_first_sends(sends), MESSAGE_KEY).where(
            "event_date >= sent_at"
        ),
        [*MESSAGE_KEY, "sent_at"],
        opened_at="min(event_date)",
    )
    delay_expr = f"double({seconds_between('sent_at', 'opened_at')})"
    return aggregate(
        first_opens,
        [f"{truncate_to_month('sent_at')} AS month_start"],
        opened_messages="count(*)",
        delays=f"percentile_approx({delay_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "month_start",
        "opened_messages",
        "delays[0] AS p50_seconds",
        "delays[1] AS p90_seconds",
        "delays[2] AS p99_seconds",
    )


def estimate_heavy_openers(opens: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of all opens, which indicates an automated scanner.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    Keys down to 75% of ``min_share`` are also returned to avoid false negatives.
    """
    if min_share < 16 / _MAX_TRACKED_OPENERS:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    partial_sketches = aggregate(
        opens.where(HAS_KEY).selectExpr(
            KEY, f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger"
        ),
        ["merger"],
        opens="count(*)",
        sketch=f"approx_top_k_accumulate({KEY}, {_MAX_TRACKED_OPENERS})",
    )
    merged_sketch = aggregate(
        partial_sketches,
        ["true AS any_opens"],
        total_opens="sum(opens)",
        sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_OPENERS})",
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_OPENERS}))"
    return (
        merged_sketch.selectExpr(estimates_expr, "total_opens")
        .where(f"count >= {0.75 * min_share}D * total_opens")
        .selectExpr(f"item AS {KEY}", "count AS approx_opens", "total_opens")
    )
