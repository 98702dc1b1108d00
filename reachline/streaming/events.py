"""Streaming deduplication and event matching over the full event history.

A duplicate or matching event can arrive at any time, so state is unbounded. It is therefore stored
in date-partitioned tables instead of the executors' state stores. Each micro-batch reads only the
relevant partitions to identify which of its events are new.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from reachline.functions.times import seconds_between, periods_since_epoch
from reachline.model import tables
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.streaming.logs import (
    DAY_COLUMN,
    append_day_partitions,
    collect_event_days,
    read_day_partitions,
)
from reachline.streaming.sink import start_stream
from reachline.transforms.messages import MESSAGE_KEY

_ENGAGEMENT_STATE_TABLE = "state.engagement_events"
_DELIVERY_STATE_TABLE = "state.delivery_events"

_DAILY_KEY_COLUMNS = [DAY_COLUMN, "event_type"]
_MEASURES = ("delivered_rows", "distinct_events", "hcps")
_SEND_BOUNCE_COLUMNS = [*MESSAGE_KEY, "sent_at", "bounced_at"]


def start_daily_engagement(
    warehouse: Warehouse,
    opens: DataFrame,
    clicks: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count delivered rows, distinct events and distinct HCPs by event date and event type."""
    event_key = [*MESSAGE_KEY, "event_date"]
    events = union_all(
        [
            opens.selectExpr(*event_key, "'OPENED' AS event_type"),
            clicks.selectExpr(*event_key, "'CLICKED' AS event_type", "link_name"),
        ]
    )
    valid_events = _with_event_day(events.where("event_date IS NOT NULL"))
    return start_stream(
        valid_events,
        warehouse,
        tables.DAILY_ENGAGEMENT,
        _update_engagement_counts,
        trigger_interval,
    )


def start_send_bounce_match(
    warehouse: Warehouse,
    sends: DataFrame,
    bounces: DataFrame,
    trigger_interval: str | None = None,
    within: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Join each send to the bounces of the same message that follow it by at most ``within``."""
    events = sends.selectExpr(*MESSAGE_KEY, "event_date", "false AS is_bounce").union(
        bounces.selectExpr(*MESSAGE_KEY, "event_date", "true AS is_bounce")
    )
    valid_events = _with_event_day(events.dropna())
    match_batch = partial(_match_bounces, within=within)
    return start_stream(
        valid_events, warehouse, tables.SEND_BOUNCE_PAIRS, match_batch, trigger_interval
    )


def _update_engagement_counts(changes: Transaction, batch: DataFrame) -> None:
    """Increment the daily totals by the batch's row count and its new events and HCPs."""
    event_counts = materialize(
        aggregate(batch, batch.columns, delivered_rows="count(*)")
    )
    events = event_counts.drop("delivered_rows")
    existing_events = read_day_partitions(
        changes, _ENGAGEMENT_STATE_TABLE, collect_event_days(events), events.schema
    )
    new_events = materialize(_get_new_rows(events, existing_events))
    append_day_partitions(changes, _ENGAGEMENT_STATE_TABLE, new_events)

    new_hcps = _get_new_rows(
        new_events.select(*_DAILY_KEY_COLUMNS, KEY).dropna().distinct(), existing_events
    )
    count_dfs = [
        event_counts.select(*_DAILY_KEY_COLUMNS, "delivered_rows"),
        new_events.selectExpr(*_DAILY_KEY_COLUMNS, "1L AS distinct_events"),
        new_hcps.selectExpr(*_DAILY_KEY_COLUMNS, "1L AS hcps"),
    ]
    if tables.DAILY_ENGAGEMENT in changes:
        count_dfs.append(changes.read(tables.DAILY_ENGAGEMENT))
    agg_exprs = {name: f"coalesce(sum({name}), 0)" for name in _MEASURES}
    changes.replace(
        tables.DAILY_ENGAGEMENT,
        aggregate(union_all(count_dfs), _DAILY_KEY_COLUMNS, **agg_exprs),
    )


def _match_bounces(changes: Transaction, batch: DataFrame, within: timedelta) -> None:
    """Match the batch's new events with each other and with stored events in the time window.

    Every resulting pair includes a new event, so it cannot duplicate a stored pair.
    """
    events = materialize(batch.distinct())
    existing_events = read_day_partitions(
        changes,
        _DELIVERY_STATE_TABLE,
        collect_event_days(events, within.days + 1),
        events.schema,
    )
    new_events = materialize(_get_new_rows(events, existing_events))
    append_day_partitions(changes, _DELIVERY_STATE_TABLE, new_events)
    within_seconds = int(within.total_seconds())

    # Bucket the range join by the window length. A matching send is in the bounce's bucket or the
    # previous one, so even a hot message key only compares events in adjacent buckets.
    bucket_expr = periods_since_epoch("event_date", within_seconds)
    join_keys = [*MESSAGE_KEY, "period"]

    def select_sends(events: DataFrame) -> DataFrame:
        return events.where("NOT is_bounce").selectExpr(
            *MESSAGE_KEY, "event_date AS sent_at", f"{bucket_expr} AS period"
        )

    def select_bounces(events: DataFrame) -> DataFrame:
        explode_expr = f"explode(array({bucket_expr}, {bucket_expr} - 1)) AS period"
        return events.where("is_bounce").selectExpr(
            *MESSAGE_KEY, "event_date AS bounced_at", explode_expr
        )

    hot_keys = HotKeys.of(select_sends(existing_events.union(new_events)), join_keys)
    candidates = salted_join(
        select_sends(new_events),
        select_bounces(existing_events.union(new_events)),
        join_keys,
        hot=hot_keys,
    ).union(
        salted_join(
            select_sends(existing_events),
            select_bounces(new_events),
            join_keys,
            hot=hot_keys,
        )
    )
    delay_expr = seconds_between("sent_at", "bounced_at")
    matches = candidates.where(f"{delay_expr} BETWEEN 0 AND {within_seconds}")
    pairs = matches.selectExpr(
        *_SEND_BOUNCE_COLUMNS, f"bigint({delay_expr}) AS delay_seconds"
    )
    changes.append(tables.SEND_BOUNCE_PAIRS, pairs)


def _get_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of a deduplicated batch not in ``existing_df``, using null-safe equality.

    Existing rows are first semi-joined to the batch, so a small batch does not shuffle them all.
    """
    incoming, existing = (
        df.select(struct(*batch_df.columns).alias("row"))
        for df in (batch_df, existing_df)
    )
    duplicates = existing.join(incoming, "row", "left_semi").distinct()
    return incoming.join(duplicates, "row", "left_anti").select("row.*")


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", f"date(event_date) AS {DAY_COLUMN}")
