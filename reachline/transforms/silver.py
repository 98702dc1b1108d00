"""Conformed Silver tables. Values are not trimmed, and late-arriving rows are not dropped."""

from math import isqrt

from pyspark.sql import DataFrame

from reachline.model import feeds, tables
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate, max_row_per_group, union_all
from reachline.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    repeat_rows,
    salted_join,
)
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Snapshot

# A key's current row comes from its latest load; ties go to the greatest row in column order. Columns
# after the last one that Silver keeps are omitted, as they only order rows that are equal in Silver.
PROFILE_COLUMNS = feeds.PROFILES.columns[1:-1]
PROFILE_ORDER_COLUMNS = ("load_timestamp", *PROFILE_COLUMNS)
CONTACT_ORDER_COLUMNS = (
    "load_timestamp",
    "subscriber_id",
    "email_address",
    "subscriber_status",
)

HAS_KEY = f"{KEY} IS NOT NULL"
IS_NULL_KEY = f"{KEY} IS NULL"

_DO_NOT_CONTACT_EXPR = (
    "coalesce(upper(do_not_contact_flag) = 'TRUE', false) AS do_not_contact_flag"
)
_CONFORMED_COLUMNS = tuple(
    _DO_NOT_CONTACT_EXPR if name == "do_not_contact_flag" else name
    for name in PROFILE_COLUMNS
)
STATUS_EXPR = "coalesce(subscriber_status, 'Active') AS subscriber_status"


def subscriber(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join every raw profile row to each contact row with the same key, adding its status.

    The join is many-to-many, so the hot key threshold scales with the square root of the usual one.
    Without hot keys, a plain join is cheapest.
    """
    keys = profiles.select(KEY).union(contacts.select(KEY)).where(HAS_KEY)
    if HotKeys.of(
        keys, [KEY], above=2 * isqrt(get_hot_key_threshold(keys.sparkSession))
    ):
        return repeat_rows(compute_subscriber_counts(profiles, contacts))
    conformed = conform_profiles(profiles)
    return with_contact_status(
        conformed.where(HAS_KEY), conformed.where(IS_NULL_KEY), contacts
    )


def compute_subscriber_counts(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Like ``subscriber``, but pre-aggregate contacts by key and status into a ``row_count``."""
    status_counts = aggregate(
        contacts.where(HAS_KEY), [KEY, "subscriber_status"], matches="count(*)"
    )
    joined = salted_join(conform_profiles(profiles), status_counts, [KEY], "left")
    return joined.selectExpr(
        KEY, *PROFILE_COLUMNS, STATUS_EXPR, "coalesce(matches, 1) AS row_count"
    )


def conform_profiles(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the profile columns and parse the do-not-contact flag; only "true" (any case) sets it."""
    return profiles.selectExpr(KEY, *_CONFORMED_COLUMNS, *extra_columns)


def get_latest_profiles(profiles: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Return the latest profile for each key, or for each combination of key and ``per`` columns."""
    latest = max_row_per_group(
        profiles.where(HAS_KEY), [KEY, *per], PROFILE_ORDER_COLUMNS
    )
    return conform_profiles(latest, *per, "load_timestamp")


def keyless_profiles(profiles: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Return profiles with a null key. They cannot be superseded, so all of them are current."""
    return conform_profiles(profiles.where(IS_NULL_KEY), *per, "load_timestamp")


def get_latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return the latest email address and status for each key in the sender's contact list."""
    return max_row_per_group(contacts.where(HAS_KEY), [KEY], CONTACT_ORDER_COLUMNS)


def current_subscriber(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join current profiles to their latest status, producing the audience that Gold is built from."""
    keyed_profiles = get_latest_profiles(profiles)
    null_key_profiles = keyless_profiles(profiles)
    return with_contact_status(
        keyed_profiles, null_key_profiles, get_latest_contacts(contacts)
    )


def with_contact_status(
    keyed_profiles: DataFrame, null_key_profiles: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add the contact status to conformed profiles. Profiles with a null key bypass the join."""
    joined = keyed_profiles.join(
        contacts.selectExpr(KEY, "subscriber_status"), KEY, "left"
    )
    return union_all([joined, null_key_profiles]).selectExpr(
        KEY, *PROFILE_COLUMNS, STATUS_EXPR
    )


def as_delivered(rows: DataFrame) -> DataFrame:
    """Drop the load timestamp from a raw table."""
    return rows.drop("load_timestamp")


def outreach_attempt(sends: DataFrame) -> DataFrame:
    """Map each send to an outreach attempt. Email is currently the only channel."""
    return sends.selectExpr(
        "job_id", KEY, "'EMAIL' AS channel", "event_date AS attempt_timestamp"
    )


# Silver tables that map one-to-one to their feed's rows, so new raw rows are only ever appended.
APPEND_ONLY_TABLES = {
    tables.ACTIVITY_LOG: (feeds.ACTIVITY_LOG, as_delivered),
    tables.JOURNEY_STATUS: (feeds.JOURNEYS, as_delivered),
    tables.SUPPRESSION_STATE: (feeds.MEMBERSHIPS, as_delivered),
    tables.OUTREACH_ATTEMPT: (feeds.SENDS, outreach_attempt),
}


# Feeds of responses to a send, each mapped to its event type and detail column.
RESPONSE_FEEDS = {
    feeds.BOUNCES: ("FAILED", "bounce_category"),
    feeds.OPT_OUTS: ("OPTED_OUT", "unsub_reason"),
    feeds.OPENS: ("OPENED", None),
    feeds.CLICKS: ("CLICKED", "link_name"),
}


def build_reached_events(sends: DataFrame, bounces: DataFrame) -> DataFrame:
    """Build REACHED events from sends. A bounce on any mailing excludes all of that key's sends."""
    bounced_keys = bounces.where(HAS_KEY).select(KEY).distinct()
    return salted_join(
        _select_event_columns(sends, "REACHED", "event_date"),
        bounced_keys,
        [KEY],
        "left_anti",
    )


def build_response_events(feed: feeds.Feed, rows: DataFrame) -> DataFrame:
    """Convert rows from one of the ``RESPONSE_FEEDS`` to the event schema."""
    event_type, detail_column = RESPONSE_FEEDS[feed]
    return _select_event_columns(rows, event_type, feed.time_column, detail_column)


def outreach_event(raw: RawTables) -> DataFrame:
    """Union responses and successful deliveries into one event table."""
    responses = (build_response_events(feed, raw[feed]) for feed in RESPONSE_FEEDS)
    return union_all([*responses, build_reached_events(raw.sends, raw.bounces)])


def split_by_feed(snapshot: Snapshot) -> RawTables:
    """Split the stored Silver rows by the list, journey or event feed they came from."""
    table_by_feed = {feed: table for table, (feed, _) in APPEND_ONLY_TABLES.items()}

    def read_feed(feed: feeds.Feed) -> DataFrame:
        if feed in table_by_feed:
            return snapshot.read(table_by_feed[feed])
        event_type, _ = RESPONSE_FEEDS[feed]
        return snapshot.read(tables.OUTREACH_EVENT).where(
            f"event_type = '{event_type}'"
        )

    return RawTables(read_feed)


def _select_event_columns(
    rows: DataFrame, event_type: str, time_column: str, detail_column: str | None = None
) -> DataFrame:
    return rows.selectExpr(
        KEY,
        f"'{event_type}' AS event_type",
        f"CAST({detail_column or 'NULL'} AS string) AS event_detail",
        f"{time_column} AS event_timestamp",
    )
