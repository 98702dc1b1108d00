"""Definitions of the ten source feeds: file name, target raw table and schema."""

from dataclasses import dataclass

KEY = "subscriber_key"


@dataclass(frozen=True)
class Feed:
    """A source file type. ``columns`` are in file order and are strings unless typed below."""

    table: str
    file_name: str
    columns: tuple[str, ...]
    time_column: str | None = None
    count_columns: tuple[str, ...] = ()
    keeps_source_file: bool = False

    @property
    def label(self) -> str:
        """Upper-case table name used in audits and reports."""
        return self.table.upper()

    @property
    def typed_columns(self) -> dict[str, str]:
        """Spark types of the non-string columns."""
        types = dict.fromkeys(self.count_columns, "bigint")
        if self.time_column:
            types[self.time_column] = "timestamp_ntz"
        return types

    @property
    def schema(self) -> str:
        """DDL schema of the raw table: source columns followed by ingestion metadata columns."""
        fields = [
            f"{name} {self.typed_columns.get(name, 'string')}" for name in self.columns
        ]
        if self.keeps_source_file:
            fields.append("source_file_name string")
        return ", ".join([*fields, "load_timestamp timestamp_ntz"])


# File layouts as delivered by the source systems.
PROFILES = Feed(
    "raw_hcp_subscriber",
    "hcp_subscribers.csv",
    (
        KEY,
        "npi",
        "first_name",
        "last_name",
        "specialty",
        "hcp_tier",
        "license_state",
        "institution_name",
        "consent_status",
        "do_not_contact_flag",
        "business_unit_id",
        "brand_id",
        "import_date",
    ),
    keeps_source_file=True,
)
ACTIVITY_LOG = Feed(
    "raw_automation_activity_log",
    "activity_log.csv",
    (
        "automation_name",
        "activity_name",
        "activity_type",
        "target_data_extension",
        "sql_text",
        "run_id",
        "input_count",
        "output_count",
        "excluded_count",
        "run_timestamp",
    ),
    time_column="run_timestamp",
    count_columns=("input_count", "output_count", "excluded_count"),
)
JOURNEYS = Feed(
    "raw_journey_status",
    "journey_status.csv",
    (KEY, "journey_name", "journey_version", "journey_status", "entry_timestamp"),
    time_column="entry_timestamp",
)
MEMBERSHIPS = Feed(
    "raw_listsubscribers",
    "listsubscribers.csv",
    (KEY, "list_id", "list_status", "status_reason"),
)
CONTACTS = Feed(
    "raw_subscribers",
    "subscribers.csv",
    ("subscriber_id", KEY, "email_address", "subscriber_status", "date_joined"),
)
SENDS = Feed(
    "raw_sent",
    "sent.csv",
    ("job_id", "list_id", "batch_id", "subscriber_id", KEY, "event_date"),
    time_column="event_date",
)
BOUNCES = Feed(
    "raw_bounce",
    "bounce.csv",
    (
        "job_id",
        KEY,
        "event_date",
        "bounce_category",
        "bounce_subcategory",
        "smtp_code",
        "smtp_bounce_reason",
    ),
    time_column="event_date",
)
OPT_OUTS = Feed(
    "raw_unsubscribe",
    "unsubscribe.csv",
    (KEY, "unsub_date_utc", "unsub_reason"),
    time_column="unsub_date_utc",
)
OPENS = Feed(
    "raw_open",
    "open.csv",
    ("job_id", KEY, "event_date", "is_unique"),
    time_column="event_date",
)
CLICKS = Feed(
    "raw_click",
    "click.csv",
    ("job_id", KEY, "event_date", "is_unique", "link_name"),
    time_column="event_date",
)

FEEDS = (
    PROFILES,
    ACTIVITY_LOG,
    JOURNEYS,
    MEMBERSHIPS,
    CONTACTS,
    SENDS,
    BOUNCES,
    OPT_OUTS,
    OPENS,
    CLICKS,
)
