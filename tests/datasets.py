"""Small test datasets. All people, addresses, numbers and statements are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reachline.model import feeds
from reachline.sources.raw import (
    LANDING_RECORDS,
    SCHEMAS,
    STATEMENT_LOG,
    get_table_path,
)

LOAD_TIMESTAMP = datetime(2026, 6, 30, 6)
AS_OF = datetime(2026, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a folder. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(Path(get_table_path(str(folder), name)), name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    timestamped_rows = [{"load_timestamp": LOAD_TIMESTAMP} | row for row in rows]
    pq.write_table(pa.Table.from_pylist(timestamped_rows, schema), path)


def make_profile(key: str | None, **overrides) -> dict:
    """Build a raw profile that passes every filter by default."""
    return {
        "subscriber_key": key,
        "npi": "9000000000",
        "specialty": "Oncology",
        "hcp_tier": "Tier1",
        "consent_status": "Opted-In",
        "do_not_contact_flag": "False",
        "business_unit_id": "BU_PHARMA",
        "brand_id": "BRAND_CARDIOMET",
    } | overrides


def make_event(
    key: str | None,
    job: str | None = "J1",
    at: datetime | None = LOAD_TIMESTAMP,
    **extra_fields,
) -> dict:
    return {"subscriber_key": key, "job_id": job, "event_date": at} | extra_fields


def format_csv_record(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_landing_file(
    folder: Path, name: str, *records: str, line_end: str = "\n"
) -> Path:
    """Write a CSV file with a placeholder header followed by ``records``."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in ("any,header", *records)).encode()
    )
    return path


def make_sample_audience() -> dict[str, list[dict]]:
    """Build tables for twelve HCPs and one unmatched key that together cover every funnel path."""

    def make_status_rows(column: str, pairs: Iterable[tuple[str, str]]) -> list[dict]:
        return [{"subscriber_key": key, column: status} for key, status in pairs]

    keys = [f"H{number:02d}" for number in range(1, 13)]
    overrides = {
        "H02": {"consent_status": "Opted-Out", "do_not_contact_flag": "True"},
        "H03": {"do_not_contact_flag": "true"},
        "H04": {"consent_status": None},
        "H05": {"specialty": "Dermatology", "hcp_tier": "Tier3"},
        "H06": {"do_not_contact_flag": None, "specialty": None},
        "H07": {"specialty": "Cardiology", "hcp_tier": "Tier3"},
        "H08": {"specialty": "Cardiology", "hcp_tier": "Tier2"},
        "H09": {
            "do_not_contact_flag": "1",
            "specialty": "Endocrinology",
            "hcp_tier": None,
        },
        "H12": {"business_unit_id": "BU_OTHER", "brand_id": "BRAND_OTHER"},
    }
    return {
        "raw_hcp_subscriber": [
            make_profile(key, npi=f"90000000{key[1:]}", **overrides.get(key, {}))
            for key in keys
        ],
        "raw_subscribers": make_status_rows(
            "subscriber_status",
            (
                (key, "Unsubscribed" if key == "H10" else "Active")
                for key in keys
                if key != "H09"
            ),
        ),
        "raw_listsubscribers": make_status_rows(
            "list_status",
            [
                *((key, "Active") for key in keys if key not in ("H07", "H08", "H09")),
                *((key, "Held") for key in ("H07", "H08", "H11")),
            ],
        ),
        "raw_journey_status": make_status_rows(
            "journey_status",
            [
                *((key, "ENTERED") for key in ("H01", "H05", "H10", "H12")),
                ("H09", "Exited"),
            ],
        ),
        "raw_sent": [
            *(make_event(key) for key in ("H01", "H09", "H10", "H12", "X99")),
            *(make_event(key, "J2") for key in ("H09", "H12")),
        ],
        "raw_bounce": [make_event("H09")],
        "raw_open": [make_event("H01"), make_event("H01")],
        "raw_click": [make_event("H01")],
        "raw_unsubscribe": [
            {"subscriber_key": "H10", "unsub_date_utc": LOAD_TIMESTAMP}
        ],
    }


# Report window boundaries, and both daylight saving transitions in America/New_York.
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 27),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
    datetime(2026, 4, 1),
    datetime(2026, 4, 2),
    datetime(2026, 6, 1),
    datetime(2026, 6, 24),
    datetime(2026, 6, 30),
]
_TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, -0.000001, 0.5, 3599.9, 3601, 72 * 3600)
]
_TIMESTAMPS = [base + offset for base in _BASE_TIMESTAMPS for offset in _TIME_OFFSETS]

# U+FF5E sorts before U+1F600 by code point, and after it by UTF-16 code unit.
_EDGE_CASE_KEYS = [
    "UNKNOWN",
    "hcp00003",
    " HCP00004",
    "HCP100000",
    "o'k",
    "～",
    "\U0001f600",
]
_EDGE_CASE_STRINGS = [
    "a",
    "B",
    " padded ",
    'say "hi"',
    "one,two",
    "back\\slash\\",
    "two\nlines",
    "#1",
    "診療所",
]
_COLUMN_VALUES = {
    "npi": [
        *(f"9{n:09d}" for n in range(300)),
        *["0000000000", "12", "ANONYMIZED"] * 20,
    ]
    + ["XXXXXXXXXX1234", "9000000001\n"] * 10,
    "specialty": ["Oncology", "Cardiology", "Endocrinology"] * 2
    + ["Neurology", "oncology"],
    "hcp_tier": ["Tier1", "Tier2", "Tier3", "tier3"],
    "institution_name": [f"Clinic {letter}" for letter in "ABCDEFGHIJKLMNOPé"],
    "consent_status": ["Opted-In"] * 12 + ["Opted-In ", "Opted-Out"],
    "do_not_contact_flag": ["False"] * 8 + ["true", "TRUE ", "1"],
    "business_unit_id": [
        "BU_PHARMA",
        "BU_PHARMA",
        "BU_VACCINES",
        "bu_pharma",
        "UNKNOWN",
    ],
    "brand_id": ["BRAND_CARDIOMET", "BRAND_CARDIOMET", "BRAND_X", "UNKNOWN"],
    "email_address": [f"p{n}@d{n % 4}.example" for n in range(200)]
    + [" P1@D1.EXAMPLE ", "none", "@x.example", "a@b@c", "a@ ", "a***@x"] * 8
    + ["\U0001f600z@x.example"] * 8,
    "subscriber_status": ["Active", "Unsubscribed", "Unsubscribed", "unsubscribed"],
    "list_status": ["Active", "Active", "Held", "held", "Bounced"],
    "journey_status": [
        "ENTERED",
        "ENTERED",
        "Exited",
        "EXCLUDED",
        "FAILED",
        "OPTED_OUT",
        "PASSED",
    ],
    "job_id": [f"J{n}" for n in range(8)],
    "bounce_category": ["Hard bounce", "HARD BOUNCE", "Soft bounce"],
    "activity_name": [
        "Consent_DNC_Filter",
        "Specialty_Eligibility_Filter",
        "Tier_Engagement_Filter",
        "Final_Send_Ready_Filter",
        "DE_Entry",
    ],
    "query_text": [
        "select *\nfrom Semantic.vw_hcp_funnel",
        "select * from semantic.vw",
        "select * from SEMANTIC.VW\n",
        "select * from gold.gold.dim_reason, GOLD.dim_reason",
        "select * from marigold.visits, égold.x9, gold.",
        "select * from outreach.gold.fact funnel\nreconciliation",
    ],
    "user_name": ["ana", "svc_analyst", "SVC_ANALYST"],
    "qualified_name": ["OUTREACH.SILVER.A"] * 4
    + ["outreach.silver.a", "OUTREACH_TEST.A", None, None],
    "target_lag_sec": [1800, 1800, 1800, 900],
}
_NON_NULL_COLUMNS = ("load_timestamp", "source_file_name", "start_time")
_FEED_ROW_COUNTS = {
    feeds.SENDS: 900,
    feeds.OPENS: 500,
    feeds.BOUNCES: 60,
    feeds.OPT_OUTS: 60,
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, boundary values and one shared hot key."""
    rng = random.Random(seed)
    keys = [*(f"HCP{number:05d}" for number in range(2, 70)), *_EDGE_CASE_KEYS]

    def generate_value(name: str, data_type: str):
        if name not in _NON_NULL_COLUMNS and rng.random() < 0.08:
            return None
        if name == "subscriber_key":
            return "HCP00001" if rng.random() < 0.3 else rng.choice(keys)
        default_values = {
            "string": _EDGE_CASE_STRINGS,
            "bigint": range(-1, 20),
            "timestamp_ntz": _TIMESTAMPS,
        }[data_type]
        return rng.choice(_COLUMN_VALUES.get(name, default_values))

    def generate_rows(table: str, num_rows: int) -> list[dict]:
        fields = [field.split() for field in SCHEMAS[table].split(",")]
        return [
            {name: generate_value(name, data_type) for name, data_type in fields}
            for _ in range(num_rows)
        ]

    tables = {}
    for feed in feeds.FEEDS:
        feed_rows = generate_rows(feed.table, _FEED_ROW_COUNTS.get(feed, 160))
        tables[feed.table] = feed_rows + feed_rows[:5] + feed_rows[:1] * 25
    # Make the hot key's latest profile eligible, so that its memberships and journeys fan out.
    last_load = {
        "source_file_name": "last",
        "load_timestamp": max(_TIMESTAMPS) + timedelta(hours=1),
    }
    tables[feeds.PROFILES.table].append(make_profile("HCP00001", **last_load))

    statements = generate_rows(STATEMENT_LOG, 1200)
    for statement, statement_id in zip(
        statements, rng.sample(range(10_000), len(statements))
    ):
        statement["statement_id"] = statement_id
        if statement["data_timestamp"] and statement["refresh_end_time"]:
            lag = timedelta(seconds=rng.choice([-5, 3600, 3600.6, 3601, 9000, 9001]))
            statement["refresh_end_time"] = statement["data_timestamp"] + lag

    landing_records = []
    for batch_dir in ("day 1", "day-2/a%20b", "day=3/[x]"):
        for feed in feeds.FEEDS:
            records = _make_csv_records(
                rng, feed, generate_rows(feed.table, rng.choice([0, 30, 30, 60]))
            )
            landing_records += _make_landing_records(
                f"{batch_dir}/{feed.file_name}", records, rng.choice(_TIMESTAMPS)
            )
    landing_records += _make_landing_records(
        "day 1/sent.csv.tmp", ["half a", "file"], LOAD_TIMESTAMP
    )
    return tables | {STATEMENT_LOG: statements, LANDING_RECORDS: landing_records}


def _make_csv_records(
    rng: random.Random, feed: feeds.Feed, rows: list[dict]
) -> list[str]:
    columns = list(feed.columns)
    header = rng.choice(
        [columns, [c.upper() for c in columns], [*columns, "extra"], columns[::-1]]
    )
    records = [[row[name] for name in columns] for row in rows]
    # Inject malformed values so that some files are rejected.
    if records and feed.typed_columns and rng.random() < 0.35:
        for name in feed.typed_columns:
            records[3][columns.index(name)] = rng.choice(
                ["12k", "2026-02-30 00:00:00", 'x"y', "1.5"]
            )
    if records:
        records[0], records[1] = records[0][:2], [*records[1], "surplus", None]
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    return [format_csv_record(record, quoting) for record in (header, *records)]


def _make_landing_records(path: str, records: list[str], at: datetime) -> list[dict]:
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "record_text": text,
            "landed_at": at,
        }
        for record_no, text in enumerate(records, 1)
    ]
