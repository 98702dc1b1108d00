"""Check that CSV ingestion is lossless, exactly-once and atomic. Malformed values are deliberate."""

import csv
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reachline.functions.parsing import is_malformed
from reachline.jobs import bronze, daily
from reachline.model import feeds, tables
from reachline.operators.frames import literal_table
from reachline.reports.operations import ingest_freshness
from reachline.sources import csv_files
from reachline.sources.landing import list_files
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Warehouse
from reachline.streaming.ingest import start_landing_ingest
from tests.compare import assert_same_rows
from tests.datasets import AS_OF, format_csv_record, write_landing_file

VALID_SEND_LINE = "J1,L1,1,7,H01,2026-07-01T08:00:00.25"
MALFORMED_SEND_LINE = "J1,L1,1,8,H02,yesterday"


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def stop(*_):
    raise InterruptedError


def load_sends(warehouse: Warehouse, landing_dir: Path) -> None:
    bronze.load_landing(warehouse, str(landing_dir), AS_OF, [feeds.SENDS])


def sends(warehouse: Warehouse):
    return RawTables.stored(warehouse.snapshot()).sends


def read_loaded_files(warehouse: Warehouse):
    return warehouse.read(tables.LOADED_FILES).select(
        "file_path", "rows_loaded", "load_status"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "reading", ["whole", "split by line", "large with line breaks"]
)
def test_csv_fields_round_trip(spark, inbox, reading, line_end):
    session = spark.newSession()
    if reading != "whole":
        session.conf.set(csv_files.WHOLE_FILE_BYTES_SETTING, "0")
        session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        session.conf.set("spark.reachline.hotKeyRows", "50")
    rng = random.Random(2)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "#",
        "é",
        "\t",
        "'",
        "null",
        "\0",
        "\u2028",
    ]
    if reading != "split by line":
        tokens += ["\n", "\n\n", "\r", "\r\n"]

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    records = [
        [f"{random_text()}k{n}", *(random_text() for _ in range(n % 6))]
        for n in range(400)
    ]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = [format_csv_record(record, rng.choice(quoting_modes)) for record in records]
    write_landing_file(inbox, "listsubscribers.csv", *lines, line_end=line_end)

    files = list(list_files(session, str(inbox)))
    feed = feeds.MEMBERSHIPS
    parsed_df = csv_files.read_fields(session, feed, files).select(*feed.columns)
    assert (parsed_df.rdd.getNumPartitions() > 1) == (reading == "split by line")
    padded = ([*record, "", "", ""][:4] for record in records)
    assert_same_rows(
        parsed_df, [[f.replace(line_end, "\n") or None for f in row] for row in padded]
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            ["0", "-7", str(2**63 - 1), None],
            ["12k", "1.5", " 1", "1\n", str(2**63)],
        ),
        (
            "timestamp_ntz",
            ["2024-02-29 23:59:59", "2026-01-01T00:00:00.123456", None],
            [
                "2026",
                "2026-01-01",
                "2026-02-29 00:00:00",
                "2026-01-01 24:00:00",
                "now",
                "N/A",
            ],
        ),
    ],
)
def test_is_malformed_flags_invalid_formats_and_out_of_range_values(
    spark, data_type, readable, unreadable
):
    values_df = literal_table(spark, zip(readable + unreadable), "text string")
    assert_same_rows(values_df.where(is_malformed("text", data_type)), zip(unreadable))


def test_malformed_value_rejects_only_its_file(warehouse, inbox):
    write_landing_file(inbox, "monday/sent.csv", VALID_SEND_LINE, VALID_SEND_LINE)
    write_landing_file(inbox, "tuesday/sent.csv", VALID_SEND_LINE, MALFORMED_SEND_LINE)
    write_landing_file(inbox, "tuesday/open.csv")
    write_landing_file(inbox, "tuesday/sent.csv.tmp", VALID_SEND_LINE)
    bronze.load_landing(warehouse, str(inbox), AS_OF)

    sent_at = datetime(2026, 7, 1, 8, 0, 0, 250_000)
    assert_same_rows(
        sends(warehouse).select("subscriber_key", "event_date"), [("H01", sent_at)] * 2
    )
    assert_same_rows(
        read_loaded_files(warehouse),
        [
            ("monday/sent.csv", 2, "SUCCESS"),
            ("tuesday/sent.csv", 0, "SKIPPED"),
            ("tuesday/open.csv", 0, "SUCCESS"),
        ],
    )
    audit_rows = warehouse.read(tables.LOAD_AUDIT).collect()
    assert len({row.load_audit_id for row in audit_rows}) == len(audit_rows) == 10
    assert [tuple(row[1:]) for row in audit_rows if row.load_status != "SUCCESS"] == [
        ("sent.csv", "RAW_SENT", 2, "SKIPPED", AS_OF)
    ]
    reason = "1 of 2 records have a value like event_date = yesterday"
    rejected_df = bronze.get_rejected_files(warehouse.snapshot())
    assert_same_rows(rejected_df, [("tuesday/sent.csv", "RAW_SENT", reason)])


def test_file_size_does_not_affect_rows_or_load_status(spark, inbox, tmp_path):
    edge_cases = {
        "plain": [],
        "bad": [MALFORMED_SEND_LINE],
        "unclosed": ['"J1,L1'],
        "inches": ['J5",L1', VALID_SEND_LINE, 'J6",L1'],
        "half quoted": ['"J"5,L1', ' "J,6"'],
        "folded": ['"J\n1",L1'],
        "returned": ['"J\r1",L1', "J2\rJ3"],
        "mixed ends": ["J1,L1\r"],
        "empty": [""],
        "blank": [" ", "\t"],
        "wide": ["J1" + "," * 21_000],
        "too wide": ["J1" + "," * csv_files.MAX_FIELDS],
    }
    for name, records in edge_cases.items():
        write_landing_file(
            inbox,
            f"{name}/sent.csv",
            *[VALID_SEND_LINE] * 30,
            *records,
            *[VALID_SEND_LINE] * 30,
        )

    split_session = spark.newSession()
    split_session.conf.set(csv_files.WHOLE_FILE_BYTES_SETTING, "0")
    whole_warehouse, split_warehouse = (
        Warehouse(s, str(tmp_path / str(n)))
        for n, s in enumerate((spark, split_session))
    )
    load_sends(whole_warehouse, inbox)
    load_sends(split_warehouse, inbox)
    assert_same_rows(
        read_loaded_files(split_warehouse), read_loaded_files(whole_warehouse)
    )
    assert_same_rows(sends(split_warehouse), sends(whole_warehouse))
    row_counts = {
        path.partition("/")[0]: count
        for path, count, _ in read_loaded_files(split_warehouse).collect()
    }
    assert [row_counts[name] for name in ("inches", "folded", "wide", "bad")] == [
        63,
        61,
        61,
        0,
    ]


def test_loads_very_long_multiline_record(strained, inbox, tmp_path):
    write_landing_file(
        inbox, "sent.csv", '"' + "line\n" * 150_000 + '",L1', VALID_SEND_LINE
    )
    warehouse = Warehouse(strained, str(tmp_path / "warehouse"))
    load_sends(warehouse, inbox)
    assert_same_rows(sends(warehouse).selectExpr("length(job_id)"), [(750_000,), (2,)])


def test_unreadable_file_or_path_does_not_block_other_files(warehouse, inbox):
    write_landing_file(inbox, "fine/sent.csv", VALID_SEND_LINE)
    write_landing_file(inbox, "06:00[1]/sent.csv", VALID_SEND_LINE)
    write_landing_file(inbox, "wide/sent.csv", "," * csv_files.MAX_FIELDS)
    for _ in range(2):
        load_sends(warehouse, inbox)
        assert sends(warehouse).count() == 1
        rejected_files = bronze.get_rejected_files(warehouse.snapshot()).collect()
        assert sorted(row.file_path for row in rejected_files) == [
            "06:00[1]/sent.csv",
            "wide/sent.csv",
        ]
        assert all("cannot be read" in row.reason for row in rejected_files)


def test_each_feed_maps_csv_fields_to_its_schema(warehouse, inbox):
    ts_text = "2026-07-01 08:00:00"
    ts = datetime(2026, 7, 1, 8)
    profile_line = (
        "H01,9000000001,Ann,Lee,Oncology,Tier1,NY,Clinic,Opted-In,False,BU,BRAND,1/7/26"
    )
    cases_by_file = {
        "hcp_subscribers.csv": (
            profile_line,
            {"last_name": "Lee", "import_date": "1/7/26"},
        ),
        "activity_log.csv": (
            f'Nightly,Filter,Query,Target,"SELECT ""a"",\n b",R1,10,7,3,{ts_text}',
            {"sql_text": 'SELECT "a",\n b', "excluded_count": 3, "run_timestamp": ts},
        ),
        "journey_status.csv": (
            f"H01,Welcome,2,ENTERED,{ts_text}",
            {
                "journey_version": "2",
                "journey_status": "ENTERED",
                "entry_timestamp": ts,
            },
        ),
        "listsubscribers.csv": (
            "H01,L1,Held",
            {"list_status": "Held", "status_reason": None},
        ),
        "subscribers.csv": (
            "7,H01,ann@x.example,Active,soon",
            {
                "subscriber_key": "H01",
                "email_address": "ann@x.example",
                "date_joined": "soon",
            },
        ),
        "sent.csv": (
            f"J1,L1,1,7,H01,{ts_text},surplus",
            {"subscriber_id": "7", "event_date": ts},
        ),
        "bounce.csv": (
            f'J1,H01,{ts_text},Hard bounce,Gone,550,"no such user, sorry"',
            {"smtp_code": "550", "smtp_bounce_reason": "no such user, sorry"},
        ),
        "unsubscribe.csv": (
            f"H01,{ts_text}, busy",
            {"unsub_date_utc": ts, "unsub_reason": " busy"},
        ),
        "open.csv": ("J1,H01,,True", {"event_date": None, "is_unique": "True"}),
        "click.csv": (
            f"J1,H01,{ts_text},1,Dosing",
            {"is_unique": "1", "link_name": "Dosing"},
        ),
    }
    for name, (record, _) in cases_by_file.items():
        write_landing_file(inbox, name, record)
    bronze.load_landing(warehouse, str(inbox), AS_OF)
    for feed in feeds.FEEDS:
        (row,) = warehouse.read(tables.raw_table_name(feed)).collect()
        assert cases_by_file[feed.file_name][1].items() <= row.asDict().items()


def test_records_source_file_and_mtime_for_paths_with_special_characters(
    strained, inbox, tmp_path
):
    landed_at = datetime(2025, 3, 9, 2, 30)
    folders = [
        "plain",
        "día 1",
        "a%20b",
        "06:00+01",
        "day=3/[x]",
        "{a,b}",
        "*",
        "plai?",
    ]
    folders += ["d/_resend", ".late"]
    paths = [f"{folder}/hcp_subscribers.csv" for folder in folders]
    for path in paths:
        os.utime(
            write_landing_file(inbox, path, "H01"),
            (0, landed_at.replace(tzinfo=UTC).timestamp()),
        )
    warehouse = Warehouse(strained, str(tmp_path / "warehouse"))
    bronze.load_landing(warehouse, str(inbox), AS_OF, [feeds.PROFILES])
    profiles_df = RawTables.stored(warehouse.snapshot()).profiles
    metadata_df = profiles_df.select("source_file_name", "load_timestamp")
    assert_same_rows(metadata_df, [(path, landed_at) for path in paths])


def test_multi_slice_load_writes_one_audit_row_per_feed(warehouse, inbox, monkeypatch):
    monkeypatch.setattr(bronze, "FILES_PER_SLICE", 2)
    for day in range(6):
        write_landing_file(
            inbox,
            f"{day}/sent.csv",
            VALID_SEND_LINE if day < 3 else MALFORMED_SEND_LINE,
        )
    for _ in range(2):
        bronze.load_landing(warehouse, str(inbox), AS_OF)
        assert warehouse.snapshot().version == 1

    assert (
        sends(warehouse).count()
        == bronze.get_rejected_files(warehouse.snapshot()).count()
        == 3
    )
    audit_df = warehouse.read(tables.LOAD_AUDIT).select("rows_loaded", "load_status")
    assert_same_rows(audit_df, [(3, "SKIPPED"), *[(0, "SUCCESS")] * 9])


def test_load_interrupted_after_write_commits_nothing(warehouse, inbox, monkeypatch):
    write_landing_file(inbox, "sent.csv", VALID_SEND_LINE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bronze, "_audit", stop)
        load_sends(warehouse, inbox)
    assert sends(warehouse).isEmpty()
    load_sends(warehouse, inbox)
    assert sends(warehouse).count() == 1


def test_rejected_file_does_not_update_table_freshness(warehouse, inbox):
    write_landing_file(inbox, "sent.csv", MALFORMED_SEND_LINE)
    write_landing_file(inbox, "open.csv")
    bronze.load_landing(warehouse, str(inbox), AS_OF, [feeds.SENDS, feeds.OPENS])
    loads_df = bronze.get_successful_loads(warehouse.snapshot())
    fresh_df = ingest_freshness(loads_df, AS_OF + timedelta(hours=1)).where(
        "freshness_status = 'OK'"
    )
    assert [row.target_table for row in fresh_df.collect()] == ["RAW_OPEN"]


def test_stream_resumes_and_ingests_backdated_files_exactly_once(warehouse, inbox):
    write_landing_file(inbox, "by hand/sent.csv", VALID_SEND_LINE)
    bronze.load_landing(warehouse, str(inbox), AS_OF)
    write_landing_file(inbox, "first/sent.csv", VALID_SEND_LINE, MALFORMED_SEND_LINE)
    start_landing_ingest(warehouse, str(inbox)).awaitTermination()
    os.utime(
        write_landing_file(
            inbox, "corrected/sent.csv", VALID_SEND_LINE, VALID_SEND_LINE
        ),
        (0, 86_400),
    )
    for _ in range(2):
        start_landing_ingest(warehouse, str(inbox)).awaitTermination()

    assert sends(warehouse).count() == 3
    assert_same_rows(
        read_loaded_files(warehouse),
        [
            ("by hand/sent.csv", 1, "SUCCESS"),
            ("first/sent.csv", 0, "SKIPPED"),
            ("corrected/sent.csv", 2, "SUCCESS"),
        ],
    )


def test_stream_discovers_files_in_hidden_directories(warehouse, inbox):
    for folders in (["_first", "plain"], ["d/_resend"], []):
        for folder in folders:
            write_landing_file(inbox, f"{folder}/sent.csv", VALID_SEND_LINE)
        start_landing_ingest(warehouse, str(inbox)).awaitTermination()
    assert sends(warehouse).count() == read_loaded_files(warehouse).count() == 3


def test_full_pipeline_is_idempotent(spark, inbox, tmp_path):
    write_landing_file(inbox, "sent.csv", VALID_SEND_LINE, VALID_SEND_LINE)
    files_per_run = []
    for _ in range(2):
        report_df = daily.run_pipeline(spark, str(inbox), str(tmp_path / "out"), AS_OF)
        assert_same_rows(
            report_df.select("step_sequence", "hcps_at_checkpoint"), [(6, 1), (7, 2)]
        )
        files_per_run.append(set((tmp_path / "out").rglob("*")))
    assert files_per_run[0] == files_per_run[1]


def test_stream_retries_failed_refresh_on_restart(warehouse, inbox, monkeypatch):
    def run_stream() -> None:
        start_landing_ingest(warehouse, str(inbox), refresh=True).awaitTermination()

    write_landing_file(inbox, "sent.csv", VALID_SEND_LINE)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(daily, "refresh", stop)
        run_stream()
    run_stream()
    assert_same_rows(
        warehouse.read(tables.FACT).select("event_status"), [("SENT",), ("REACHED",)]
    )
