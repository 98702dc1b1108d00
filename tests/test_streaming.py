"""Tests that streams match a batch run regardless of micro-batching, arrival order or restarts."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reachline.catalog import Catalog
from reachline.model import feeds, tables
from reachline.operators.actions import run_concurrently
from reachline.plans.funnel import hcp_lineage
from reachline.plans.star import dim_subscriber, fact_subscriber_checkpoint
from reachline.reports import lineage
from reachline.sources.raw import (
    SCHEMAS,
    STATEMENT_LOG,
    RawTables,
    stream_table,
    get_table_path,
)
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Warehouse
from reachline.streaming import events, funnel, ingest, lag, logs, sink, subscribers
from reachline.transforms.silver import APPEND_ONLY_TABLES
from tests.compare import assert_same_rows, measure_stream_io
from tests.datasets import (
    LOAD_TIMESTAMP,
    make_edge_case_tables,
    make_event,
    make_profile,
    write_rows,
)

NOON = datetime(2026, 1, 31, 12)


@pytest.fixture
def inbox(tmp_path) -> str:
    for table in SCHEMAS:
        Path(get_table_path(str(tmp_path / "inbox"), table)).mkdir(parents=True)
    return str(tmp_path / "inbox")


@pytest.fixture
def raw(spark, inbox) -> RawTables:
    return RawTables.streaming(spark, inbox)


@pytest.fixture
def deliver(inbox) -> Callable[..., None]:
    def write_input_files(**rows_by_table: list[dict]) -> None:
        for table, rows in rows_by_table.items():
            write_rows(
                Path(get_table_path(inbox, table), f"{uuid4().hex}.parquet"),
                table,
                rows,
            )

    return write_input_files


def test_silver_append_matches_batch_across_restarts(
    spark, warehouse, raw, inbox, deliver
):
    sources = {
        feed.table: make_edge_case_tables()[feed.table]
        for feed, _ in APPEND_ONLY_TABLES.values()
    }
    for batch_slice in (slice(0, 50), slice(50, None), None):
        if batch_slice:
            deliver(**{table: rows[batch_slice] for table, rows in sources.items()})
        for query in ingest.start_silver_append(warehouse, raw):
            query.awaitTermination()
    batch_tables = RawTables.in_folder(spark, inbox)
    for table, (feed, transform) in APPEND_ONLY_TABLES.items():
        assert_same_rows(warehouse.read(table), transform(batch_tables[feed]))


@pytest.mark.parametrize("published", [False, True])
def test_rows_are_counted_exactly_once_after_crash_before_or_after_commit(
    warehouse, raw, deliver, monkeypatch, published
):
    def run_stream():
        subscribers.start_contact_outcome(
            warehouse, raw.sends, raw.bounces
        ).awaitTermination()
        return (
            Catalog(warehouse.snapshot())
            .read(tables.CONTACT_OUTCOME)
            .drop("last_event_at")
        )

    original_publish = Warehouse._publish

    def failing_publish(self, txn):
        if published:
            original_publish(self, txn)
        raise InterruptedError

    deliver(
        raw_sent=[make_event("A"), make_event("A"), make_event("B"), make_event(None)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", failing_publish)
        run_stream()
    assert_same_rows(
        run_stream(), [("A", 2, 0, 2, "REACHED"), ("B", 1, 0, 1, "REACHED")]
    )

    deliver(
        raw_sent=[make_event("A")], raw_bounce=[make_event("A", "another job", NOON)]
    )
    assert_same_rows(
        run_stream(), [("A", 3, 1, 0, "FAILED"), ("B", 1, 0, 1, "REACHED")]
    )


def test_stream_rejects_tables_written_from_another_checkpoint(warehouse, raw, deliver):
    with warehouse.transaction() as txn:
        txn.properties["stream.copy"] = {"query": "from a lost checkpoint", "batch": 0}
    deliver(raw_sent=[make_event("A")])
    with pytest.raises(StreamingQueryException, match="checkpoint of copy"):
        sink.start_stream(
            raw.sends, warehouse, "copy", lambda *_: None
        ).awaitTermination()


def test_concurrent_streams_share_a_warehouse(warehouse, raw, deliver):
    deliver(raw_sent=[make_event("A")], raw_hcp_subscriber=[make_profile("A")])
    outcome_query = subscribers.start_contact_outcome(warehouse, raw.sends, raw.bounces)
    eligibility_query = subscribers.start_eligibility(warehouse, raw.profiles)
    for table, query in (
        (tables.CONTACT_OUTCOME, outcome_query),
        (tables.ELIGIBILITY, eligibility_query),
    ):
        query.awaitTermination()
        assert warehouse.read(table).count() == 1
        assert warehouse.snapshot().properties[f"stream.{table}"] == {
            "query": query.id,
            "batch": 0,
        }


def test_stale_profile_does_not_overwrite_latest_before_or_after_compaction(
    warehouse, raw, deliver, monkeypatch
):
    monkeypatch.setattr(logs, "_MOST_BATCHES", 2)
    initial_rows = [
        make_profile("A", hcp_tier="Tier3"),
        *(make_profile(f"K{i}") for i in range(40)),
    ]
    stale_rows = [make_profile("A", load_timestamp=NOON)]
    for rows, stored_count in ((initial_rows, 41), (stale_rows, 42), (stale_rows, 41)):
        deliver(raw_hcp_subscriber=rows)
        subscribers.start_eligibility(warehouse, raw.profiles).awaitTermination()
        current_df = Catalog(warehouse.snapshot()).read(tables.ELIGIBILITY)
        assert (current_df.count(), warehouse.read(tables.ELIGIBILITY).count()) == (
            41,
            stored_count,
        )
        assert_same_rows(
            current_df.where("reason_key > 0"),
            [("A", 4, 4, "EXCLUDED", LOAD_TIMESTAMP)],
        )


def test_small_batch_after_long_history_has_bounded_io(
    spark, warehouse, raw, inbox, deliver
):
    def run_streams(ids: range) -> list[tuple[int, int]]:
        event_times = {i: NOON + timedelta(days=i // 50, seconds=i) for i in ids}
        event_rows = [
            make_event(f"K{i}", at=timestamp) for i, timestamp in event_times.items()
        ]
        deliver(
            raw_hcp_subscriber=[make_profile(f"K{i}") for i in ids],
            **dict.fromkeys(("raw_sent", "raw_bounce", "raw_open"), event_rows),
            warehouse_history=[
                {
                    "statement_id": i,
                    "qualified_name": "OUTREACH.A",
                    "refresh_start_time": timestamp,
                }
                for i, timestamp in event_times.items()
            ],
        )
        queries = [
            funnel.start_funnel_refresh(warehouse, raw),
            subscribers.start_contact_outcome(warehouse, raw.sends, raw.bounces),
            subscribers.start_eligibility(warehouse, raw.profiles),
            events.start_daily_engagement(warehouse, raw.opens, raw.clicks),
            events.start_send_bounce_match(warehouse, raw.sends, raw.bounces),
            lag.start_lag_alerts(warehouse, stream_table(spark, inbox, STATEMENT_LOG)),
        ]
        return [measure_stream_io(spark, query) for query in queries]

    assert all(rows_written >= 5000 for _, rows_written in run_streams(range(5000)))
    for rows_read, rows_written in run_streams(range(5000, 5002)):
        assert 0 < rows_read < 2500 and 0 < rows_written < 150


def test_day_partition_is_compacted_after_repeated_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(logs, "_MOST_FOLDERS_PER_DAY", 2)
    df = spark.range(2).selectExpr("id", f"DATE '2026-01-31' AS {logs.DAY_COLUMN}")
    with warehouse.transaction() as txn:
        for _ in range(3):
            logs.append_day_partitions(txn, "state.log", df)
    assert (len(txn.folders("state.log")), txn.read("state.log").count()) == (1, 6)


def test_stream_purges_old_versions_and_scratch_files(
    spark, warehouse, inbox, deliver, monkeypatch
):
    monkeypatch.setattr(sink, "_BATCHES_PER_PURGE", 2)
    monkeypatch.setattr(sink, "VERSIONS_KEPT_FOR_READERS", 2)
    scratch_files = []

    def overwrite_with_batch(txn, batch_df):
        (materialized_df,) = run_concurrently(spark, lambda: materialize(batch_df))
        scratch_files.extend(materialized_df.inputFiles())
        txn.replace("live.latest", materialized_df)

    for _ in range(4):
        deliver(raw_sent=[make_event("A")])
    sends_df = RawTables.streaming(spark, inbox, files_per_batch=1).sends
    sink.start_stream(
        sends_df, warehouse, "latest", overwrite_with_batch
    ).awaitTermination()

    assert len(warehouse.root.list("live/latest")) == 2
    assert warehouse.snapshot(3).read("live.latest").count() == 1
    assert len(scratch_files) == 4 and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )


def test_late_and_duplicate_events_update_totals_for_their_event_date(
    warehouse, raw, deliver
):
    next_day = NOON + timedelta(days=1)
    deliver(
        raw_open=[
            make_event("A", at=NOON),
            make_event(None, None, NOON),
            make_event("A", at=next_day),
        ]
    )
    events.start_daily_engagement(warehouse, raw.opens, raw.clicks).awaitTermination()
    duplicate_open = make_event(None, None, NOON, is_unique="1")
    deliver(
        raw_open=[
            duplicate_open,
            make_event("A", "J2", NOON),
            make_event("B", at=None),
        ],
        raw_click=[
            make_event("A", at=NOON, link_name=link) for link in ("x", "x", "X")
        ],
    )
    events.start_daily_engagement(warehouse, raw.opens, raw.clicks).awaitTermination()
    assert_same_rows(
        warehouse.read(tables.DAILY_ENGAGEMENT),
        [
            (NOON.date(), "OPENED", 4, 3, 1),
            (NOON.date(), "CLICKED", 3, 2, 1),
            (next_day.date(), "OPENED", 1, 1, 1),
        ],
    )


def test_bounce_matches_send_regardless_of_arrival_order(warehouse, raw, deliver):
    window_end = NOON + timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    sends = [make_event("A", at=NOON), make_event("B", at=NOON)]
    bounces = [
        make_event("A", at=ts)
        for ts in (NOON - epsilon, NOON, window_end, window_end + epsilon)
    ]
    for batch in (
        {"raw_bounce": bounces, "raw_sent": sends[1:]},
        {"raw_sent": sends[:1]},
        {
            "raw_bounce": [
                make_event("B", at=window_end),
                make_event("B", "J2", window_end),
                bounces[2],
            ]
        },
    ):
        deliver(**batch)
        events.start_send_bounce_match(
            warehouse, raw.sends, raw.bounces
        ).awaitTermination()
    assert_same_rows(
        warehouse.read(tables.SEND_BOUNCE_PAIRS).select(
            "subscriber_key", "delay_seconds"
        ),
        [("A", 0), ("A", 259_200), ("B", 259_200)],
    )


def test_late_arriving_refreshes_create_extend_and_split_alerts(
    spark, warehouse, inbox, deliver
):
    def run_stream(
        slow_ids: list[int], fast_ids: list[int], table: str = "OUTREACH.A"
    ) -> list[tuple]:
        rows = [
            {
                "statement_id": statement_id,
                "qualified_name": table,
                "target_lag_sec": 60,
                "refresh_start_time": NOON + timedelta(hours=20 * statement_id),
                "data_timestamp": NOON,
                "refresh_end_time": NOON
                + timedelta(seconds=121 if statement_id in slow_ids else 120),
            }
            for statement_id in slow_ids + fast_ids
        ]
        deliver(warehouse_history=rows)
        statements_df = stream_table(spark, inbox, STATEMENT_LOG)
        lag.start_lag_alerts(warehouse, statements_df).awaitTermination()
        alerts_df = warehouse.read(tables.LAG_ALERTS)
        return sorted(
            alerts_df.select("first_statement_id", "slow_refreshes").collect()
        )

    assert run_stream(slow_ids=[1, 2, 5, 7, 8], fast_ids=[3]) == [(1, 2), (5, 3)]
    assert run_stream(slow_ids=[20, 21], fast_ids=[], table="OUTREACH.B") == [
        (1, 2),
        (5, 3),
        (20, 2),
    ]
    assert run_stream(slow_ids=[9], fast_ids=[6]) == [(1, 2), (7, 3), (20, 2)]
    assert run_stream(slow_ids=[0, 4], fast_ids=[]) == [(0, 3), (4, 2), (7, 3), (20, 2)]


def test_streaming_star_schema_matches_batch_build(
    spark, warehouse, raw, deliver, awkward
):
    rows_by_table = make_edge_case_tables()
    for batch_slice in (slice(1, None, 2), slice(2, None, 2), slice(0, 1)):
        deliver(
            **{
                feed.table: rows_by_table[feed.table][batch_slice]
                for feed in feeds.FEEDS
            }
        )
        funnel.start_funnel_refresh(warehouse, raw).awaitTermination()

    catalog = Catalog(warehouse.snapshot())
    for table, expected_df in (
        (tables.FACT, fact_subscriber_checkpoint(spark, awkward)),
        (tables.DIM_SUBSCRIBER, dim_subscriber(spark, awkward)),
    ):
        assert catalog.read(table).dtypes == expected_df.dtypes
        assert_same_rows(catalog.read(table), expected_df)
    assert_same_rows(
        lineage.build_lineage_from_star(catalog.star), hcp_lineage(spark, awkward)
    )
