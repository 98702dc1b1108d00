"""Tests for the operational check thresholds, using synthetic query logs."""

from datetime import date, datetime, timedelta

import pytest

from reachline.plans import operations
from tests.compare import assert_same_rows
from tests.datasets import AS_OF, make_event

YESTERDAY = AS_OF - timedelta(days=1)


def build_query_log(*entries: dict) -> list[dict]:
    return [
        {"statement_id": i, "start_time": YESTERDAY} | entry
        for i, entry in enumerate(entries)
    ]


def refresh(table: str, lag_seconds: int | None, target: int | None = 1800) -> dict:
    return {
        "qualified_name": f"OUTREACH.{table}",
        "target_lag_sec": target,
        "refresh_start_time": YESTERDAY,
        "data_timestamp": YESTERDAY,
        "refresh_end_time": (
            None if lag_seconds is None else YESTERDAY + timedelta(seconds=lag_seconds)
        ),
    }


@pytest.mark.parametrize(
    ("as_of", "hours", "status"),
    [(datetime(2026, 7, 1, 0, 59), 24, "OK"), (datetime(2026, 7, 1, 1), 25, "BREACH")],
)
def test_freshness_counts_hour_boundaries(spark, folder_of, as_of, hours, status):
    loaded_at = datetime(2026, 6, 30, 0, 59)
    input_dir = folder_of(raw_sent=[make_event("H01", load_timestamp=loaded_at)])
    *never_loaded, sent_row = operations.ingest_freshness(
        spark, input_dir, as_of
    ).collect()
    assert sent_row == ("RAW_SENT", loaded_at, hours, status)
    assert {row[1:] for row in never_loaded} == {(None, None, "BREACH")}


def test_lag_breaches_above_twice_the_target(spark, folder_of):
    log = build_query_log(
        refresh("A", 3600), refresh("B", 3601), refresh("C", 9999, target=None)
    )
    report_df = operations.refresh_lag(spark, folder_of(warehouse_history=log))
    assert [row.lag_status for row in sorted(report_df.collect())] == [
        "OK",
        "BREACH",
        "OK",
    ]


def test_unfinished_refresh_resets_consecutive_lag_breaches(spark, folder_of):
    log = build_query_log(
        *(refresh("A", lag) for lag in (9000, 9000, 9000, None, 9000, 1, 9000))
    )
    report_df = operations.sustained_lag(spark, folder_of(warehouse_history=log))
    assert_same_rows(report_df, [("OUTREACH.A", 2)])


def test_retirement_requires_notice_period_and_no_recent_usage(spark, folder_of):
    log = build_query_log(
        {"query_text": "select * from still_used, STILL_USED"},
        {"query_text": "select * from ripe", "start_time": AS_OF - timedelta(days=30)},
    )
    notice_dates = {
        "STILL_USED": date(2026, 1, 1),
        "RIPE": date(2026, 4, 2),
        "EARLY": date(2026, 4, 3),
    }
    assert_same_rows(
        operations.retirement_gate(
            spark, folder_of(warehouse_history=log), notice_dates
        ),
        [("STILL_USED", 181, 1, False), ("RIPE", 90, 0, True), ("EARLY", 89, 0, False)],
    )


def test_view_usage_counts_a_statement_once_per_view(spark, folder_of):
    log = build_query_log(
        {
            "query_text": "FROM SEMANTIC.VW_HCP_FUNNEL, semantic.vw_hcp_funnel",
            "user_name": "a",
        },
        {
            "query_text": "FROM SEMANTIC.VW_HCP_FUNNEL, SEMANTIC.VW_GONE",
            "user_name": "a",
        },
        {
            "query_text": "FROM SEMANTIC.VW_HCP_LINEAGE",
            "start_time": AS_OF - timedelta(days=30),
        },
    )
    usage_rows = operations.view_usage(
        spark, folder_of(warehouse_history=log)
    ).collect()
    assert len(usage_rows) == 10
    assert_same_rows(
        [row for row in usage_rows if row.statements],
        [("vw_hcp_funnel", True, 2, 1, YESTERDAY), ("vw_gone", False, 1, 1, YESTERDAY)],
    )
