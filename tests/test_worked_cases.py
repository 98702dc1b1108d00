"""Small test cases with hand-computed results, using synthetic subscribers and log entries."""

from datetime import date, datetime

from reachline.plans import governance, people, quality, refresh
from tests.compare import assert_same_rows
from tests.datasets import make_event, make_profile


def june_datetime(day: int, hour: int = 6) -> datetime:
    return datetime(2026, 6, day, hour)


def test_audience_gains_and_losses_use_latest_state_per_day(spark, folder_of):
    def make_list_status(key: str, status: str, loaded_at: datetime) -> dict:
        return {
            "subscriber_key": key,
            "list_status": status,
            "load_timestamp": loaded_at,
        }

    input_dir = folder_of(
        raw_hcp_subscriber=[
            make_profile("A", load_timestamp=june_datetime(1)),
            make_profile("A", load_timestamp=june_datetime(2), hcp_tier="Tier3"),
            make_profile("A", load_timestamp=june_datetime(2, hour=9)),
            make_profile("A", load_timestamp=june_datetime(5), consent_status=None),
            make_profile("B", load_timestamp=june_datetime(2)),
            make_profile(None, load_timestamp=june_datetime(1)),
        ],
        raw_listsubscribers=[
            make_list_status("A", "Held", june_datetime(3)),
            make_list_status("A", "Active", june_datetime(4)),
            make_list_status("B", "Held", june_datetime(1)),
            make_list_status("C", "Active", june_datetime(1)),
        ],
    )
    assert_same_rows(
        people.audience_gains_and_losses(spark, input_dir),
        [
            ("A", date(2026, 6, 1), "JOINED", None, None, None),
            ("A", date(2026, 6, 3), "DROPPED", 5, 5, "Data_Quality_Team"),
            ("A", date(2026, 6, 4), "RETURNED", None, None, None),
            ("A", date(2026, 6, 5), "DROPPED", 2, -1, "UNASSIGNED"),
        ],
    )


def test_counts_only_sends_after_first_hard_bounce(spark, folder_of):
    input_dir = folder_of(
        raw_bounce=[
            make_event("A", at=june_datetime(2), bounce_category="hard bounce"),
            make_event("A", at=june_datetime(4), bounce_category="Hard bounce"),
            make_event("B", at=june_datetime(1), bounce_category="Soft bounce"),
        ],
        raw_sent=[
            make_event(key, at=june_datetime(day))
            for key in "AB"
            for day in (1, 2, 3, 5)
        ],
    )
    result_df = governance.sends_after_hard_bounce(spark, input_dir)
    assert_same_rows(
        result_df,
        [("A", june_datetime(2), 2, 1, june_datetime(3), june_datetime(5), False)],
    )


def test_detects_each_type_of_activity_log_inconsistency(spark, folder_of):
    activities = [
        ("Consent_DNC_Filter", 10, 8, 2),
        ("Consent_DNC_Filter", 10, 7, 3),
        ("Specialty_Eligibility_Filter", 8, 6, 1),
        ("Tier_Engagement_Filter", 5, 4, 1),
        ("Final_Send_Ready_Filter", 4, None, 0),
    ]
    columns = ("activity_name", "input_count", "output_count", "excluded_count")
    log = [dict(zip(columns, activity), run_id="R1") for activity in activities]
    result_df = quality.activity_log_problems(
        spark, folder_of(raw_automation_activity_log=log)
    )
    assert_same_rows(
        result_df.select("input_count", "problem"),
        [(10, "CONFLICT"), (8, "ARITHMETIC"), (5, "HANDOVER"), (4, "INCOMPLETE")],
    )


def test_orphan_keys_use_exact_match_and_count_recoverable_matches_once(
    spark, folder_of
):
    def make_key_rows(*keys: str | None) -> list[dict]:
        return [{"subscriber_key": key} for key in keys]

    input_dir = folder_of(
        raw_hcp_subscriber=[
            make_profile(key) for key in ("A", "A", "A ", " b", "C", None)
        ],
        raw_sent=make_key_rows("A", "a", "a", " A", "A\t", "X", "X", "x", None, None),
        raw_open=make_key_rows("a", "B", " b", ""),
        raw_click=make_key_rows("X"),
        raw_bounce=make_key_rows(None),
    )
    empty_tables = (
        "RAW_SUBSCRIBERS",
        "RAW_LISTSUBSCRIBERS",
        "RAW_JOURNEY_STATUS",
        "RAW_UNSUBSCRIBE",
    )
    assert_same_rows(
        quality.orphan_keys_by_feed(spark, input_dir),
        [
            ("RAW_SENT", 10, 2, 7, 5, 3),
            ("RAW_OPEN", 4, 0, 3, 3, 2),
            ("RAW_CLICK", 1, 0, 1, 1, 0),
            ("RAW_BOUNCE", 1, 1, 0, 0, 0),
            *((table, 0, 0, 0, 0, 0) for table in empty_tables),
        ],
    )


def test_dashboard_subscriber_key_is_safe_from_sql_injection(spark, traced):
    panel_rows = refresh.dashboard_session(spark, traced, "H01' OR '1' = '1").collect()
    assert "vw_hcp_lineage" not in {row.view_name for row in panel_rows}
    loss_rows = [
        row for row in panel_rows if row.view_name == "vw_loss_root_cause_category"
    ]
    assert sorted((row.position, row.measure) for row in loss_rows) == [
        (1, 3),
        (1, 3),
        (3, 2),
        (4, 1),
    ]
