"""Test the funnel against hand-traced paths and a per-subscriber Python reference implementation."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reachline.model.checkpoints import Checkpoint
from reachline.model.rules import EligibilityRules
from reachline.operators.frames import literal_table
from reachline.plans import checkpoints, funnel, quality, silver, star
from reachline.reports import funnel as reports
from reachline.sources.raw import RawTables
from reachline.transforms.funnel import Funnel
from tests.compare import assert_same_rows
from tests.datasets import LOAD_TIMESTAMP, make_event, make_profile

ELIGIBLE_TRACE = "1:ENTERED 2:PASSED 3:PASSED 4:PASSED"
EXPECTED_TRACES = {
    "H01": f"{ELIGIBLE_TRACE} 5:PASSED 6:ENTERED 7:SENT 8:REACHED 9:CLICKED 9:OPENED 9:OPENED",
    "H02": "1:ENTERED 2:EXCLUDED/1",
    "H03": "1:ENTERED 2:EXCLUDED/2",
    "H04": "1:ENTERED 2:EXCLUDED",
    "H05": "1:ENTERED 2:PASSED 3:EXCLUDED/3",
    "H06": "1:ENTERED 2:PASSED 3:EXCLUDED/3",
    "H07": "1:ENTERED 2:PASSED 3:PASSED 4:EXCLUDED/4",
    "H08": f"{ELIGIBLE_TRACE} 5:EXCLUDED/5",
    "H09": f"{ELIGIBLE_TRACE} 5:PASSED 6:Exited 7:SENT 8:FAILED/6",
    "H10": f"{ELIGIBLE_TRACE} 5:PASSED 6:ENTERED 7:SENT 8:REACHED 9:OPTED_OUT/7",
    "H11": f"{ELIGIBLE_TRACE} 5:EXCLUDED/5 5:PASSED",
    "H12": f"{ELIGIBLE_TRACE} 5:PASSED 6:ENTERED 7:SENT 8:REACHED 8:REACHED",
    "X99": "7:SENT 8:REACHED",
}


def build_traces(funnel_df) -> dict[str, str]:
    steps_by_key = defaultdict(list)
    for key, checkpoint, reason, status in funnel_df.collect():
        steps_by_key[key].append(
            f"{checkpoint}:{status}" + (f"/{reason}" if reason > 0 else "")
        )
    return {key: " ".join(sorted(steps)) for key, steps in steps_by_key.items()}


def test_checkpoints_match_expected_traces(spark, traced):
    assert (
        build_traces(checkpoints.funnel_checkpoints(spark, traced)) == EXPECTED_TRACES
    )


def test_fact_resolves_surrogate_keys_and_keeps_unmatched_rows(spark, traced):
    fact_rows = star.fact_subscriber_checkpoint(spark, traced).collect()
    assert len(fact_rows) == 66
    assert {(row.subscriber_sk, row.bu_brand_key) for row in fact_rows} == {
        *((subscriber_sk, 1) for subscriber_sk in range(1, 12)),
        (12, -1),
        (-1, -1),
    }
    assert all(
        row.passed_flag + row.excluded_flag + row.failed_flag <= 1 for row in fact_rows
    )


def test_reconciliation_matches_expected_counts(spark, traced):
    assert [
        tuple(row[4:]) for row in funnel.funnel_reconciliation(spark, traced).collect()
    ] == [
        (12, 12, 0, 0, 0, Decimal("0.00")),
        (12, 9, 3, 3, 0, Decimal("0.00")),
        (9, 7, 2, 2, 0, Decimal("0.00")),
        (7, 7, 0, 1, -1, Decimal("-14.29")),
        (7, 4, 3, 2, 1, Decimal("14.29")),
        (4, 5, -1, 0, -1, Decimal("-25.00")),
        (5, 6, -1, 0, -1, Decimal("-20.00")),
        (6, 4, 2, 1, 1, Decimal("16.67")),
    ]


def test_loss_reports_and_grain_check_match_expected_counts(spark, traced):
    assert dict(funnel.loss_root_cause(spark, traced).collect()) == {
        "COMPLIANCE_RULE": 3,
        "BUSINESS_RULE": 3,
        "DATA_QUALITY": 2,
        "DELIVERY_BEHAVIOR": 1,
    }
    assert_same_rows(
        funnel.unknown_population(spark, traced), [("Consent_DNC_Filter", 1)]
    )
    assert_same_rows(
        quality.fact_grain_check(spark, traced),
        [("H01", 9, 3, 2), ("H11", 5, 2, 2), ("H12", 8, 2, 1)],
    )


def test_executive_summary_matches_expected_sentence(spark, traced):
    assert funnel.executive_summary(spark, traced).collect()[4].summary_sentence == (
        "Final_Send_Ready_Filter started with 7 HCPs, passed 4 through, explained the loss of 2 via"
        " known policy/consent reasons, and left 1 (14.29%) unexplained -- this exceeds the quality"
        " SLA and needs investigation."
    )


def create_summary_df(spark, totals: dict[int, int]):
    return literal_table(
        spark,
        [(key, key - 1, f"step {key}", total, 0) for key, total in totals.items()],
        "checkpoint_key bigint, step_sequence bigint, checkpoint_name string,"
        " total_at_checkpoint bigint, explained_loss bigint",
    )


@pytest.mark.parametrize(
    ("before", "after", "percent", "status"),
    [
        (20_000, 19_799, "1.01", "OK"),
        (800, 801, "-0.13", "OK"),
        (10_000, 9_500, "5.00", "OK"),
        (10_000, 9_499, "5.01", "SLA_BREACH"),
        (10**15, 10**15 - 50_049_999_999_999, "5.00", "OK"),
        (10**6, 10**6 + 1, "0.00", "OK"),
    ],
)
def test_percentages_are_exact_and_round_half_away_from_zero(
    spark, before, after, percent, status
):
    reconciled_df = reports.reconcile_checkpoints(
        create_summary_df(spark, {1: before, 2: after})
    )
    assert tuple(reports.quality_sla(reconciled_df).first()[2:]) == (
        Decimal(percent),
        status,
    )
    assert f"({percent}%)" in reports.build_executive_summary(reconciled_df).first()[0]


def test_reconciliation_only_pairs_consecutive_checkpoints(spark):
    reconciled_df = reports.reconcile_checkpoints(
        create_summary_df(spark, {4: 9, 5: 8, 7: 6, 8: 5})
    )
    assert [tuple(row[:2]) for row in reconciled_df.collect()] == [(4, 5), (7, 8)]


def test_do_not_contact_flag_is_set_only_by_case_insensitive_true(spark, folder_of):
    flags = {"a": "TRUE", "b": "true", "c": "1", "d": "Y", "e": None, "f": " true"}
    rows = [make_profile(key, do_not_contact_flag=flag) for key, flag in flags.items()]
    data_dir = folder_of(raw_hcp_subscriber=rows)
    flagged_df = silver.silver_subscriber(spark, data_dir).where("do_not_contact_flag")
    assert {row.subscriber_key for row in flagged_df.collect()} == {"a", "b"}


def test_deduplication_keeps_latest_load_and_breaks_ties_by_greatest_row(
    spark, folder_of
):
    rows = [
        make_profile(
            "late", npi="9", load_timestamp=LOAD_TIMESTAMP - timedelta(days=1)
        ),
        make_profile("late", npi=None),
        make_profile("tied", npi=None, first_name="z"),
        make_profile("tied", npi="1", first_name="Z"),
        make_profile("tied", npi="1", first_name="a"),
    ]
    current_df = silver.current_subscriber(spark, folder_of(raw_hcp_subscriber=rows))
    actual_df = current_df.select("subscriber_key", "npi", "first_name")
    assert_same_rows(actual_df, [("late", None, None), ("tied", "1", "a")])


def test_eligibility_rules_are_configurable(spark, traced):
    rules = EligibilityRules(
        approved_specialties=("Dermatology", "it's new"), barred_tiers=()
    )
    custom_funnel = Funnel.from_raw(RawTables.in_folder(spark, traced), rules)
    assert build_traces(custom_funnel.at(Checkpoint.TIER).rows()) == {"H05": "4:PASSED"}


def test_lineage_is_sorted_when_a_key_spans_partitions(strained, awkward):
    sort_keys = [
        tuple(row[:2]) for row in funnel.hcp_lineage(strained, awkward).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("key", "steps"),
    [("\tH07 ", [0, 1, 2, 3]), ("X99", []), ("UNKNOWN", [6, 7]), ("x' or '1'='1", [])],
)
def test_lineage_lookup_treats_key_as_literal(spark, traced, key, steps):
    rows = funnel.lineage_lookup(spark, traced, key).collect()
    assert [row.step_sequence for row in rows] == steps


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (funnel.where_and_why_lost, "hcps_affected"),
        (funnel.loss_root_cause, "hcps_affected"),
        (funnel.quality_sla, "unexplained_pct"),
    ],
)
def test_reports_are_sorted_descending(spark, awkward, query, column):
    values = [row[column] for row in query(spark, awkward).collect()]
    assert values == sorted(values, reverse=True)


PERSON_STRATEGY = st.fixed_dictionaries(
    {
        "consent_status": st.sampled_from(["Opted-In"] * 4 + ["Pending", None]),
        "do_not_contact_flag": st.sampled_from(["no"] * 4 + ["tRuE", None]),
        "specialty": st.sampled_from(["Oncology"] * 4 + ["Urology", None]),
        "hcp_tier": st.sampled_from(["Tier1", None, "Tier3"]),
        "lists": st.lists(st.sampled_from(["Active", "Held", None]), max_size=3),
        "journeys": st.lists(st.sampled_from(["ENTERED", "FAILED", None]), max_size=2),
        "sends": st.integers(0, 3),
        "bounces": st.integers(0, 2),
    }
)


def get_expected_funnel_rows(person: dict):
    """Yield the expected ``(checkpoint, reason, status)`` rows for one subscriber."""
    yield from [(7, -1, "SENT")] * min(person["sends"], 1)
    yield from [(8, 6, "FAILED")] * person["bounces"] or [(8, -1, "REACHED")] * person[
        "sends"
    ]
    yield 1, -1, "ENTERED"
    consent = person["consent_status"]
    do_not_contact = person["do_not_contact_flag"] == "tRuE"
    consent_reason = 1 if consent == "Pending" else 2 if do_not_contact else -1
    for checkpoint, passes, reason in (
        (2, consent == "Opted-In" and not do_not_contact, consent_reason),
        (3, person["specialty"] == "Oncology", 3),
        (4, person["hcp_tier"] != "Tier3", 4),
    ):
        if not passes:
            yield checkpoint, reason, "EXCLUDED"
            return
        yield checkpoint, -1, "PASSED"
    for status in person["lists"] or ["none"]:
        if status == "Held":
            yield 5, 5, "EXCLUDED"
        else:
            yield 5, -1, "PASSED"
            yield from ((6, -1, journey) for journey in person["journeys"])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(PERSON_STRATEGY, min_size=20, max_size=40))
def test_funnel_matches_reference_implementation(raw_of, audience):
    people = {f"P{index}": person for index, person in enumerate(audience)}

    def make_status_rows(field: str, column: str) -> list[dict]:
        return [
            {"subscriber_key": k, column: s}
            for k, p in people.items()
            for s in p[field]
        ]

    raw = raw_of(
        raw_hcp_subscriber=[
            make_profile(key, **person) for key, person in people.items()
        ],
        raw_listsubscribers=make_status_rows("lists", "list_status"),
        raw_journey_status=make_status_rows("journeys", "journey_status"),
        raw_sent=[
            make_event(key)
            for key, person in people.items()
            for _ in range(person["sends"])
        ],
        raw_bounce=[
            make_event(key)
            for key, person in people.items()
            for _ in range(person["bounces"])
        ],
    )
    expected = [
        (key, *step)
        for key, person in people.items()
        for step in get_expected_funnel_rows(person)
    ]
    assert_same_rows(Funnel.from_raw(raw).rows(), expected)
