"""Tests that natural-language questions return hand-computed counts, or no answer if unsupported."""

import pytest

from reachline.plans.refresh import COMMON_QUESTIONS, natural_language_questions
from reachline.reports.questions import interpret
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("question", "reading"),
    [
        ("How many HCPs were reached?", ("reached", "total")),
        ("How many reached each stage?", ("in the funnel", "checkpoint")),
        ("what are the main reasons for LOSSES", ("lost", "reason")),
        ("Which team owns the most losses?", ("lost", "team")),
        ("How many opted out, per state?", ("opted out", "state")),
        ("How many are ineligible?", ("excluded", "total")),
        ("How many HCPs are in the funnel?", ("in the audience", "total")),
        ("How many HCPs failed?", ("failed", "total")),
        ("How many Tier3 HCPs were reached?", ("reached, Tier3", "total")),
        ("How many emails were sent?", None),
        ("How many HCPs are out of the audience?", None),
        ("How many Tier1 and Tier2 HCPs opened?", None),
        ("How many openings were there?", None),
        ("How many were not reached?", None),
        ("Who didn't open?", None),
        ("How many oncologists were reached?", None),
        ("How many opened in 2025?", None),
        ("How many opened and clicked?", None),
        ("Will it rain?", None),
    ],
)
def test_interpret_parses_subject_and_breakdown(question, reading):
    terms = interpret(question)
    assert (terms and tuple(term.name for term in terms)) == reading


def test_common_questions_are_supported():
    assert all(map(interpret, COMMON_QUESTIONS))


def test_answers_count_known_subscribers_and_rows(spark, traced):
    reached = "How many HCPs were reached?"
    by_team = "Losses by team?"
    unsupported = "Will it rain?"
    excluded = "How many Tier3 HCPs were excluded?"
    failed = "How many HCPs failed?"
    answers_df = natural_language_questions(
        spark, traced, [reached, by_team, unsupported, excluded, failed]
    )
    assert_same_rows(
        answers_df.drop("subject", "breakdown"),
        [
            (reached, "all", 3, 5),
            (by_team, "Compliance_Team", 3, 3),
            (by_team, "Brand_Ops", 3, 3),
            (by_team, "Data_Quality_Team", 2, 2),
            (by_team, "Deliverability_Team", 1, 1),
            (by_team, "UNASSIGNED", 1, 1),
            (excluded, "all", 2, 2),
            (failed, "all", 2, 2),
            (unsupported, None, None, None),
        ],
    )
