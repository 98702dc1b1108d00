"""Test URL filter decisions against a per-capture replay of list entries. All hosts are synthetic."""

import random
from datetime import datetime, timedelta

from reachline.llm.url_filter import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import uses_python_udf

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
LIST_ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string,"
    " effective_at timestamp_ntz, expires_at timestamp_ntz"
)
ACTION_PRECEDENCE = {"remove": 0, "allow": 1, "block": 2}


def day(offset):
    return (
        None if offset is None else datetime(2026, 3, 1, 2, 30) + timedelta(days=offset)
    )


def get_expected_decision(host, path, fetched_at, entries):
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTION_PRECEDENCE[e[2]], e[4] or datetime.max)
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    matches = []
    for list_name, pattern, action, effective_at, expires_at in latest_entries.values():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}") and path[: len(segments)] == segments
        )
        if (
            is_match
            and action != "remove"
            and fetched_at < (expires_at or datetime.max)
        ):
            specificity = domain.count("."), len(segments)
            matches.append(
                (*specificity, action == "block", list_name, pattern, effective_at)
            )
    return max(matches)[2:] if matches else (False, None, None, None)


def test_decisions_match_reference_replay(strained):
    rng = random.Random(2)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "b.test", "nota.test"]
    paths = [[], ["en"], ["en", "1"], ["english"]]
    entries = [
        (
            rng.choice(["abuse", "legal"]),
            "/".join([rng.choice(hosts[:4]), *rng.choice(paths[:3])]),
            rng.choice(list(ACTION_PRECEDENCE)),
            day(rng.randrange(30)),
            day(rng.choice([None, rng.randrange(40)])),
        )
        for _ in range(150)
    ]
    fetch_times = [day(rng.randrange(-2, 45)) for _ in range(900)]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), fetched_at) for fetched_at in fetch_times
    ]
    # Add a hot key: one page is fetched so often that its rules must be split into time slices.
    fetches += [("b.test", [], day(n / 50)) for n in range(2000)]
    captures = [
        (f"https://{host}/{'/'.join(path)}", fetched_at)
        for host, path, fetched_at in fetches
    ]
    evaluated_df = evaluate_captures(
        literal_table(strained, captures, CAPTURES_SCHEMA),
        literal_table(strained, entries * 2, LIST_ENTRIES_SCHEMA),
    )
    assert_same_rows(
        evaluated_df,
        [
            (*capture, *get_expected_decision(*fetch, entries))
            for capture, fetch in zip(captures, fetches)
        ],
    )
    assert not uses_python_udf(evaluated_df)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("abuse", "A.test.", "block", None, None),
        ("abuse", "http://a.test/", "remove", day(5), None),
        ("abuse", "a.test", "allow", day(8), day(20)),
        ("abuse", "a.test", "BLOCK", day(8), day(9)),
        (None, "a.test/x", "allow", day(1), None),
        ("abuse", None, "block", day(1), None),
        ("abuse", "b.test", None, day(1), None),
        ("abuse", "b.test", "block", day(3), day(2)),
    ]
    assert_same_rows(
        build_validity_intervals(literal_table(spark, entries, LIST_ENTRIES_SCHEMA)),
        [
            ("abuse", "a.test", "block", None, day(5)),
            ("abuse", "a.test", "block", day(8), day(9)),
            (None, "a.test/x", "allow", day(1), None),
        ],
    )


def test_handles_edge_case_captures_and_empty_tables(spark):
    blocked_rows = [
        ("HTTP://user:pw@WWW.A.test.:8080/x?q=1#top", day(1)),
        ("a.test", day(1)),
        ("//" + "sub." * 20_000 + "a.test" + "/deep" * 20_000, day(2)),
    ]
    allowed_rows = [
        *[(None, day(1)), ("", day(1)), ("::", day(1)), ("http://[::1]/a.test", day(1))]
        * 2,
        ("http://a.test", None),
        ("http://a.test", day(0)),
        ("http://a.test@b.test/?u=a.test", day(1)),
    ]
    conflicting_columns = [
        "1 AS time",
        "2 AS row",
        "3 AS blocked",
        "4 AS verdict",
        "5 AS labels",
    ]
    captures_df = literal_table(
        spark, blocked_rows + allowed_rows, CAPTURES_SCHEMA
    ).selectExpr("*", *conflicting_columns)
    entries_df = literal_table(
        spark, [(None, "a.test", "block", day(1), None)], LIST_ENTRIES_SCHEMA
    )
    assert_same_rows(
        drop_blocked(captures_df, entries_df),
        [(*row, 1, 2, 3, 4, 5) for row in allowed_rows],
    )
    assert_same_rows(drop_blocked(captures_df, entries_df.limit(0)), captures_df)
    assert evaluate_captures(captures_df.limit(0), entries_df).collect() == []
