"""Test that winnowing finds exactly the same repeated line runs as a brute-force comparison."""

import random

import pytest

from reachline.llm.documents import WHITESPACE
from reachline.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_edge_case_docs,
    place,
    make_random_text,
    uses_python_udf,
)


def brute_force_dedup(docs, min_run):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=place):
        lines = text.split("\n") if text else []
        non_blank_indices = [
            n for n, line in enumerate(lines) if line.strip(WHITESPACE)
        ]
        removed_indices = set()
        for length in range(min_run, min_run + 3):
            for start in range(len(non_blank_indices) - length + 1):
                run = tuple(
                    lines[n].strip(WHITESPACE)
                    for n in non_blank_indices[start : start + length]
                )
                if run in seen:
                    removed_indices.update(
                        range(
                            non_blank_indices[start],
                            non_blank_indices[start + length - 1] + 1,
                        )
                    )
                seen.add(run)
        deduplicated_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
        )
    return [results[doc] for doc in docs]


@pytest.mark.parametrize("min_run", [1, 3, 4])
def test_matches_brute_force(strained, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "e", "", " "]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(120)]
    docs += [*make_edge_case_docs(), (200, "again\n" * 20_000)]
    deduplicated_df = dedup_lines(make_docs_df(strained, docs), min_run)
    assert_same_rows(deduplicated_df, brute_force_dedup(docs, min_run))
    assert not uses_python_udf(deduplicated_df)


def test_filter_rewrites_text_and_drops_only_fully_duplicated_docs(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\n\nc\nd\ny"),
        (3, "a\nb\nc\n"),
        (4, "a\nb"),
        (5, None),
    ]
    expected = [(1, "a\nb\nc\nd"), (2, "x\ny"), (4, "a\nb"), (5, None)]
    deduplicated_df = drop_repeated_lines(make_docs_df(spark, docs), min_run=3)
    assert_same_rows(deduplicated_df, [(*d, *CONFLICTING_COLUMNS) for d in expected])
    expected.remove((4, "a\nb"))
    assert_same_rows(
        drop_repeated_lines(make_docs_df(spark, docs)),
        [(*d, *CONFLICTING_COLUMNS) for d in expected],
    )


def test_removes_one_and_two_line_duplicates(spark):
    # The passage and the footer are synthetic test data.
    passage = make_random_text(1, 60, per_line=60)
    footer = "Share this"
    docs = [(1, passage), (2, f"before\n{passage}\nafter"), (3, passage)]
    docs += [(4, "p\nq"), (5, "x\np\n\nq\ny"), (6, "q\n\np\nz"), (7, footer)]
    docs += [(n, f"page {n}\n{footer}") for n in range(10, 40)]
    expected = [(1, passage, 1, 0), (2, "before\nafter", 3, 1), (3, "", 1, 1)]
    expected += [
        (4, "p\nq", 2, 0),
        (5, "x\ny", 5, 3),
        (6, "\nz", 4, 2),
        (7, footer, 1, 0),
    ]
    expected += [(n, f"page {n}", 2, 1) for n in range(10, 40)]
    assert_same_rows(dedup_lines(make_docs_df(spark, docs)), expected)
