"""Test that sampling anchors with a difference cover finds every repeated window."""

import random

import pytest

from reachline.llm.substring_dedup import DIFFERENCE_COVERS, dedup_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    place,
    make_random_text,
    words,
)


def brute_force_dedup(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=place):
        tokens, removed_indices = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            passage = tuple(tokens[start : start + window_size])
            if passage in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for n, word in enumerate(tokens) if n not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(tokens),
            len(removed_indices),
        )
    return [results[doc] for doc in docs]


def assert_matches_brute_force(spark, docs, window_size):
    actual = dedup_substrings(make_docs_df(spark, docs), window_size).collect()
    normalized_rows = [
        (doc_id, " ".join(words(text)), *counts) for doc_id, text, *counts in actual
    ]
    assert_same_rows(normalized_rows, brute_force_dedup(docs, window_size))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_single_window_at_every_alignment_pair(spark):
    docs = []
    for n in range(13 * 13):
        shared_passage = make_random_text(n, 20)
        short_passage = make_random_text(1000 + n, 19)
        for copy_index, prefix_length in enumerate(divmod(n, 13)):
            unique_words = [f"{n}-{copy_index}-{k}" for k in range(prefix_length + 1)]
            docs.append(
                (
                    2 * n + copy_index,
                    " ".join(
                        [
                            *unique_words[1:],
                            shared_passage,
                            unique_words[0],
                            short_passage,
                        ]
                    ),
                )
            )
    assert_matches_brute_force(
        spark, docs + make_edge_case_docs() + [(500, "la " * 50_000)], 20
    )


@pytest.mark.parametrize("window", [1, 9, 12])
def test_dense_repeats_match_brute_force(strained, window):
    rng = random.Random(window)
    docs = [
        (n % 70, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)
    ]
    assert_matches_brute_force(strained, docs + docs[:9], window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a b c"), (2, " x\n\ty a\nb  c\nz\n"), (3, "a b c ")]
    expected = [(1, "a b c", 3, 0), (2, " x\n\ty z\n", 6, 3), (3, "", 3, 3)]
    assert_same_rows(dedup_substrings(make_docs_df(spark, docs), 3), expected)
