"""Test that spaced seeds find every window found by a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest

from reachline.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    uses_python_udf,
    words,
)


def make_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force(strained, broadcast_bytes):
    rng = random.Random(7)
    items = [
        words(make_random_text(100 + n, length))
        for n, length in enumerate([13, 20, 45])
    ]
    texts = [
        [
            "swapped" if n in changed_positions else word
            for n, word in enumerate(items[0])
        ]
        for count in (2, 3)
        for changed_positions in combinations(range(13), count)
    ]
    for n in range(40):
        mutated_words = [
            "swapped" if rng.random() < 0.15 else word for word in rng.choice(items)
        ]
        texts.append(
            words(make_random_text(n, n))
            + mutated_words[rng.randrange(4) :]
            + words(make_random_text(50 + n, n % 3))
        )

    expected = [
        (doc_id, start, item_id, mismatches)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 12)
        for item_id, item in enumerate(items)
        for item_start in range(len(item) - 12)
        if (
            mismatches := sum(
                text[start + n] != item[item_start + n] for n in range(13)
            )
        )
        <= 2
    ]
    docs_df = make_docs_df(strained, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(strained, enumerate(map(" ".join, items)))
    overlaps_df = find_overlaps(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    assert_same_rows(overlaps_df, expected)
    assert not uses_python_udf(overlaps_df)


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_reports_all_items_sharing_a_passage(strained, broadcast_bytes):
    duplicate_text = make_random_text(1, 13)
    shared_passage = make_random_text(2, 60)
    items = [(1, duplicate_text), (2, duplicate_text), (None, duplicate_text)]
    items += [
        (
            n,
            f"{make_random_text(n, 20)} {shared_passage} {make_random_text(10 + n, 20)}",
        )
        for n in (3, 4, 5)
    ]
    excerpt = " ".join(words(shared_passage)[20:33])
    docs_df = make_docs_df(
        strained, [(1, duplicate_text), (2, excerpt), (3, make_random_text(4, 13))]
    )
    benchmark_df = make_benchmark_df(strained, items)
    flagged_rows = flag_contaminated(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_windows, *row.item_ids) for row in flagged_rows],
        [(1, 1, 1, 2), (2, 1, 3, 4, 5), (3, 1, 4)],
    )
    expected_pairs = [(1, 1), (1, 2), (1, None), (2, 3), (2, 4), (2, 5), (3, 4)]
    assert_same_rows(
        find_overlaps(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes),
        [(doc_id, 0, item_id, 0) for doc_id, item_id in expected_pairs],
    )


@pytest.mark.parametrize(
    ("seeds", "broadcast_bytes"),
    [
        (SpacedSeeds(), MAX_BROADCAST_BYTES),
        (SpacedSeeds(), 0),
        (SpacedSeeds(shortest_item=4, short_masks=("11",)), MAX_BROADCAST_BYTES),
    ],
)
def test_short_items_match_with_one_word_substituted(spark, seeds, broadcast_bytes):
    # The benchmark items and their mutated copies are synthetic test data.
    items = [
        (length, make_random_text(length, length))
        for length in range(seeds.shortest_item, 13)
    ]
    docs, expected = [], []
    for length, item in items:
        for changed_positions in (
            c for count in range(3) for c in combinations(range(length), count)
        ):
            mutated_words = [
                "swapped" if n in changed_positions else word
                for n, word in enumerate(words(item))
            ]
            doc_id, start = len(docs), len(docs) % 9
            docs.append(
                (
                    doc_id,
                    " ".join(
                        ["before"] * start + mutated_words + ["after"] * (doc_id % 2)
                    ),
                )
            )
            if len(changed_positions) <= 1:
                expected.append((doc_id, start, length, len(changed_positions)))
    overlaps_df = find_overlaps(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, items),
        seeds,
        broadcast_bytes,
    )
    assert_same_rows(overlaps_df, expected)


def test_handles_short_items_punctuation_and_edge_cases(spark):
    short_item = "one two three four five six seven eight nine"
    leaked_text = make_random_text(9006, 80)
    items = [
        (1, short_item),
        (1, short_item),
        (2, "too short to tell"),
        (3, None),
        (4, ""),
        (None, leaked_text),
    ]
    docs = make_edge_case_docs() + [
        (1, "Say: ONE, two; three\nfour five (six) seven-eight nine!"),
        (2, short_item.replace("nine", "ten")),
        (3, "too short to tell"),
        (4, short_item.replace("eight nine", "ten eleven")),
    ]
    flagged_rows = flag_contaminated(
        make_docs_df(spark, docs), make_benchmark_df(spark, items)
    ).collect()
    assert len(flagged_rows) == len(docs)
    assert_same_rows(
        [
            (row.doc_id, row.n_windows, *row.item_ids)
            for row in flagged_rows
            if row.contaminated
        ],
        [(1, 1, 1), (2, 1, 1), (9006, 68), (9006, 68), (9008, 68), (None, 68)],
    )
    assert_same_rows(
        drop_contaminated(make_docs_df(spark, docs), make_benchmark_df(spark, items)),
        [
            (*doc, *CONFLICTING_COLUMNS)
            for doc in docs
            if doc[0] not in (1, 2) and doc[1] != leaked_text
        ],
    )
    assert drop_contaminated(
        make_docs_df(spark, docs), make_benchmark_df(spark, [])
    ).count() == len(docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(short_masks=("111111",))
