"""Test text statistics against a pure-Python reference and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from reachline.llm.decision_list import Rule, Threshold, learn_rules
from reachline.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from reachline.llm.tables import read
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    uses_python_udf,
    words,
)


def statistics(doc_id, text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_indices) > 50 * len(tokens)
    metrics = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )
    return doc_id, *metrics, base_failed, not base_failed, None


def test_statistics_and_base_rules_match_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    docs = make_edge_case_docs() + [
        (1, " ".join(unique_words[:49])),
        (2, " ".join(unique_words[:50])),
        (3, " ".join(unique_words[:30] + ["a"] * 30)),
        (4, " ".join(unique_words[:29] + ["a"] * 31)),
        (5, "a b c\n\n \n\na b c\na b c \n<#> 100% & $|*\na b c"),
        (6, "a a a"),
        (7, "spam " * 100_000),
    ]
    evaluated_df = evaluate_quality(make_docs_df(spark, docs), [])
    assert_same_rows(evaluated_df, [statistics(*doc) for doc in docs])
    assert not uses_python_udf(evaluated_df)


def test_first_matching_rule_rejects_document(spark):
    upper_case_rule = Rule(
        (Threshold("upper_case_share", True, 0.5), Threshold("n_words", False, 100))
    )
    length_rule = Rule((Threshold("n_words", True, 70),))
    texts = [
        make_random_text(1, 60),
        make_random_text(2, 80).upper(),
        make_random_text(3, 200).upper(),
        None,
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    assert_same_rows(
        evaluate_quality(docs_df, [upper_case_rule, length_rule]).select(
            "doc_id", "kept", "rule"
        ),
        [
            (0, True, None),
            (1, False, "upper_case_share > 0.5 AND n_words <= 100"),
            (2, False, "n_words > 70"),
            (3, False, None),
        ],
    )
    assert_same_rows(
        drop_low_quality(docs_df, [upper_case_rule, length_rule]),
        docs_df.where("doc_id = 0"),
    )


@pytest.mark.parametrize(
    ("feature", "value"),
    [
        ("symbols_per_word", 2 / 8),
        ("upper_case_share", 2 / 13),
        ("non_letter_share", 3 / 13),
        ("repeated_word_share", 6 / 8),
        ("repeated_line_share", 1 / 3),
        ("mean_word_length", 13 / 8),
        ("words_per_line", 8 / 3),
        ("n_words", 8),
    ],
)
def test_rules_support_each_feature(spark, feature, value):
    rule = Rule(
        (
            Threshold(feature, True, value - 1e-6),
            Threshold(feature, False, value + 1e-6),
        )
    )
    docs_df = make_docs_df(
        spark,
        [(1, "Ab # cd\nAb # cd\n\né 7x"), (2, None), (3, make_random_text(3, 60))],
    )
    evaluated_df = evaluate_quality(docs_df, [rule]).select("doc_id", "rule")
    assert_same_rows(evaluated_df, [(1, str(rule)), (2, None), (3, None)])
    assert_same_rows(drop_low_quality(docs_df, [rule]).select("doc_id"), [(3,)])


def test_unused_counts_are_not_computed(spark):
    def get_optimized_plan(feature):
        filtered_df = drop_low_quality(
            make_docs_df(spark, [(1, "a")]), [Rule((Threshold(feature, True, 0.5),))]
        )
        return filtered_df._jdf.queryExecution().optimizedPlan().toString()

    assert "n_upper_case" in get_optimized_plan("upper_case_share")
    assert "n_upper_case" not in get_optimized_plan("symbols_per_word")


def test_sequential_covering_finds_conjunction_and_prunes_noise():
    rng = np.random.default_rng(1)
    examples = {name: rng.random(6000) for name in "abcd"}
    true_labels = (examples["a"] > 0.8) | (
        (examples["b"] <= 0.3) & (examples["c"] > 0.6)
    )
    rules = learn_rules(examples, true_labels ^ (rng.random(6000) < 0.04))
    predictions = np.any([rule.covers(examples) for rule in rules], axis=0)
    assert (predictions == true_labels).mean() > 0.99
    assert sum(len(rule.thresholds) for rule in rules) <= 6


def test_learned_rules_generalize_to_held_out_labels(spark, given_data):
    docs_df, labels_df = (
        read(spark, str(given_data / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1500
    )
    holdout_df = labels_df.where("doc_id % 2 = 1")
    evaluated_df = evaluate_quality(docs_df.join(holdout_df, "doc_id"), rules).join(
        holdout_df, "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in evaluated_df.where("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        > 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_handles_edge_case_labels_and_empty_tables(spark):
    texts = [
        make_random_text(n, 80).upper() if n < 12 else make_random_text(n, 80)
        for n in range(40)
    ]
    docs_df = make_docs_df(spark, [*enumerate(texts), *make_edge_case_docs()])
    labels = [(n, int(n >= 12)) for n in range(40)] + [
        (0, 1),
        (20, None),
        (None, 0),
        (777, 0),
    ]
    labels_df = literal_table(
        spark, labels + [(9000, 0), (9006, 1)] * 2, "doc_id long, quality int"
    )
    rules = learn_quality_rules(docs_df, labels_df)
    filtered_df = drop_low_quality(docs_df, rules).where("doc_id BETWEEN 0 AND 99")
    assert {row.doc_id for row in filtered_df.collect()} == set(range(12, 40))
    assert learn_quality_rules(docs_df, labels_df.limit(0)) == []
    assert evaluate_quality(docs_df.limit(0), rules).collect() == []
