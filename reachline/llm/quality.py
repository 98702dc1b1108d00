"""Quality filtering using two fixed rules and a decision list learned from labelled documents.

Statistics and rules are row-level column expressions, so evaluating a corpus is a single scan with
no shuffle and no Python UDFs. Edge cases follow the rules in ``documents``: a null or empty text
has zero for every count and fails the fixed rules.
"""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    btrim,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from reachline.llm.decision_list import Rule, first_matching_rule, learn_rules
from reachline.llm.documents import (
    WHITESPACE,
    with_columns_evaluated_once,
    index_sequence,
    with_doc_keys,
    split_on_whitespace,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each ratio feature to its (numerator, denominator) count columns.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality``: 0 is bad).

    Features are computed and collected to the driver for at most ``max_examples`` labelled
    documents, sampled by a hash of their id. Labels with a null in either column or no matching
    document are ignored, and conflicting labels resolve to the lowest. Documents that fail the
    fixed rules are uninformative and are excluded from training. Returns no rules unless there are
    both good and bad examples.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    matched_labels = doc_labels.join(
        with_doc_keys(docs).select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    stats_df = _with_statistics(
        with_doc_keys(docs).join(broadcast(sampled_labels), "doc_id"), _count_columns()
    )

    features = _feature_columns()
    examples = sorted(
        stats_df.where(~col("base_failed"))
        .groupBy(xxhash64("doc_id").alias("draw"), "bad")
        .agg(F.min(array(*features.values())).alias("values"))
        .collect()
    )
    feature_matrix = np.array([example.values for example in examples], float).reshape(
        -1, len(features)
    )
    is_bad = np.array([example.bad for example in examples], bool)
    return learn_rules(dict(zip(features, feature_matrix.T)), is_bad)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept`` and first matching ``rule``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in trigrams that occur more than once. A document fails the fixed rules if it has fewer
    than 50 words, or if more than half of its words are in repeated trigrams.
    """
    count_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _apply_quality_rules(docs, rules, count_names).select(
        "doc_id", *count_names, "base_failed", "kept", "rule"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``."""
    return _apply_quality_rules(docs, rules).where("kept").select("row.*")


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], extra_counts: Collection[str] = ()
) -> DataFrame:
    """Add ``rule`` and ``kept``, computing only the counts the rules need plus ``extra_counts``."""
    used_features = {
        threshold.feature for rule in rules for threshold in rule.thresholds
    }
    required_counts = {
        count for feature in used_features for count in _RATIO_FEATURES.get(feature, ())
    }
    stats_df = _with_statistics(
        with_doc_keys(docs), required_counts.union(extra_counts)
    )
    evaluated_df = stats_df.withColumn(
        "rule", first_matching_rule(rules, _feature_columns())
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions available to learned rules, keyed by name."""
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return ratios | {"n_words": col("n_words").cast("double")}


def _with_statistics(df: DataFrame, count_names: Collection[str]) -> DataFrame:
    """Add the counts in ``count_names``, those required by the fixed rules, and ``base_failed``."""
    df = with_columns_evaluated_once(df, words=split_on_whitespace(col("text")))
    df = with_columns_evaluated_once(df, trigrams=_sorted_trigrams(col("words")))
    if "n_lines" in count_names or "n_dup_lines" in count_names:
        lines = F.filter(
            split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)) != ""
        )
        df = with_columns_evaluated_once(df, lines=lines)
    count_names = {*count_names, "n_words", "n_repeat_words"}
    counts = {
        name: count.cast("long")
        for name, count in _count_columns().items()
        if name in count_names
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return with_columns_evaluated_once(df, **counts).withColumn(
        "base_failed", base_failed
    )


def _count_columns() -> dict[str, Column]:
    """Return all count expressions, keyed by name. Most need a separate pass over the text."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_upper_case": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\x20\x09-\x0D]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("trigrams")),
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its start index, sorted so that duplicates are adjacent."""
    num_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(
        *(F.slice(words, start, num_trigrams) for start in (1, 2, 3)),
        index_sequence(num_trigrams),
    )
    return sort_array(trigrams)


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def trigrams_equal(left: Column, right: Column) -> Column:
        # Adjacent sorted trigrams usually differ in their last word, so compare that first.
        return (
            (left["2"] == right["2"])
            & (left["1"] == right["1"])
            & (left["0"] == right["0"])
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return trigrams_equal(trigram, get(trigrams, index - 1)) | trigrams_equal(
            trigram, get(trigrams, index + 1)
        )

    starts = F.filter(trigrams, is_repeated)["3"]
    word_indices = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_indices))
