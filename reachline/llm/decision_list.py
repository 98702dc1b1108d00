"""Learn an ordered list of rejection rules by sequential covering.

See Fürnkranz and Widmer, "Incremental reduced error pruning" (1994), and Cohen, "Fast effective
rule induction" (1995). A rule is grown on two thirds of the examples and pruned on the other
third. The examples that it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

type Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The condition ``feature > value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        feature_values = features[self.feature]
        return (
            feature_values > self.value if self.above else feature_values <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    thresholds: tuple[Threshold, ...]

    def covers[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that gives the text of the first matching rule, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the examples labeled ``is_bad``, and return them in evaluation order.

    Learning stops at the first rule that covers fewer than ``min_support`` bad examples, or whose
    overall or holdout precision is below ``min_precision``. Every third example is held out, so
    the input should be shuffled.
    """
    holdout = np.arange(len(is_bad)) % 3 == 2
    remaining = np.ones(len(is_bad), bool)
    rules = []
    while thresholds := _grow_rule(examples, is_bad, remaining & ~holdout):
        rule = _prune_rule(thresholds, examples, is_bad, remaining & holdout)
        covered = rule.covers(examples) & remaining
        samples = (is_bad[covered], is_bad[covered & holdout])
        if samples[0].sum() < min_support or any(
            s.sum() < min_precision * s.size for s in samples
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the best threshold until no good example is covered or no gain is positive."""
    thresholds = []
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[covered], is_bad[covered])
        ]
        gain, _, threshold = max(
            candidates, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(examples)
    return thresholds


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the best ``(FOIL gain, margin, threshold)`` in each direction, splitting at midpoints."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below = np.bincount(inverse).cumsum()[:-1]
    bad_below = np.bincount(inverse, is_bad).cumsum()[:-1]
    side_counts = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
    }
    splits = []
    for above, (num_bad, num_covered) in side_counts.items():
        gains = num_bad * np.log2(np.maximum(num_bad, 1) / num_covered / is_bad.mean())
        best_idx = gains.argmax()
        low, high = unique_values[best_idx : best_idx + 2]
        threshold = Threshold(feature, above, float(low + high) / 2)
        splits.append((gains[best_idx], (high - low) / values.std(), threshold))
    return splits


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    is_bad: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Return the shortest prefix of a rule that minimizes errors on the holdout examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_bad[rule.covers(examples) & holdout]
        return covered_labels.sum() - (~covered_labels).sum()

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=score_rule,
    )
