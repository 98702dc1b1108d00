"""Evaluate the scoring models on held-out messages and the clustering against brute-force search."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from reachline.learning.segments import assign_segments
from reachline.operators.frames import literal_table
from reachline.plans import engagement, engagement_sql
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.datasets import make_edge_case_tables

MODEL_CASES = [
    pytest.param(
        engagement.open_propensity_model, engagement_sql.BASELINE_OPEN_SCORES, id="open"
    ),
    pytest.param(
        engagement.bounce_risk_model, engagement_sql.BASELINE_BOUNCE_SCORES, id="bounce"
    ),
]


def compute_auc_and_mse(scored_rows: list) -> tuple[float, float]:
    """Return ROC AUC and mean squared error for rows whose last two fields are label and score."""
    labels, scores = (
        pd.Series([row[index] for row in scored_rows]) for index in (-2, -1)
    )
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    return auc, ((scores - labels) ** 2).mean()


@pytest.mark.parametrize(("model", "baseline"), MODEL_CASES)
def test_models_perform_on_par_with_per_subscriber_rate_baseline(
    spark, given_data, model, baseline
):
    data_dir = str(given_data / "sf0.1")
    auc, mse = compute_auc_and_mse(model(spark, data_dir).collect())
    baseline_auc, baseline_mse = compute_auc_and_mse(run_sql(data_dir, baseline)[1])
    assert auc >= baseline_auc - 0.005
    assert mse <= baseline_mse * 1.01


@pytest.mark.parametrize("setting", ["awkward", "empty"])
@pytest.mark.parametrize(("model", "baseline"), MODEL_CASES)
def test_every_holdout_message_gets_a_valid_probability(
    settings, setting, model, baseline
):
    session, data_dir = settings[setting]
    scored_rows = model(session, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in scored_rows),
        (row[:3] for row in run_sql(data_dir, baseline)[1]),
    )
    assert all(0 < row.score < 1 for row in scored_rows)


@pytest.mark.parametrize(
    "model", [engagement.open_propensity_model, engagement.bounce_risk_model]
)
def test_rows_loaded_after_cutoff_do_not_leak_into_scores(
    spark, awkward, folder_of, model
):
    tables = make_edge_case_tables()
    for name in ("raw_open", "raw_bounce", "raw_hcp_subscriber", "raw_subscribers"):
        tables[name] = [
            r for r in tables[name] if r["load_timestamp"] < engagement.LEARNING_CUTOFF
        ]

    def compute_scores(data_dir: str) -> dict:
        return {row[:2]: row.score for row in model(spark, data_dir).collect()}

    assert compute_scores(folder_of(**tables)) == compute_scores(awkward)


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def run_segmentation(spark, points) -> tuple[np.ndarray, np.ndarray]:
    rates_df = literal_table(spark, points, "open_rate double, click_rate double")
    rows = np.array(assign_segments(rates_df).collect()).reshape(-1, 3)
    return rows[:, :2], rows[:, 2]


@pytest.mark.parametrize("seed", range(3))
def test_segment_inertia_matches_brute_force_minimum(spark, seed):
    rng = random.Random(seed)
    points, labels = run_segmentation(
        spark, [(rng.random(), rng.random()) for _ in range(8)]
    )
    min_inertia = min(
        compute_inertia(points, np.array(g))
        for g in product(range(3), repeat=len(points))
    )
    assert compute_inertia(points, labels) == pytest.approx(min_inertia)


def test_dense_cluster_with_outlier_yields_three_segments(spark):
    dense_points = [
        (x * 0.00005, y * 0.00005) for x, y in product(range(129), repeat=2)
    ]
    points, labels = run_segmentation(spark, [*dense_points, (1.0, 1.0)])
    reference_labels = np.digitize(points[:, 0], [64.5 * 0.00005, 0.5])
    assert set(labels) == {1, 2, 3}
    assert compute_inertia(points, labels) <= 1.15 * compute_inertia(
        points, reference_labels
    )


@pytest.mark.parametrize(
    ("points", "segments"),
    [
        ([], []),
        ([(0.5, 0.0)] * 2, [1, 1]),
        ([(0.0, 0.0), (1.0, 0.0)], [1, 2]),
        ([(0.0, 0.0), (0.0, 0.001), (1.0, 0.0)], [1, 2, 3]),
    ],
)
def test_segment_count_is_limited_by_distinct_points(spark, points, segments):
    assert sorted(run_segmentation(spark, points)[1]) == segments


@pytest.mark.parametrize("setting", ["given", "awkward"])
def test_tiers_are_numbered_by_descending_open_rate(settings, setting):
    session, data_dir = settings[setting]
    tiers_df = engagement.engagement_tier_segments(session, data_dir)
    assert_matches_sql(
        tiers_df.drop("segment"), data_dir, engagement_sql.ENGAGEMENT_RATES
    )
    mean_open_rates = dict(tiers_df.groupBy("segment").avg("open_rate").collect())
    assert sorted(mean_open_rates, key=mean_open_rates.get, reverse=True) == [1, 2, 3]
