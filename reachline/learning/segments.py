"""Cluster subscribers into engagement tiers with k-means on open and click rates.

Identical rates are collapsed into one weighted point, and Spark's k-means runs on those points with
several initializations.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from reachline.model.feeds import KEY
from reachline.operators.actions import map_concurrently
from reachline.operators.frames import aggregate
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.transforms.messages import compute_message_flags

RATE_COLUMNS = ("open_rate", "click_rate")

# k-means|| finds small, distant clusters; random initialization finds other splits of large ones.
_KMEANS_INITS = [(mode, seed) for mode in ("k-means||", "random") for seed in range(6)]


def compute_engagement_rates(raw: RawTables, min_jobs: int = 5) -> DataFrame:
    """Return the open and click rates of each subscriber with at least ``min_jobs`` mailings."""
    rates = aggregate(
        compute_message_flags(raw.sends, opened=raw.opens, clicked=raw.clicks),
        [KEY],
        jobs="count(*)",
        open_rate="count_if(opened) / count(*)",
        click_rate="count_if(clicked) / count(*)",
    )
    return rates.where(f"jobs >= {min_jobs:d}")


def assign_segments(rates: DataFrame, num_segments: int = 3) -> DataFrame:
    """Add ``segment``, numbered from 1 by descending mean open rate. Equal rates share a segment."""
    features_df = materialize(rates).withColumn(
        "features", array_to_vector(array(*RATE_COLUMNS))
    )
    points = materialize(
        features_df.groupBy(*RATE_COLUMNS, "features").count().orderBy(*RATE_COLUMNS)
    )
    if points.count() < 2:
        return features_df.selectExpr(*rates.columns, "1L AS segment")

    def fit_kmeans(init: tuple[str, int]) -> KMeansModel:
        mode, seed = init
        params = {"initMode": mode, "seed": seed, "maxIter": 50, "tol": 0.0}
        return KMeans(k=num_segments, weightCol="count", **params).fit(points)

    best_model = min(
        map_concurrently(rates.sparkSession, fit_kmeans, _KMEANS_INITS),
        key=lambda m: m.summary.trainingCost,
    )
    mean_exprs = {rate: f"sum({rate} * count) / sum(count)" for rate in RATE_COLUMNS}
    clusters = aggregate(
        best_model.transform(points), ["prediction"], **mean_exprs
    ).collect()
    ranking = [
        cluster.prediction
        for cluster in sorted(clusters, key=lambda row: row[1:], reverse=True)
    ]
    segment = array_position(lit(ranking), col("prediction")).alias("segment")
    return best_model.transform(features_df).select(*rates.columns, segment)
