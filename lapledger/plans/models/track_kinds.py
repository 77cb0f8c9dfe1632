"""Cluster tracks by speed, retirement rate and average position change during a race."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import HAS_LAP_SPEED
from lapledger.operators.constraints import TableProvider
from lapledger.operators.ordering import exact_median, hot_group_condition
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

FEATURES = ("median_speed", "retirement_rate", "avg_shuffle")

# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)


def cluster_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster tracks with k-means on standardized features, skipping those with a missing feature.

    Each cluster's size and feature means are written to ``track_cluster_summary``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        clustered = _with_clusters(materialize(_track_features(store)), num_clusters)
        staged = store.stage("track_clusters", clustered)
        summary = staged.groupBy("cluster").agg(
            F.expr("count(*) AS tracks"),
            *(F.avg(name).alias(name) for name in FEATURES),
        )
        store.stage("track_cluster_summary", summary)
        return staged


def _track_features(tables: TableProvider) -> DataFrame:
    races = tables["races"].join(tables["tracks"], "track_id", "left_semi")
    classified = tables["race_results"].where("classified_finish_position IS NOT NULL")
    results = materialize(
        classified.join(races, "race_id").selectExpr(
            "track_id",
            "fastest_lap_speed",
            "finish_position IS NULL AS retired",
            "if(start_position >= 1, abs(bigint(start_position) - finish_position), NULL) AS moved",
        )
    )
    laps = results.where(HAS_LAP_SPEED)
    is_hot_key = hot_group_condition(laps, "track_id")
    speeds = exact_median(
        laps, ["track_id"], "fastest_lap_speed", "median_speed", hot=is_hot_key
    )
    rates = results.groupBy("track_id").agg(
        F.expr("count_if(retired) / count(*) AS retirement_rate"),
        F.expr("avg(moved) AS avg_shuffle"),
    )
    return speeds.join(rates.dropna(), "track_id")


def _with_clusters(tracks: DataFrame, num_clusters: int) -> DataFrame:
    track_count, *feature_stats = tracks.selectExpr(
        "count(*)", *(f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    if not track_count:
        return tracks.selectExpr("*", "0 AS cluster")
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    )
    features_df = tracks.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster")
        for seed in SEEDS
    )
    models = run_concurrently(
        tracks.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
