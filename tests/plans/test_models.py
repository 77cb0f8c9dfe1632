"""Tests for model output on every dataset and model quality on held-out sample data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from lapledger.plans import models
from lapledger.sources.store import TableStore
from tests.support import to_multiset, connect_duckdb, read_rows

SCALE_FACTORS = ["sf0.01", "sf0.1"]
RESULTS_JOIN_RACES_SQL = "race_results JOIN races USING (race_id)"
MEDIAN_SPEED_SQL = "median(fastest_lap_speed) FILTER (isfinite(fastest_lap_speed) AND fastest_lap_speed > 0)"
POINTS_FINISH_SQL = "coalesce(finish_position BETWEEN 1 AND 10, false)"
RACE_SPEEDS_SQL = f"""
    SELECT race_id, track_id, {MEDIAN_SPEED_SQL} AS speed, race_day < '2023-01-01' AS training
    FROM {RESULTS_JOIN_RACES_SQL} GROUP BY race_id, track_id, race_day HAVING speed IS NOT NULL"""


def test_points_model_scores_every_holdout_result(spark, data_dir):
    holdout_sql = f"SELECT race_results_id, {POINTS_FINISH_SQL} FROM {RESULTS_JOIN_RACES_SQL} WHERE race_day >= '2023-01-01'"
    predictions = models.predict_points_finish(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        connect_duckdb(data_dir).sql(holdout_sql).fetchall()
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_points_model_beats_constant_baseline(spark, sample_data, scale, out_dir):
    input_dir = str(sample_data / scale)
    base_rate_sql = f"SELECT avg({POINTS_FINISH_SQL}::INT) FROM {RESULTS_JOIN_RACES_SQL} WHERE race_day < '2023-01-01'"
    [(base_rate,)] = connect_duckdb(input_dir).sql(base_rate_sql).fetchall()
    predictions = models.predict_points_finish(spark, input_dir, out_dir).toPandas()
    model_brier, baseline_brier = (
        ((predictions.scored - p) ** 2).mean()
        for p in (predictions.probability, base_rate)
    )
    assert model_brier <= 0.9 * baseline_brier
    metrics = TableStore(spark, out_dir)["points_model_error"].first()
    assert tuple(metrics) == pytest.approx(
        (len(predictions), model_brier, baseline_brier)
    )


def test_speed_forecast_covers_every_holdout_race(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(f"""
        WITH speeds AS ({RACE_SPEEDS_SQL})
        SELECT race_id, track_id, speed, track_id IN (SELECT track_id FROM speeds WHERE training)
        FROM speeds WHERE NOT training""")
    forecasts = models.forecast_lap_speed(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in forecasts) == to_multiset(expected.fetchall())
    assert all(0 < row.predicted_speed < math.inf for row in forecasts)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_speed_forecast_halves_constant_baseline_mae(
    spark, sample_data, scale, out_dir
):
    input_dir = str(sample_data / scale)
    [(mean_speed,)] = (
        connect_duckdb(input_dir)
        .sql(f"SELECT avg(speed) FROM ({RACE_SPEEDS_SQL}) WHERE training")
        .fetchall()
    )
    forecasts = (
        models.forecast_lap_speed(spark, input_dir, out_dir)
        .where("seen_track")
        .toPandas()
    )
    model_mae, baseline_mae = (
        (forecasts.actual_speed - p).abs().mean()
        for p in (forecasts.predicted_speed, mean_speed)
    )
    assert len(forecasts) >= 20 and model_mae <= baseline_mae / 2
    metrics = (
        TableStore(spark, out_dir)["speed_forecast_error"].where("seen_track").first()
    )
    assert metrics[1:] == pytest.approx((len(forecasts), model_mae, baseline_mae))


@pytest.mark.parametrize(
    ("job", "columns", "hidden_from"),
    [
        (
            models.predict_points_finish,
            ["race_results_id", "probability"],
            date(2024, 1, 1),
        ),
        (models.forecast_lap_speed, ["race_id", "predicted_speed"], date(2023, 1, 1)),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, data_dirs, folder_of, job, columns, hidden_from
):
    input_dir = data_dirs["medium"]
    races = read_rows(input_dir, "races")
    results = read_rows(input_dir, "race_results")
    holdout_race_ids = {
        race["race_id"]
        for race in races
        if (race["race_day"] or date.min) >= hidden_from
    }
    for row in results:
        if row["race_id"] in holdout_race_ids:
            row.update(
                finish_position=1, fastest_lap_speed=row["fastest_lap_speed"] and 99.0
            )
    altered_dir = folder_of(races=races, race_results=results)
    before, after = (
        dict(job(spark, path).select(columns).collect())
        for path in (input_dir, altered_dir)
    )
    assert before and after == pytest.approx(before)


def test_track_clustering_features_match_reference_sql(spark, data_dir):
    expected_features = connect_duckdb(data_dir).sql(f"""
        SELECT track_id, {MEDIAN_SPEED_SQL}, avg((finish_position IS NULL)::INT),
               avg(abs(start_position::BIGINT - finish_position)) FILTER (start_position >= 1)
        FROM {RESULTS_JOIN_RACES_SQL} JOIN tracks USING (track_id)
        WHERE classified_finish_position IS NOT NULL GROUP BY track_id""")
    tracks = models.cluster_tracks(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in tracks) == to_multiset(
        r for r in expected_features.fetchall() if None not in r
    )
    assert {row.cluster for row in tracks} <= {0, 1, 2, 3}


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_track_clusters_have_low_within_cluster_variance(
    spark, sample_data, scale, out_dir
):
    tracks = models.cluster_tracks(spark, str(sample_data / scale), out_dir).toPandas()
    features = tracks[["median_speed", "retirement_rate", "avg_shuffle"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroid_offsets = z_scores - z_scores.groupby(tracks.cluster).transform("mean")
    assert (
        np.square(centroid_offsets.values).sum()
        <= 0.45 * np.square(z_scores.values).sum()
    )
    summary = TableStore(spark, out_dir)["track_cluster_summary"].select(
        "cluster", "tracks"
    )
    assert dict(summary.collect()) == tracks.cluster.value_counts().to_dict()
    assert summary.count() == 4
