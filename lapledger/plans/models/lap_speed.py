"""Forecast a race's median fastest-lap speed from its track and date."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import HAS_LAP_SPEED
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.ordering import exact_median, hot_group_condition
from lapledger.plans.common import dated_races
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

# The forecast in km/h when there is no training data.
FALLBACK_SPEED = 180.0

# Clamp log-scale forecasts to this magnitude so that exp() returns a finite positive double.
_LOG_LIMIT = 700


def forecast_lap_speed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on races before ``train_before`` and forecast median fastest-lap speed for the rest.

    Log speed is modeled as a per-track intercept plus a yearly trend shared by all tracks.
    Unseen tracks use the global intercept. The mean absolute errors of the model and of a
    constant baseline are written to ``speed_forecast_error``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        races = _race_speeds(store).select(
            "*",
            F.log("actual_speed").alias("log_speed"),
            (F.datediff("race_day", F.lit(train_before)) / 365.25).alias("years"),
        )
        train_df = races.where("years < 0")
        forecasts, (mean_speed,) = run_concurrently(
            spark,
            lambda: store.stage(
                "speed_forecasts", _forecast(train_df, races.where("years >= 0"))
            ),
            train_df.selectExpr("avg(actual_speed)").first,
        )
        errors = forecasts.groupBy("seen_track").agg(
            F.expr("count(*) AS races"),
            F.expr("avg(abs(actual_speed - predicted_speed)) AS model_error"),
            F.avg(F.abs(F.col("actual_speed") - F.lit(mean_speed))).alias(
                "baseline_error"
            ),
        )
        store.stage("speed_forecast_error", errors)
        return forecasts


def _race_speeds(tables: TableProvider) -> DataFrame:
    laps = tables["race_results"].where(HAS_LAP_SPEED)
    medians = exact_median(
        laps,
        ["race_id"],
        "fastest_lap_speed",
        "actual_speed",
        hot=hot_group_condition(laps, "race_id"),
    )
    races = dated_races(tables).select("race_id", "track_id", "race_day")
    return materialize(medians.join(races, "race_id"))


def _forecast(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    trend = _fit_yearly_trend(train_df) * F.col("years")
    # Use the median so that outliers, such as a race with 10x speeds, do not skew the intercept.
    intercept = F.percentile_approx(F.col("log_speed") - trend, 0.5)
    (global_intercept,) = train_df.select(
        F.coalesce(intercept, F.lit(math.log(FALLBACK_SPEED)))
    ).first()
    track_intercepts = train_df.groupBy("track_id").agg(intercept.alias("level"))
    return (
        join_summary(test_df, track_intercepts, ["track_id"])
        .withColumn("forecast", F.coalesce("level", F.lit(global_intercept)) + trend)
        .selectExpr(
            "race_id",
            "track_id",
            "actual_speed",
            "level IS NOT NULL AS seen_track",
            f"exp(greatest(least(forecast, {_LOG_LIMIT}), -{_LOG_LIMIT})) AS predicted_speed",
        )
    )


def _fit_yearly_trend(races: DataFrame) -> float:
    """Fit the within-track least-squares slope, which a changing mix of tracks cannot bias."""
    per_track = races.groupBy("track_id").agg(
        F.expr("regr_sxy(log_speed, years) AS covariation"),
        F.expr("regr_sxx(log_speed, years) AS variation"),
    )
    # The +1 is a ridge penalty that shrinks the slope toward zero when the time span is short.
    return per_track.selectExpr(
        "nvl(sum(covariation) / (sum(variation) + 1), 0)"
    ).first()[0]
