"""Historical trends in grid position outcomes, team reliability and lap records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.measures import HAS_LAP_SPEED, IS_POINTS_FINISH
from lapledger.functions.times import decade
from lapledger.operators.combine import join_summary
from lapledger.operators.ordering import (
    OrderedGroups,
    hot_group_condition,
    max_before,
    next_row,
)
from lapledger.plans.common import dated_races, results_by_year, track_names
from lapledger.sources.store import TableStore


def grid_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by decade and start position to show the effect of grid position."""
    grid_results = results_by_year(TableStore(spark, data_dir)).where(
        "start_position >= 1"
    )
    return grid_results.groupBy(
        decade("calendar_year").alias("decade"), "start_position"
    ).agg(
        F.expr("count(*) AS starts"),
        F.expr("count_if(finish_position = 1) AS wins"),
        F.expr("count_if(finish_position IN (2, 3)) AS other_podiums"),
        F.expr(f"count_if({IS_POINTS_FINISH} AND finish_position > 3) AS other_points"),
        F.expr("count_if(finish_position IS NULL) AS unclassified"),
        F.expr(f"count_if(NOT {IS_POINTS_FINISH}) AS other_finishes"),
        F.expr("avg(bigint(start_position) - finish_position) AS avg_places_gained"),
    )


def team_reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season and rolling three-year retirement rates, with the field-wide rate.

    Only results with a classification are counted. A null finish position is a retirement.
    """
    results = results_by_year(TableStore(spark, data_dir))
    season_counts = (
        results.where("classified_finish_position IS NOT NULL")
        .groupBy("team_id", "calendar_year")
        .agg(
            F.expr("count(*) AS starts"),
            F.expr("count_if(finish_position IS NULL) AS retirements"),
        )
    )
    field_rates = season_counts.groupBy("calendar_year").agg(
        F.expr("sum(retirements) / sum(starts) AS field_rate")
    )
    # There is one row per team and year, so window partitions stay small at any result volume.
    window = Window.partitionBy("team_id").orderBy("calendar_year").rangeBetween(-2, 0)
    rate_columns = {
        "retirement_rate": F.expr("retirements / starts"),
        "three_year_rate": F.sum("retirements").over(window)
        / F.sum("starts").over(window),
    }
    return join_summary(
        season_counts.withColumns(rate_columns), field_rates, ["calendar_year"]
    )


def track_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's lap-speed record history, with the driver and days held per record.

    Equalling a record does not break it. Ties within a race go to the lowest driver id.
    """
    tables = TableStore(spark, data_dir)
    best_laps = (
        tables["race_results"]
        .where(HAS_LAP_SPEED)
        .groupBy("race_id")
        .agg(
            F.expr(
                "min_by(driver_id, struct(-fastest_lap_speed, driver_id)) AS driver_id"
            ),
            F.expr("max(fastest_lap_speed) AS fastest_lap_speed"),
        )
        .join(dated_races(tables).select("race_id", "track_id", "race_day"), "race_id")
    )
    is_hot_key = hot_group_condition(tables["races"], "track_id")
    lap_records = (
        OrderedGroups.of(
            best_laps, ["track_id"], ["race_day", "race_id"], hot=is_hot_key
        )
        .with_running(previous_speed=max_before("fastest_lap_speed"))
        .where("previous_speed IS NULL OR fastest_lap_speed > previous_speed")
        .with_running(next_record=next_row("race_day"))
    )
    return lap_records.rows.join(track_names(tables), "track_id").selectExpr(
        "track_id",
        "race_id",
        "track_name",
        "race_day",
        "driver_id",
        "fastest_lap_speed",
        "previous_speed",
        "datediff(next_record.race_day, race_day) AS days_held",
    )
