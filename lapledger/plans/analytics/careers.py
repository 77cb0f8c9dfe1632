"""Driver career statistics. Races without a date are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import IS_POINTS_FINISH
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.ordering import (
    OrderedGroups,
    exact_median,
    hot_group_condition,
    previous_row,
    sum_before,
)
from lapledger.plans.common import dated_races, driver_names
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's stints: runs of consecutive races for the same team.

    A break from racing does not end a stint, and returning to an earlier team starts a new one.
    """
    tables = TableStore(spark, data_dir)
    order_cols = ["race_day", "race_id", "team_id"]
    entries = _dated_results(tables).select("driver_id", *order_cols).distinct()
    is_hot_key = hot_group_condition(tables["race_results"], "driver_id")
    team_changed = "int(NOT previous.team_id <=> team_id)"
    numbered = (
        OrderedGroups.of(entries, ["driver_id"], order_cols, hot=is_hot_key)
        .with_running(previous=previous_row("team_id"))
        .with_running(earlier_changes=sum_before(team_changed))
        .rows.selectExpr(
            "*", f"int(nvl(earlier_changes, 0) + {team_changed}) AS stint_number"
        )
    )
    return numbered.groupBy("driver_id", "stint_number", "team_id").agg(
        F.expr("min(race_day) AS first_day"),
        F.expr("max(race_day) AS last_day"),
        F.expr("count(*) AS race_count"),
    )


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driver's races, teams, dates, wins, median finish and longest scoring streak.

    Uses a driver's best position in each race, so duplicates and second cars count once.
    """
    tables = TableStore(spark, data_dir)
    results = _dated_results(tables)
    team_counts = results.groupBy("driver_id").agg(
        F.expr("count(DISTINCT team_id) AS team_count")
    )
    best_finishes = results.groupBy("driver_id", "race_day", "race_id").agg(
        F.expr("min(finish_position) AS finish_position")
    )
    races, is_hot_key = run_concurrently(
        spark,
        lambda: materialize(best_finishes),
        lambda: hot_group_condition(tables["race_results"], "driver_id"),
    )
    medians = exact_median(
        races, ["driver_id"], "finish_position", "median_finish", hot=is_hot_key
    )
    careers = races.groupBy("driver_id").agg(
        F.expr("count(*) AS race_count"),
        F.expr("min(race_day) AS first_day"),
        F.expr("max(race_day) AS last_day"),
        F.expr("count_if(finish_position = 1) AS wins"),
    )
    return (
        driver_names(tables)
        .join(careers, "driver_id", "left")
        .join(team_counts, "driver_id", "left")
        .join(medians, "driver_id", "left")
        .join(_longest_scoring_streaks(races, is_hot_key), "driver_id", "left")
        .selectExpr(
            "driver_id",
            "driver_full_name",
            "nvl(race_count, 0) AS race_count",
            "nvl(team_count, 0) AS team_count",
            "first_day",
            "last_day",
            "nvl(wins, 0) AS wins",
            "median_finish",
            "nvl(longest_points_streak, 0) AS longest_points_streak",
        )
    )


def _longest_scoring_streaks(races: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Find each driver's longest scoring streak, grouping by the count of prior scoreless races."""
    ordered = OrderedGroups.of(
        races, ["driver_id"], ["race_day", "race_id"], hot=is_hot_key
    )
    with_miss_count = ordered.with_running(
        misses=sum_before(f"if({IS_POINTS_FINISH}, 0, 1)")
    ).rows
    streaks = (
        with_miss_count.where(IS_POINTS_FINISH)
        .groupBy("driver_id", F.expr("nvl(misses, 0)"))
        .count()
    )
    return streaks.groupBy("driver_id").agg(
        F.expr("max(count) AS longest_points_streak")
    )


def _dated_results(tables: TableProvider) -> DataFrame:
    return join_summary(
        tables["race_results"], dated_races(tables), ["race_id"], "inner"
    )
