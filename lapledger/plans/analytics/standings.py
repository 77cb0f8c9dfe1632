"""Championship standings, running points totals and a points cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.measures import POINTS
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.ordering import (
    OrderedGroups,
    hot_group_condition,
    rank_by_score,
    sum_before,
)
from lapledger.plans.common import (
    dated_races,
    driver_names,
    race_lookup,
    results_by_year,
    team_names,
)
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore


def season_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's drivers by points, then wins, and include their starts and podiums."""
    return driver_standings(TableStore(spark, data_dir))


def driver_standings(tables: TableProvider) -> DataFrame:
    """Compute :func:`season_driver_standings` from any table provider."""
    totals = (
        results_by_year(tables)
        .groupBy("calendar_year", "driver_id")
        .agg(
            F.expr("count(*) AS starts"),
            F.expr("count_if(finish_position = 1) AS wins"),
            F.expr("count_if(finish_position BETWEEN 1 AND 3) AS podiums"),
            F.expr(f"sum({POINTS}) AS points"),
        )
    )
    seasons = materialize(totals.join(driver_names(tables), "driver_id"))
    ranked = rank_by_score(seasons, ["calendar_year"], ["points", "wins"], "standing")
    max_points = seasons.groupBy("calendar_year").agg(
        F.expr("max(points) AS most_points")
    )
    return join_summary(ranked, max_points, ["calendar_year"]).selectExpr(
        "calendar_year",
        "driver_id",
        "driver_full_name",
        "starts",
        "wins",
        "podiums",
        "points",
        "standing",
        "most_points - points AS points_behind",
    )


def season_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by points, with their top scorer and year-over-year change."""
    tables = TableStore(spark, data_dir)
    totals = (
        results_by_year(tables)
        .groupBy("calendar_year", "team_id", "driver_id")
        .agg(F.expr(f"sum({POINTS}) AS scored"))
        .groupBy("calendar_year", "team_id")
        .agg(
            F.expr("sum(scored) AS points"),
            F.expr("min_by(driver_id, struct(-scored, driver_id)) AS top_driver_id"),
        )
    )
    # With one row per team and year, window partitions stay small regardless of the result count.
    prev_year_window = (
        Window.partitionBy("team_id").orderBy("calendar_year").rangeBetween(-1, -1)
    )
    points_change = F.col("points") - F.max("points").over(prev_year_window)
    seasons = materialize(
        totals.withColumn("points_change", points_change).join(
            team_names(tables), "team_id"
        )
    )
    return rank_by_score(seasons, ["calendar_year"], ["points"], "standing").select(
        "calendar_year",
        "team_id",
        "team_name",
        "points",
        "standing",
        "top_driver_id",
        "points_change",
    )


def team_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points per race, with season and all-time running totals."""
    tables = TableStore(spark, data_dir)
    results = tables["race_results"]
    team_points = (
        results.groupBy("team_id", "race_id")
        .agg(F.expr(f"sum({POINTS}) AS race_points"))
        .join(dated_races(tables), "race_id")
        .select("team_id", "race_id", "season_id", "race_day", "race_points")
    )
    # A mistyped date can place a race among another season's, so each total is sorted separately.
    partition_keys = {
        "season_points": ["team_id", "season_id"],
        "all_time_points": ["team_id"],
    }
    is_hot_key = hot_group_condition(results, "team_id")
    for total_col, keys in partition_keys.items():
        ordered = OrderedGroups.of(
            team_points, keys, ["race_day", "race_id"], hot=is_hot_key
        )
        with_prior_total = ordered.with_running(before=sum_before("race_points")).rows
        team_points = with_prior_total.selectExpr(
            *team_points.columns, f"nvl(before, 0) + race_points AS {total_col}"
        )
    return team_points


def points_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of starts, driver counts and points by season, nationality and host country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: season 4, nationality 2, country 1.
    """
    tables = TableStore(spark, data_dir)
    races = race_lookup(tables, "calendar_year", "country_location")
    # A driver has one nationality, so aggregate per driver over the other two dimensions first.
    # The distinct driver count becomes a plain count, and rows are expanded 4x instead of 8x.
    grouping_sets = [
        ["calendar_year", "country_location"],
        ["calendar_year"],
        ["country_location"],
        [],
    ]
    per_driver = (
        tables["race_results"]
        .join(races, "race_id")
        .groupingSets(
            [["driver_id", *cols] for cols in grouping_sets],
            "driver_id",
            *grouping_sets[0],
        )
        .agg(
            F.expr(
                "4 * grouping(calendar_year) + grouping(country_location) AS summed"
            ),
            F.expr("count(*) AS starts"),
            F.expr(f"sum({POINTS}) AS points"),
        )
    )
    with_nationality_rollup = per_driver.join(
        tables["drivers"], "driver_id"
    ).selectExpr(
        *per_driver.columns,
        "stack(2, summed, nationality, summed + 2, NULL) AS (rolled_up, nationality)",
    )
    return with_nationality_rollup.groupBy(
        "rolled_up", "calendar_year", "nationality", "country_location"
    ).agg(
        F.expr("sum(starts) AS starts"),
        F.expr("count(*) AS driver_count"),
        F.expr("sum(points) AS points"),
    )
