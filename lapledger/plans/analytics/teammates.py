"""Teammate analytics. Teammates are drivers with a result for the same team in the same race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.graph import shortest_distances
from lapledger.operators.membership import Membership
from lapledger.operators.pairs import tiled_join
from lapledger.operators.ratings import rate_members
from lapledger.plans.common import race_calendar
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore

TEAMMATE_GROUP_KEY = ("race_id", "team_id")


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared races and head-to-head qualifying and race wins for each pair of teammates.

    Qualifying counts only if both have a position. In the race, any position beats a null one.
    """
    results = TableStore(spark, data_dir)["race_results"]
    entries = materialize(
        results.groupBy(*TEAMMATE_GROUP_KEY, "driver_id").agg(
            F.expr("min(quali_position) AS quali"),
            F.expr("min(finish_position) AS finish"),
        )
    )
    a, b = (
        entries.toDF(*TEAMMATE_GROUP_KEY, f"driver_id_{s}", f"quali_{s}", f"finish_{s}")
        for s in "ab"
    )
    pairs = tiled_join(a, b, TEAMMATE_GROUP_KEY).where("driver_id_a < driver_id_b")

    def build_race_wins_expr(side: str, other: str) -> str:
        is_ahead = f"finish_{side} IS NOT NULL AND (finish_{side} < finish_{other}) IS NOT FALSE"
        return f"count_if({is_ahead}) AS {side}_race_wins"

    return pairs.groupBy("team_id", "driver_id_a", "driver_id_b").agg(
        F.expr("count(*) AS meetings"),
        F.expr("count_if(quali_a < quali_b) AS a_quali_wins"),
        F.expr("count_if(quali_b < quali_a) AS b_quali_wins"),
        F.expr(build_race_wins_expr("a", "b")),
        F.expr(build_race_wins_expr("b", "a")),
    )


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's teammate count and degrees of separation from a current driver.

    Current drivers are those in the latest season with results. The separation is the shortest
    path length to any of them in the teammate graph, or null if none is reachable.
    """
    tables = TableStore(spark, data_dir)
    results = tables["race_results"]
    races = race_calendar(tables)
    entries = results.select(*TEAMMATE_GROUP_KEY, "driver_id").distinct()
    races_with_results = races.join(results.select("race_id").distinct(), "race_id")
    lineups, (latest_year,) = run_concurrently(
        spark,
        lambda: Membership.of(entries, TEAMMATE_GROUP_KEY, "driver_id"),
        races_with_results.selectExpr("max(calendar_year)").first,
    )
    latest_races = races.where(F.col("calendar_year") == latest_year)
    current_drivers = lineups.rows.join(latest_races, "race_id", "left_semi").select(
        "driver_id"
    )
    distances = shortest_distances(current_drivers, lineups.neighbours)
    return lineups.count_neighbours("teammates").join(
        distances.withColumnRenamed("distance", "separation"), "driver_id", "left"
    )


def driver_strength_ratings(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Fit Bradley-Terry driver ratings across eras by comparing teammates, who drive equal cars.

    Teammates are compared in races that both finished, in different positions. A rating of 1 is
    average, and a driver rated r beats one rated s with an estimated probability of r / (r + s).
    """
    results = TableStore(spark, data_dir)["race_results"]
    entries = (
        results.dropna(subset="finish_position")
        .groupBy(*TEAMMATE_GROUP_KEY, "driver_id")
        .agg(F.expr("min(finish_position) AS place"))
    )
    return rate_members(entries, TEAMMATE_GROUP_KEY, "driver_id", "place", iterations)
