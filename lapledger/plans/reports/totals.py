"""Starts, averages and points per driver and team.

Results are aggregated before joining to names, so a driver or team with many results does not skew
the join. Duplicate results are counted; results with unknown drivers or teams are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import IS_POINTS_FINISH, POINTS, truncated_mean
from lapledger.plans.common import driver_names, track_names
from lapledger.plans.seasons import read_results_for_races
from lapledger.sources.store import TableStore

# Reports that are also published as views. Table name placeholders are substituted on use.
REPORT_QUERIES = {
    "avg_driver_quali": f"""
        SELECT avg_quali, driver_starts, driver_full_name, driver_id
        FROM (
            SELECT driver_id, count(*) AS driver_starts,
                   {truncated_mean("sum(quali_position)", "count(quali_position)")} AS avg_quali
            FROM {{race_results}}
            GROUP BY driver_id
        ) JOIN {{drivers}} USING (driver_id)""",
    "team_points": f"""
        SELECT team_id, team_name, total
        FROM (
            SELECT team_id, sum({POINTS}) AS total
            FROM {{race_results}}
            WHERE {IS_POINTS_FINISH}
            GROUP BY team_id
        ) JOIN {{teams}} USING (team_id)""",
    "driver_points": f"""
        SELECT driver_id, driver_full_name, total, team_id
        FROM (
            SELECT driver_id, team_id, sum({POINTS}) AS total
            FROM {{race_results}}
            WHERE {IS_POINTS_FINISH}
            GROUP BY driver_id, team_id
        ) JOIN {{drivers}} USING (driver_id)""",
}


def _run_report_query(
    spark: SparkSession, data_dir: str, name: str, dimension: str
) -> DataFrame:
    tables = TableStore(spark, data_dir)
    inputs = {table: tables[table] for table in ("race_results", dimension)}
    return spark.sql(REPORT_QUERIES[name], **inputs)


def avg_driver_quali(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's start count and average qualifying position, truncated to an integer.

    A result with a null qualifying position counts as a start but is excluded from the average.
    """
    return _run_report_query(spark, data_dir, "avg_driver_quali", "drivers")


def team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time points for every team that has scored."""
    return _run_report_query(spark, data_dir, "team_points", "teams")


def driver_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time points per driver, with one row for each team they scored with."""
    return _run_report_query(spark, data_dir, "driver_points", "drivers")


def driver_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts per exact driver name, highest first. Drivers sharing a name are combined."""
    tables = TableStore(spark, data_dir)
    start_counts = tables["race_results"].groupBy("driver_id").count()
    return (
        start_counts.join(driver_names(tables), "driver_id")
        .groupBy("driver_full_name")
        .agg(F.expr("sum(count) AS driver_starts"))
        .select("driver_starts", "driver_full_name")
        .orderBy(F.desc("driver_starts"), "driver_full_name")
    )


def points_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points finishes per driver, omitting drivers with none."""
    tables = TableStore(spark, data_dir)
    scoring_results = tables["race_results"].where(IS_POINTS_FINISH)
    counts = scoring_results.groupBy("driver_id").agg(
        F.expr("count(*) AS driver_count")
    )
    return driver_names(tables).join(counts, "driver_id")


def avg_start_by_track(
    spark: SparkSession, data_dir: str, *, since: date = date(2019, 1, 1)
) -> DataFrame:
    """Return the average start position per driver name and track name, from ``since`` onward."""
    return average_starts(TableStore(spark, data_dir), since)


def average_starts(tables: TableStore, since: date) -> DataFrame:
    """Compute the average start position per driver name and track name, from ``since`` onward.

    If results are partitioned by season, only seasons with a race in that period are read.
    """
    recent_races = (
        tables["races"].where(F.col("race_day") >= since).select("race_id", "track_id")
    )
    subtotals = (
        read_results_for_races(tables, recent_races)
        .join(recent_races, "race_id")
        .groupBy("driver_id", "track_id")
        .agg(
            F.expr("sum(start_position) AS places"),
            F.expr("count(start_position) AS starts"),
        )
    )
    return (
        subtotals.join(driver_names(tables), "driver_id")
        .join(track_names(tables), "track_id")
        .groupBy("driver_full_name", "track_name")
        .agg(F.expr(f"{truncated_mean('sum(places)', 'sum(starts)')} AS avg_start"))
        .select("avg_start", "driver_full_name", "track_name")
    )
