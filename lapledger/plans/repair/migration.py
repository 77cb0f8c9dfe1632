"""Migrate a warehouse to the source's track and race keys."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import (
    ForeignKey,
    PrimaryKey,
    TableProvider,
    enforce,
)
from lapledger.operators.mutations import remap_key
from lapledger.plans.common import (
    build_audit_results,
    driver_names,
    team_names,
    with_calendar_tables,
)
from lapledger.plans.quality.sheets import CAR_KEY
from lapledger.plans.repair.keys import RACE_INFORMATION, TRACK_INFORMATION
from lapledger.plans.reports.listings import race_schedule, race_schedule_since
from lapledger.rules import MIGRATED_KEY_RULES
from lapledger.session import run_concurrently
from lapledger.sources.scratch import new_output_folder
from lapledger.sources.store import TableStore

RULES = {
    "track_information": [PrimaryKey("track_id")],
    "race_information": [
        PrimaryKey("race_id"),
        ForeignKey("season_id", "seasons"),
        ForeignKey("track_id", "track_information"),
    ],
    "race_results": [ForeignKey("race_id", "race_information")],
}


def migrate_to_rekeyed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the warehouse using the source's track and race keys; return each race and its winner.

    The new warehouse replaces tracks and races with ``track_information`` and ``race_information``.
    It does not fall back to the input tables, whose old keys would reference the wrong rows.
    Tracks, races and results that cannot be migrated are quarantined with their old keys and a
    ``status``.
    """
    return race_winners(_migrate(TableStore(spark, data_dir), out_dir))


def audit_migrated_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2023,
) -> DataFrame:
    """Migrate the warehouse and reconcile source results against it, ordered by race and driver.

    After migration, source races match on their own key. ``stored_rows`` counts the migrated
    results with the same driver, race and car. The calendar is also written from the new tables,
    as ``race_schedule`` and, from ``first_year`` onward, as ``race_schedule_since``.
    """
    old_store = TableStore(spark, data_dir)
    migrated = _migrate(old_store, out_dir)
    migrated.stage_all(
        {
            "race_schedule": race_schedule(spark, migrated.folder.uri),
            "race_schedule_since": race_schedule_since(
                spark, migrated.folder.uri, first_year=first_year
            ),
        }
    )
    migrated.publish()
    tables = ChainMap(
        {"src_results": old_store["src_results"]}, with_calendar_tables(migrated)
    )
    detail_cols = ["race_day", "race_start_time", "track_name", "country_location"]
    row_counts = (
        migrated["race_results"]
        .groupBy(*CAR_KEY)
        .agg(F.expr("count(*) AS stored_rows"))
    )
    return (
        join_summary(
            build_audit_results(tables, details=detail_cols), row_counts, CAR_KEY
        )
        .drop("src_race_id")
        .withColumnsRenamed({"track_name": "short_name", "country_location": "country"})
        .fillna(0, "stored_rows")
        .orderBy("race_id", "driver_id", "result_id")
    )


def _migrate(old: TableStore, out_dir: str | None) -> TableStore:
    """Publish the migrated warehouse and return a fresh store over the published tables."""
    spark = old.spark
    new = TableStore(spark, out_dir or new_output_folder(spark))
    if new.can_read("races"):
        raise IntegrityError(
            f"{new.folder.uri} has races under the old keys; choose a new folder"
        )
    TRACK_INFORMATION.stage(new, TRACK_INFORMATION.judged(old))
    races = RACE_INFORMATION.stage(
        new, _with_known_parents(RACE_INFORMATION.judged(old), old, new)
    )

    mapping = races.where("status = 'loaded'").select("old_race_id", "race_id")
    results = old["race_results"].selectExpr("*", "race_id AS old_race_id")
    status = "if(race_id IS NULL, 'unknown_race', 'loaded') AS status"
    new.stage_split(
        "race_results",
        remap_key(results, "race_id", mapping, spread_by="race_results_id").selectExpr(
            "*", status
        ),
        old.schema("race_results"),
        keep=F.expr("status = 'loaded'"),
        others="race_results_quarantine",
    )
    unchanged = [
        table
        for table in MIGRATED_KEY_RULES
        if table not in new and old.can_read(table)
    ]
    run_concurrently(
        spark, *(partial(new.stage, t, old[t], old.schema(t)) for t in unchanged)
    )
    enforce(new, RULES)
    new.publish()
    return TableStore(spark, new.folder.uri)


def _with_known_parents(
    races: DataFrame, old: TableProvider, new: TableProvider
) -> DataFrame:
    seasons = old["seasons"].selectExpr("season_id", "true AS has_season")
    tracks = new["track_information"].selectExpr("track_id", "true AS has_track")
    status = (
        F.when(F.col("status") != "loaded", F.col("status"))
        .when(F.isnull("has_season"), "unknown_season")
        .when(F.isnull("has_track"), "unknown_track")
        .otherwise("loaded")
    )
    joined = races.join(seasons, "season_id", "left").join(tracks, "track_id", "left")
    return joined.withColumn("status", status).select(*races.columns)


def race_winners(tables: TableProvider) -> DataFrame:
    """Return each migrated race with its result count and most recently inserted winner."""
    winner = "max_by({0}, race_results_id) FILTER (WHERE finish_position = 1) AS {0}"
    race_stats = (
        tables["race_results"]
        .groupBy("race_id")
        .agg(
            *map(
                F.expr,
                ["count(*) AS n", winner.format("driver_id"), winner.format("team_id")],
            )
        )
    )
    stats_with_names = race_stats.join(driver_names(tables), "driver_id", "left").join(
        team_names(tables), "team_id", "left"
    )
    return (
        tables["race_information"]
        .join(tables["seasons"], "season_id")
        .join(tables["track_information"], "track_id")
        .join(stats_with_names, "race_id", "left")
        .selectExpr(
            *(
                "race_id",
                "track_id",
                "calendar_year",
                "race_day",
                "short_name",
                "country",
            ),
            "nvl(n, 0) AS result_count",
            "driver_full_name AS winner_name",
            "team_name AS winner_team",
        )
    )
