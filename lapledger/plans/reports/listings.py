"""Listings of results, races and drivers. Values are unmodified and duplicates are preserved.

Sorted listings use a row id as a tiebreaker. Range partitioning cannot split rows with equal sort
keys, so without it one very large race would be sorted by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import like_any
from lapledger.operators.keys import get_max_key
from lapledger.operators.salting import sample_keys, look_up
from lapledger.plans.common import (
    build_audit_results,
    driver_names,
    race_calendar_with_tracks,
    race_lookup,
    team_names,
    with_calendar_tables,
)
from lapledger.plans.seasons import read_results_for_races
from lapledger.sources.store import TableStore

SCHEDULE_COLUMNS = ("calendar_year", "race_day", "race_start_time", "country_location")

DETAIL_COLUMNS = (
    "driver_full_name",
    "quali_position",
    "start_position",
    "finish_position",
    "car_number",
    "classified_finish_position",
    "team_name",
    "calendar_year",
    "race_id",
    "country_location",
)


def finish_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known driver's finish position in every race, ordered by race."""
    tables = TableStore(spark, data_dir)
    results_with_names = tables["race_results"].join(driver_names(tables), "driver_id")
    return results_with_names.orderBy("race_id", "race_results_id").select(
        "race_id", "finish_position", "driver_full_name"
    )


def race_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race calendar for all seasons, with start time and host country."""
    return race_calendar_with_tracks(
        with_calendar_tables(TableStore(spark, data_dir))
    ).select(*SCHEDULE_COLUMNS)


def race_schedule_since(
    spark: SparkSession, data_dir: str, *, first_year: int = 2023
) -> DataFrame:
    """Return the race calendar from ``first_year`` onward, ordered by date with nulls first."""
    races = race_calendar_with_tracks(with_calendar_tables(TableStore(spark, data_dir)))
    recent_races = races.where(F.col("calendar_year") >= first_year)
    return recent_races.orderBy("race_day", "race_id").select(*SCHEDULE_COLUMNS)


def detailed_results(store: TableStore, first_year: int | None = None) -> DataFrame:
    """Return results whose driver, team, race, season and track all exist, enriched with names."""
    tables = with_calendar_tables(store)
    results = store["race_results"]
    races = race_lookup(tables, "calendar_year", "country_location")
    if first_year is not None:
        races = races.where(F.col("calendar_year") >= first_year)
        results = read_results_for_races(store, races)
    df = results.join(races, "race_id")
    key_sample = sample_keys(results)
    for join_key, names in (
        ("driver_id", driver_names(tables)),
        ("team_id", team_names(tables)),
    ):
        df = look_up(
            df, names, join_key, spread_by="race_results_id", sample=key_sample
        )
    return df


def results_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results with driver, team, season and country, by year and then descending race id."""
    return _sort_for_listing(detailed_results(TableStore(spark, data_dir)))


def results_detail_since(
    spark: SparkSession, data_dir: str, *, first_year: int = 2023
) -> DataFrame:
    """Return detailed results from ``first_year`` onward, pruning season partitions if present."""
    return _sort_for_listing(detailed_results(TableStore(spark, data_dir), first_year))


def _sort_for_listing(results: DataFrame) -> DataFrame:
    ordered = results.orderBy("calendar_year", F.desc("race_id"), "race_results_id")
    return ordered.select(*DETAIL_COLUMNS)


def race_roster(
    spark: SparkSession, data_dir: str, *, race_id: int | None = None
) -> DataFrame:
    """Return the drivers in one race, by default the most recently added, to spot-check a load."""
    tables = TableStore(spark, data_dir)
    results = tables["race_results"]
    if race_id is None:
        race_id = get_max_key(results, "race_id")
    entries = results.where(F.col("race_id") == race_id)
    return entries.join(driver_names(tables), "driver_id").select(
        "driver_full_name", "driver_id"
    )


def source_race_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    race_id: int | None = None,
    missing_times: bool = False,
) -> DataFrame:
    """Return the current source results with both source and warehouse keys, for auditing.

    Covers all races unless ``race_id`` is given. ``missing_times`` filters to cars without a race
    time. A duplicate crosswalk value produces multiple rows.
    """
    audit_results = build_audit_results(TableStore(spark, data_dir), race_id)
    if missing_times:
        audit_results = audit_results.where("race_ms IS NULL")
    return audit_results.orderBy("race_id", "driver_id", "result_id")


def search_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("kr%", "%aith", "%svo%"),
    numbers: Sequence[str] = ("3", "10", "12", "31"),
) -> DataFrame:
    """Find drivers by name (LIKE patterns) or number and return them with their result counts.

    Patterns ignore case and trailing spaces. Matching by number skips rows marked as duplicates.
    """
    tables = TableStore(spark, data_dir)
    matches_number = F.col("driver_number").isin(list(numbers)) & F.isnull(
        "duplicate_of"
    )
    matched = tables["drivers"].where(
        like_any("driver_full_name", patterns) | matches_number
    )
    counts = tables["race_results"].groupBy("driver_id").count()
    return matched.join(counts, "driver_id", "left").selectExpr(
        "driver_id",
        "driver_full_name",
        "driver_number",
        "nvl(count, 0) AS result_count",
    )
