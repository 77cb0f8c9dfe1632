"""Deduplicate drivers, teams, tracks and race results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.cascades import merge_duplicates_cascade
from lapledger.operators.combine import join_summary
from lapledger.operators.duplicates import find_conflicting_values, find_superseded_rows
from lapledger.operators.graph import resolve_chains
from lapledger.plans.common import key_graph
from lapledger.rules import IDENTITIES, TEAM_RACE_CAR
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, publishing

PLACES = ("start_position", "finish_position")
COUNTED_MEASURES = (
    "quali_position",
    "classified_finish_position",
    "completed_laps",
    "race_ms",
    "fastest_lap_number",
)

# Placeholder for a null lap time in the merge preview.
NO_LAP_TIME = "00:00:00"


def resolve_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each driver's ``duplicate_of`` chain to a survivor, cycle or dangling reference."""
    return resolve_chains(
        TableStore(spark, data_dir)["drivers"], "driver_id", "duplicate_of"
    )


def repair_duplicate_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge drivers marked as duplicates into their survivors, then deduplicate results.

    Returns the remaining results, each with the number of rows merged into it.
    """
    with publishing(spark, data_dir, out_dir) as store:
        return consolidate_drivers(store)


def consolidate_drivers(store: TableStore) -> DataFrame:
    """Stage the deduplicated results and drivers.

    Drivers whose ``duplicate_of`` chain ends in a cycle or dangling reference are retained and
    listed in ``broken_duplicate_notes``.
    """
    chains = resolve_chains(store["drivers"], "driver_id", "duplicate_of")
    survivors = chains.where("status = 'merged'").select("driver_id", "survivor_id")
    changed_tables, _ = run_concurrently(
        store.spark,
        partial(consolidate, store, "drivers", survivors),
        partial(
            store.stage, "broken_duplicate_notes", chains.where("survivor_id IS NULL")
        ),
    )
    return changed_tables["race_results"]


def repair_duplicate_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge teams that share a constructor id into the latest one, then deduplicate results.

    An upsert by name inserts a renamed constructor as a second team, so each of its source results
    then maps to two rows. Engine supplies are remapped too. Returns the remaining results with
    ``rows_merged``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        linked = store["teams"].dropna(subset="constructor_id")
        latest = linked.groupBy("constructor_id").agg(
            F.expr("max(team_id) AS survivor_id")
        )
        older = join_summary(linked, latest, ["constructor_id"]).where(
            "team_id != survivor_id"
        )
        merged = store.stage("folded_teams", older)
        return consolidate(store, "teams", merged.select("team_id", "survivor_id"))[
            "race_results"
        ]


def repair_duplicate_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge tracks that share a circuit id into the latest one; return races with result counts.

    Races are remapped to the surviving track. Those with the same season and day are merged, and
    their combined results are deduplicated. Tracks that host races on different days of the same
    season cannot be merged and are listed in ``tracks_kept_apart``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        linked = store["tracks"].dropna(subset="temp_circuit_id")
        older = materialize(
            find_superseded_rows(linked, ["temp_circuit_id"], "track_id")
        )
        conflicts = IDENTITIES["races"].clashes(store["races"], {"track_id": older})
        blocked = older.join(
            conflicts.selectExpr("track_id AS survivor_id"), "survivor_id", "semi"
        )
        unmerged = store.stage("tracks_kept_apart", blocked.select(*older.columns))
        merged = store.stage(
            "folded_tracks", older.join(unmerged, "track_id", "left_anti")
        )
        changed_tables = consolidate(store, "tracks", merged)
    result_counts = changed_tables["race_results"].groupBy("race_id").count()
    return (
        changed_tables["races"]
        .join(result_counts, "race_id", "left")
        .selectExpr(
            *("race_id", "season_id", "track_id", "race_day", "rows_merged"),
            "nvl(count, 0) AS result_count",
        )
    )


def consolidate(
    store: TableStore, table: str, survivors: DataFrame
) -> dict[str, DataFrame]:
    """Stage a deduplicated table, remapping and deduplicating all of its dependent tables.

    ``survivors`` maps each duplicate's key to its final survivor's key. Returns the changed
    tables by name.
    """
    return merge_duplicates_cascade(
        store, key_graph(store), table, survivors, IDENTITIES
    )


def duplicate_driver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the results of duplicate drivers and their survivors for review before a repair.

    Sorted by survivor, then by race id descending. ``held_times`` above 1 marks the results that
    the repair would merge.
    """
    tables = TableStore(spark, data_dir)
    chains = resolve_chains(tables["drivers"], "driver_id", "duplicate_of")
    affected_drivers = chains.where("status = 'merged'").selectExpr(
        "survivor_id", "explode(array(driver_id, survivor_id)) AS driver_id"
    )
    results = materialize(
        tables["race_results"].join(affected_drivers.distinct(), "driver_id")
    )
    car_key = ["survivor_id", "race_id", "team_id", "car_number"]
    result_counts = results.groupBy(*car_key).agg(F.expr("count(*) AS held_times"))
    return (
        join_summary(results, result_counts, car_key)
        .select(
            *car_key,
            "race_results_id",
            "driver_id",
            "quali_position",
            *PLACES,
            "held_times",
        )
        .orderBy("survivor_id", F.desc("race_id"), "race_results_id")
    )


def duplicate_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting values among duplicate results before a repair resolves them."""
    results = TableStore(spark, data_dir)["race_results"]
    return find_conflicting_values(
        results, TEAM_RACE_CAR.columns, "race_results_id", [*PLACES, *COUNTED_MEASURES]
    )


def preview_merged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging results with the same car and positions, taking each measure's maximum.

    Null measures are filled with defaults for display. A repair leaves them null, since zeros
    would distort averages.
    """
    results = TableStore(spark, data_dir)["race_results"]
    group_keys = ["driver_id", "team_id", "race_id", *PLACES, "car_number"]
    merged = results.groupBy(*group_keys).agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"int(nvl(max({name}), 0)) AS {name}") for name in COUNTED_MEASURES),
        F.expr(f"nvl(max(fastest_lap_time), '{NO_LAP_TIME}') AS fastest_lap_time"),
    )
    return merged.orderBy(
        "race_id", *(name for name in group_keys if name != "race_id")
    )
