"""End-to-end pipelines for the initial warehouse build and for refreshing an existing one."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.constraints import TableProvider, enforce
from lapledger.plans.common import driver_names, team_names, track_names
from lapledger.plans.loading.first_load import create_tables
from lapledger.plans.merging.dimensions import (
    upsert_drivers,
    upsert_teams,
    upsert_tracks,
)
from lapledger.plans.merging.races import upsert_races
from lapledger.plans.merging.results import upsert_results
from lapledger.plans.quality.checks import missing_parents
from lapledger.plans.repair.duplicates import consolidate_drivers
from lapledger.rules import FOREIGN_KEYS, PRIMARY_KEYS
from lapledger.schemas import WAREHOUSE_SCHEMAS
from lapledger.session import run_concurrently
from lapledger.sources.scratch import new_output_folder
from lapledger.sources.store import TableStore, open_output, publishing

log = logging.getLogger(__name__)

REFRESH_STAGES = {
    "merge_tracks": upsert_tracks,
    "merge_drivers": upsert_drivers,
    "merge_teams": upsert_teams,
    "merge_races": upsert_races,
    "merge_results": upsert_results,
    "repair_duplicate_drivers": consolidate_drivers,
}

# Stage execution order. Chains within a phase share no tables, so they run concurrently.
_PHASES = (
    [("merge_tracks", "merge_races"), ("merge_drivers",), ("merge_teams",)],
    [("merge_results", "repair_duplicate_drivers")],
)


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the race sheets, seasons and source tables, and report points.

    Each merge first adds any missing crosswalk and measure columns to its table. Nothing is
    published unless all primary and foreign key checks pass. Returns starts and points per
    driver and team, scored using the warehouse's ``positions`` table.
    """
    with publishing(spark, data_dir, out_dir) as store:
        seasons_df = store["seasons"]
        create_tables(store)
        store.append("seasons", seasons_df)
        merge_stages = REFRESH_STAGES.keys() - {"repair_duplicate_drivers"}
        _run_in_phases(spark, merge_stages, lambda stage: REFRESH_STAGES[stage](store))
        enforce(
            store,
            {
                t: [*PRIMARY_KEYS[t], *FOREIGN_KEYS.get(t, [])]
                for t in WAREHOUSE_SCHEMAS
            },
        )
    return _points_by_source_key(TableStore(spark, store.folder.uri))


def _points_by_source_key(tables: TableProvider) -> DataFrame:
    points_df = tables["positions"].withColumnRenamed("position_id", "finish_position")
    totals_df = (
        tables["race_results"]
        .join(points_df, "finish_position", "left")
        .groupBy("driver_id", "team_id")
        .agg(
            F.expr("count(*) AS starts"),
            F.expr("nvl(sum(finish_points_award), 0) AS total"),
        )
    )
    enriched_df = totals_df.join(tables["drivers"], "driver_id").join(
        tables["teams"], "team_id"
    )
    return enriched_df.select(
        "temp_driver_id",
        "constructor_id",
        "driver_full_name",
        "team_name",
        "starts",
        "total",
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: str | None = None,
) -> DataFrame:
    """Merge the source, deduplicate drivers, and return the published results, denormalized.

    A run that fails or ends early at ``stop_after`` publishes nothing. The next run on the same
    output directory resumes from its completed stages.
    """
    out_dir = out_dir or new_output_folder(spark)
    run_refresh(spark, data_dir, out_dir, stop_after=stop_after)
    return _results_by_name(TableStore(spark, out_dir))


def run_refresh(
    spark: SparkSession, data_dir: str, out_dir: str, *, stop_after: str | None = None
) -> list[str]:
    """Run the pending refresh stages and return their names.

    Each completed stage is checkpointed with its output and quarantine tables. Readers see the
    previous warehouse until the last stage completes and the primary key checks pass. Orphaned
    rows do not fail the load; their keys are reported in ``missing_parents``.
    """
    if stop_after not in (None, *REFRESH_STAGES):
        raise ValueError(f"No such stage: {stop_after}")
    store = open_output(spark, data_dir, out_dir)
    job_name = f"refresh from {store.input_dir}"
    completed = store.resume(job_name)
    stages = list(REFRESH_STAGES)
    requested = stages[: stages.index(stop_after) + 1] if stop_after else stages
    pending = [stage for stage in requested if stage not in completed]
    checkpoint_lock = Lock()

    def run_and_checkpoint(stage: str) -> None:
        # Isolate each stage in a draft so checkpoints exclude partial output of concurrent stages.
        draft = store.draft()
        REFRESH_STAGES[stage](draft)
        with checkpoint_lock:
            store.accept(draft)
            completed.append(stage)
            store.save_progress(job_name, completed)

    _run_in_phases(spark, pending, run_and_checkpoint)
    if stop_after:
        return pending

    run_concurrently(
        spark,
        partial(enforce, store, PRIMARY_KEYS),
        partial(store.stage, "missing_parents", missing_parents(store, FOREIGN_KEYS)),
        partial(store.adopt, "seasons"),
    )
    store.publish()
    return pending


def _run_in_phases(
    spark: SparkSession, pending: Collection[str], run_stage: Callable[[str], object]
) -> None:
    def run_chain(chain: Sequence[str]) -> None:
        for stage in chain:
            if stage in pending:
                log.info("Running %s", stage)
                run_stage(stage)

    for chains in _PHASES:
        run_concurrently(spark, *(partial(run_chain, chain) for chain in chains))


def _results_by_name(tables: TableProvider) -> DataFrame:
    results_df = tables["race_results"]
    races_df = (
        tables["races"]
        .join(tables["seasons"], "season_id", "left")
        .join(track_names(tables), "track_id", "left")
    )
    # Races exceed the broadcast threshold first, so join them before name columns widen the rows.
    enriched_df = (
        results_df.join(races_df, "race_id", "left")
        .join(driver_names(tables), "driver_id", "left")
        .join(team_names(tables), "team_id", "left")
    )
    value_cols = [name for name in results_df.columns if not name.endswith("_id")]
    return enriched_df.select(
        "driver_full_name",
        "team_name",
        "calendar_year",
        "track_name",
        "race_day",
        *value_cols,
    )
