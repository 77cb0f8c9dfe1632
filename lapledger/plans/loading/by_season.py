"""Load source results into a results table partitioned by season."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.operators.duplicates import get_latest_versions
from lapledger.operators.keys import get_max_key
from lapledger.plans import seasons
from lapledger.plans.common import archived_keys, current_source_results
from lapledger.plans.merging.results import (
    DRIVER_RACE_KEY,
    merge_offers,
    prepare_incoming_results,
)
from lapledger.plans.merging.staging import read_with_evolved_schema
from lapledger.plans.reports.totals import average_starts
from lapledger.plans.seasons import RESULTS, PartitionedWrite
from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import COMPRESSION_OPTIONS, materialize
from lapledger.sources.store import TableStore, publishing

QUARANTINE_TABLE = "race_results_quarantine"

_TOTAL_EXPRS = (
    "count(*) AS stored_rows",
    "count(finish_position) AS classified",
    "nvl(sum(completed_laps), 0) AS total_laps",
)
_ACTIONS = ("updated", "inserted")


def load_results_by_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_since: date = date(2019, 1, 1),
) -> DataFrame:
    """Partition results by season, then merge the backlog followed by the latest race.

    Returns a journal with one row per load and season partition, holding the update and insert
    counts and the season's totals after the load. The second load reads and writes one partition.
    Also writes ``avg_start_by_track`` and ``load_violations`` (load 0 is the initial partitioning).
    """
    with publishing(spark, data_dir, out_dir) as store:
        read_with_evolved_schema(store, RESULTS.name)
        incoming = materialize(
            prepare_incoming_results(store, current_source_results(store)),
            COMPRESSION_OPTIONS,
        )
        is_latest_race = F.col("race_id").eqNullSafe(
            _latest_affected_race(store, incoming)
        )
        is_latest_race &= F.isnotnull("race_id")

        initial_load = seasons.partition_by_season(store)
        backlog_load, backlog_rejected = merge_into_seasons(
            store, incoming.where(~is_latest_race)
        )
        backlog_totals = _season_totals(RESULTS.read_filed(store))
        latest_load, latest_rejected = merge_into_seasons(
            store, incoming.where(is_latest_race)
        )

        backlog_entries = materialize(
            _build_journal_entries(1, backlog_totals, backlog_load)
        )
        latest_entries = _build_journal_entries(
            2, _season_totals(latest_load.rows), latest_load
        )
        unchanged_entries = backlog_entries.join(
            latest_entries, "season", "left_anti"
        ).withColumns({"load_number": F.lit(2), **dict.fromkeys(_ACTIONS, F.lit(0))})
        journal, *_ = store.stage_all(
            {
                "season_journal": union_all(
                    [backlog_entries, latest_entries, unchanged_entries]
                ).drop("season"),
                QUARANTINE_TABLE: backlog_rejected.union(latest_rejected),
                "load_violations": _violation_counts(
                    spark, {0: initial_load, 1: backlog_load, 2: latest_load}
                ),
                "avg_start_by_track": average_starts(store, report_since),
            }
        )
        return journal


def merge_one_race(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    src_race_id: int | None = None,
) -> DataFrame:
    """Upsert one source race and return its season's rows with their merge actions.

    Defaults to the highest mapped source race id. The first run partitions the results in
    ``out_dir`` by season; later runs read and write only the race's partition. The race's results
    match those produced by :func:`merge_results`.
    """
    with publishing(spark, data_dir, out_dir) as store:
        if src_race_id is None:
            src_race_id = get_max_key(store["races"], "temp_race_id")
        # A correction may move a result to another race, so consider all of its versions.
        source_results = store["src_results"]
        in_race = F.col("src_race_id") == src_race_id
        result_ids = materialize(
            source_results.where(in_race).select("result_id").distinct()
        )
        versions = source_results.join(result_ids, "result_id", "left_semi")
        current = get_latest_versions(versions, "result_id", "published_at").where(
            in_race
        )

        read_with_evolved_schema(store, RESULTS.name)
        initial_load = seasons.partition_by_season(store)
        race_load, rejected = merge_into_seasons(
            store, materialize(prepare_incoming_results(store, current))
        )
        violations = _violation_counts(spark, {0: initial_load, 1: race_load})
        store.stage_all({QUARANTINE_TABLE: rejected, "load_violations": violations})
        return race_load.rows.drop("season")


def merge_into_seasons(
    store: TableStore, incoming: DataFrame
) -> tuple[PartitionedWrite, DataFrame]:
    """Upsert materialized rows into their season partitions; return the write and rejected rows.

    A result only matches within its race, so other partitions cannot affect the merge.
    """
    race_ids = incoming.where("reason IS NULL").select("race_id").distinct()
    parts = RESULTS.parts(
        store, seasons.distinct_seasons(seasons.with_season(store, race_ids, "race_id"))
    )
    max_id_rows = [(store.notes.get(seasons.HIGHEST_ID, 0),)]
    used_keys = literal_rows(store.spark, max_id_rows, "race_results_id long")
    merged = merge_offers(
        store.read_parts(RESULTS.name, parts),
        incoming,
        on=DRIVER_RACE_KEY,
        used_keys=union_all([used_keys, *archived_keys(store, RESULTS.name)]),
        offers_are_stored=True,
    )
    return (
        seasons.overwrite_season_partitions(store, parts, merged.rows),
        merged.refused,
    )


def _latest_affected_race(store: TableStore, incoming: DataFrame) -> int | None:
    """Return the id of the latest race with a valid, unambiguous incoming row to merge."""
    key_counts = incoming.where("reason IS NULL").groupBy(*DRIVER_RACE_KEY).count()
    duplicate_keys = materialize(key_counts.where("count > 1"))
    matched = store[RESULTS.name].join(duplicate_keys, [*DRIVER_RACE_KEY], "left_semi")
    ambiguous = matched.select(*DRIVER_RACE_KEY).distinct()
    race_ids = (
        key_counts.join(ambiguous, [*DRIVER_RACE_KEY], "left_anti")
        .select("race_id")
        .distinct()
    )
    races = store["races"].join(race_ids, "race_id", "left_semi")
    return races.selectExpr("max(struct(race_day, race_id)).race_id").first()[0]


def _season_totals(results: DataFrame) -> DataFrame:
    return results.groupBy("season").agg(*map(F.expr, _TOTAL_EXPRS))


def _build_journal_entries(
    load_number: int, totals: DataFrame, load: PartitionedWrite
) -> DataFrame:
    action_counts = (
        F.expr(f"count_if(action = '{name}') AS {name}") for name in _ACTIONS
    )
    return totals.join(
        load.rows.groupBy("season").agg(*action_counts), "season", "left"
    ).selectExpr(
        f"{load_number} AS load_number",
        "try_cast(season AS bigint) AS season_id",
        *(f"nvl({name}, 0) AS {name}" for name in _ACTIONS),
        *totals.columns,
    )


def _violation_counts(
    spark: SparkSession, loads: Mapping[int, PartitionedWrite | None]
) -> DataFrame:
    counts = [
        (load_number, rule.kind, rule.column, violation_count)
        for load_number, load in loads.items()
        if load
        for rule, violation_count in load.violations.items()
    ]
    schema = "load_number int, rule_type string, rule_columns string, violations long"
    return literal_rows(spark, counts, schema).coalesce(1)
