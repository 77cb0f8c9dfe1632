"""Partition results by season so that loads and reports access only the relevant partitions.

The ``race_filing`` table maps each race to the season partition that holds its results. Readers use
this mapping instead of ``races``, so they stay correct if a race later moves to another season.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.errors import IntegrityError
from lapledger.operators.constraints import ValueRule
from lapledger.operators.observing import observe_rules
from lapledger.operators.salting import look_up
from lapledger.rules import value_rules
from lapledger.sources.partitioned import MAX_PARTITIONS, PartitionedTable
from lapledger.sources.store import TableStore

RESULTS = PartitionedTable("race_results", "season")
RACE_PARTITIONS_TABLE = "race_filing"
HIGHEST_ID = "highest_result_id"

# Default partition for results whose race does not exist.
UNKNOWN_SEASON = "unknown"


@dataclass(frozen=True)
class PartitionedWrite:
    """The written results, including ``season``, and the violation count for each value rule."""

    rows: DataFrame
    violations: dict[ValueRule, int]


def partition_by_season(store: TableStore) -> PartitionedWrite | None:
    """Update the season partitions and return what was written, or None if already up to date.

    The first run partitions all results. Later runs rewrite only data that other jobs have written
    since, and partitions containing a race whose season has changed.
    """
    recorded = store.read_or_create(
        RACE_PARTITIONS_TABLE, StructType.fromDDL("race_id long, season string")
    )
    current = store["races"].selectExpr("race_id", "string(season_id) AS season")
    joined = recorded.join(current.toDF("race_id", "now"), "race_id", "full")
    changed_races = joined.where("NOT season <=> now").fillna(UNKNOWN_SEASON, "season")
    if stale_seasons := distinct_seasons(changed_races):
        distinct_seasons(store.stage(RACE_PARTITIONS_TABLE, current))
    if RESULTS.name not in store:
        return overwrite_season_partitions(store, [], store[RESULTS.name])
    parts = RESULTS.parts(store, {None, *stale_seasons})
    return (
        overwrite_season_partitions(store, parts, store.read_parts(RESULTS.name, parts))
        if parts
        else None
    )


def overwrite_season_partitions(
    store: TableStore, parts: Collection[str], results: DataFrame
) -> PartitionedWrite:
    """Replace ``parts`` with results partitioned by season, validating values in the same pass.

    That pass also records the maximum result id, so later loads need not scan old seasons for it.
    """
    by_season = with_season(store, results, "race_results_id").hint(
        "rebalance", "season"
    )
    rules = value_rules(store.schema(RESULTS.name))
    observed = observe_rules(by_season, rules, highest=F.max("race_results_id"))
    written = RESULTS.replace(store, parts, observed.rows)
    store.notes[HIGHEST_ID] = max(
        store.notes.get(HIGHEST_ID, 0), observed.figure("highest") or 0
    )
    return PartitionedWrite(written, observed.violations)


def read_results_for_races(store: TableStore, races: DataFrame) -> DataFrame:
    """Return a superset of the results for ``races``, pruning season partitions if present."""
    if RACE_PARTITIONS_TABLE not in store:
        return store[RESULTS.name]
    return RESULTS.read_matching(
        store, with_season(store, races.select("race_id"), "race_id")
    )


def with_season(store: TableStore, df: DataFrame, id_col: str) -> DataFrame:
    """Add a ``season`` column identifying the partition that holds each race's results."""
    joined = look_up(
        df, store[RACE_PARTITIONS_TABLE], "race_id", "left", spread_by=id_col
    )
    return joined.select(
        *df.columns, F.coalesce("season", F.lit(UNKNOWN_SEASON)).alias("season")
    )


def distinct_seasons(df: DataFrame) -> set[str]:
    """Return the distinct seasons. Raises IntegrityError if they reach the partition limit."""
    seasons = {
        season for (season,) in df.select("season").distinct().take(MAX_PARTITIONS)
    }
    if len(seasons) == MAX_PARTITIONS:
        raise IntegrityError(
            f"Results cannot be stored under {MAX_PARTITIONS} seasons or more"
        )
    return seasons
