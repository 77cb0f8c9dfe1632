"""Shared job helpers: crosswalks and joins between results and the race calendar."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.operators.constraints import PrimaryKey, Rule, TableProvider
from lapledger.operators.duplicates import (
    get_latest_versions,
    split_duplicate_candidates,
)
from lapledger.operators.references import KeyGraph
from lapledger.operators.salting import sample_keys, look_up
from lapledger.rules import KEY_RULES, MIGRATED_KEY_RULES, value_rules
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore

# Name prefix for archive tables.
ARCHIVE_PREFIX = "archive_"


@dataclass(frozen=True)
class Crosswalk:
    """Mapping from a source id in a result to a warehouse key.

    ``link`` is the column of ``table`` that holds the source id. Its values may be null,
    duplicated or missing from the source.
    """

    name: str
    table: str
    local_key: str
    link: str
    source_key: str

    def pairs(self, tables: TableProvider) -> DataFrame:
        """Return the local key and source key of every row in the table."""
        return tables[self.table].selectExpr(
            self.local_key, f"{self.link} AS {self.source_key}"
        )

    def matches(self, tables: TableProvider, count_column: str) -> DataFrame:
        """Return the match count per source key, and the local key if the match is unique."""
        key_pairs = self.pairs(tables).dropna(subset=self.source_key)
        return key_pairs.groupBy(self.source_key).agg(
            F.expr(f"count(*) AS {count_column}"),
            F.expr(
                f"if(count(*) = 1, max({self.local_key}), NULL) AS {self.local_key}"
            ),
        )


DRIVER_CROSSWALK = Crosswalk(
    "driver", "drivers", "driver_id", "temp_driver_id", "src_driver_id"
)
TEAM_CROSSWALK = Crosswalk(
    "team", "teams", "team_id", "constructor_id", "constructor_id"
)
RACE_CROSSWALK = Crosswalk("race", "races", "race_id", "temp_race_id", "src_race_id")
CROSSWALKS = (DRIVER_CROSSWALK, TEAM_CROSSWALK, RACE_CROSSWALK)


def current_source_results(tables: TableProvider) -> DataFrame:
    """Deduplicate source results to their latest version, shuffling only duplicate candidates."""
    candidates, unique_rows = split_duplicate_candidates(
        tables["src_results"], ["result_id"]
    )
    return unique_rows.union(
        get_latest_versions(candidates, "result_id", "published_at")
    )


def with_local_keys(source_results: DataFrame, tables: TableProvider) -> DataFrame:
    """Add driver, team and race keys, producing one row per combination of matches.

    ``unmapped`` names the first crosswalk with no match, and is null if all three match.
    """
    joined = _join_crosswalks(source_results, tables, CROSSWALKS, "left")
    cases = " ".join(f"WHEN {c.local_key} IS NULL THEN '{c.name}'" for c in CROSSWALKS)
    return joined.selectExpr("*", f"CASE {cases} END AS unmapped")


def _join_crosswalks(
    df: DataFrame, tables: TableProvider, crosswalks: Sequence[Crosswalk], how: str
) -> DataFrame:
    """Join each crosswalk, sampling ``src_results`` for hot keys as it is cheaper than ``df``."""
    sample = sample_keys(tables["src_results"])
    for crosswalk in crosswalks:
        key_pairs = crosswalk.pairs(tables)
        df = look_up(
            df,
            key_pairs,
            crosswalk.source_key,
            how,
            spread_by="result_id",
            sample=sample,
        )
    return df


def is_migrated(store: TableStore) -> bool:
    """Return whether tracks and races have been replaced by tables that use the source's keys."""
    return store.can_read("race_information") and not store.can_read("races")


def key_rules(store: TableStore) -> Mapping[str, Sequence[Rule]]:
    """Return the unique and foreign key constraints declared for this warehouse's tables."""
    return MIGRATED_KEY_RULES if is_migrated(store) else KEY_RULES


def active_rules(store: TableStore, table: str) -> list[Rule]:
    """Return the rules for a table's current schema, skipping keys with a missing column."""
    schema = store.schema(table)
    keys = [PrimaryKey(schema.names[0]), *key_rules(store).get(table, [])]
    return [
        rule for rule in keys if set(rule.columns) <= set(schema.names)
    ] + value_rules(schema)


def key_graph(store: TableStore) -> KeyGraph:
    """Build the foreign key graph of the existing warehouse tables."""
    rules = key_rules(store)
    return KeyGraph.of({t: store.schema(t) for t in rules if store.can_read(t)}, rules)


def reserved_keys(store: TableStore, table: str) -> DataFrame:
    """Return the keys in a table and its archive, plus all foreign key values referencing it.

    A new row must not reuse an archived key or a key that orphaned rows still reference.
    """
    key = store.schema(table).names[0]
    foreign_keys = (
        store[r.child].select(r.column) for r in key_graph(store).into(table)
    )
    primary_keys = store[table].select(key), *archived_keys(store, table)
    return union_all(keys.toDF(key) for keys in (*primary_keys, *foreign_keys))


def archived_keys(store: TableStore, table: str) -> list[DataFrame]:
    """Return the table's archived keys as a one-element list, or an empty list if no archive."""
    key = store.schema(table).names[0]
    archive_table = ARCHIVE_PREFIX + table
    return [store[archive_table].select(key)] if store.can_read(archive_table) else []


def with_calendar_tables(store: TableStore) -> TableProvider:
    """Return the warehouse tables, with compatibility views for tracks and races if migrated."""
    if not is_migrated(store):
        return store
    column_renames = {"short_name": "track_name", "country": "country_location"}
    compat_views = {
        "tracks": store["track_information"].withColumnsRenamed(column_renames),
        "races": store["race_information"].selectExpr("*", "race_id AS temp_race_id"),
    }
    return ChainMap(compat_views, store)


def race_calendar(tables: TableProvider) -> DataFrame:
    """Inner join races to seasons to add ``calendar_year``."""
    return tables["races"].join(tables["seasons"], "season_id")


def race_calendar_with_tracks(tables: TableProvider) -> DataFrame:
    """Inner join races to seasons and tracks."""
    return race_calendar(tables).join(tables["tracks"], "track_id")


def race_lookup(tables: TableProvider, *columns: str) -> DataFrame:
    """Materialize a lookup of ``race_id`` and the given race, season and track columns.

    Results then need one join instead of three. Spark overestimates the size of a join, so
    without materializing it would shuffle or even broadcast the results rather than the races.
    """
    return materialize(race_calendar_with_tracks(tables).select("race_id", *columns))


def build_audit_results(
    tables: TableProvider,
    race_id: int | None = None,
    details: Sequence[str] = ("track_name",),
) -> DataFrame:
    """Return the current source results for one race or all, with both source and local keys.

    ``details`` lists the race and track columns to include after the season columns.
    """
    races = race_lookup(tables, "temp_race_id", "season_id", "calendar_year", *details)
    if race_id is not None:
        races = races.where(F.col("race_id") == race_id)
    race_mapping = races.withColumnRenamed("temp_race_id", "src_race_id")
    results = current_source_results(tables).join(race_mapping, "src_race_id")
    return _join_crosswalks(
        results, tables, (DRIVER_CROSSWALK, TEAM_CROSSWALK), "inner"
    ).select(
        "result_id",
        "src_race_id",
        "race_id",
        "src_driver_id",
        "driver_id",
        "constructor_id",
        "team_id",
        "car_number",
        "grid",
        "finish_position",
        "position_order",
        "laps",
        "race_ms",
        "fastest_lap",
        "fastest_lap_time",
        "fastest_lap_speed",
        "season_id",
        "calendar_year",
        *details,
    )


def results_by_year(tables: TableProvider) -> DataFrame:
    """Inner join results to races and seasons to add ``calendar_year``."""
    results_with_races = tables["race_results"].join(tables["races"], "race_id")
    return results_with_races.join(tables["seasons"], "season_id")


def dated_races(tables: TableProvider) -> DataFrame:
    """Return races with a non-null ``race_day``, which can be ordered chronologically."""
    return tables["races"].where("race_day IS NOT NULL")


def driver_names(tables: TableProvider) -> DataFrame:
    """Return the id and name of every driver."""
    return tables["drivers"].select("driver_id", "driver_full_name")


def team_names(tables: TableProvider) -> DataFrame:
    """Return the id and name of every team."""
    return tables["teams"].select("team_id", "team_name")


def track_names(tables: TableProvider) -> DataFrame:
    """Return the id and short name of every track."""
    return tables["tracks"].select("track_id", "track_name")
