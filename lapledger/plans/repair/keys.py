"""Rekey warehouse tables. Old and new key ranges overlap, so each key is remapped exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.functions.text import name_key
from lapledger.operators.cascades import carry_new_keys
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider, require_unique
from lapledger.operators.keys import assign_surrogate_keys, get_max_key
from lapledger.operators.mutations import remap_key, update_from
from lapledger.operators.ordering import number_rows
from lapledger.operators.salting import sample_keys
from lapledger.plans.common import (
    CROSSWALKS,
    current_source_results,
    key_graph,
    team_names,
    track_names,
)
from lapledger.schemas import get_key_column
from lapledger.session import run_concurrently
from lapledger.sources.store import TableStore, publishing


def assign_result_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to source results in race and finishing order.

    Numbering starts after the maximum stored key.
    """
    tables = TableStore(spark, data_dir)
    sort_keys = ["src_race_id", "position_order", "result_id"]
    keyed = assign_surrogate_keys(
        current_source_results(tables).select(*sort_keys),
        "race_results_id",
        [F.asc_nulls_last(name) for name in sort_keys],
        after=tables["race_results"],
    )
    return keyed.select("result_id", "race_results_id")


@dataclass(frozen=True)
class RekeyedTable:
    """A copy of a table keyed by the source key, which is the first ``required`` column."""

    name: str
    rows: Callable[[TableProvider], DataFrame]
    required: Sequence[str]

    def judged(self, tables: TableProvider) -> DataFrame:
        """Add a ``status``: 'loaded' if required columns are non-null and the new key is unique."""
        df, key = self.rows(tables), self.required[0]
        duplicate_keys = (
            df.dropna(subset=self.required).groupBy(key).count().where("count > 1")
        )
        has_nulls = " OR ".join(f"{name} IS NULL" for name in self.required)
        return join_summary(df, duplicate_keys, [key]).selectExpr(
            *df.columns,
            f"CASE WHEN {has_nulls} THEN 'missing_value' WHEN count > 1 THEN 'repeated_key'"
            " ELSE 'loaded' END AS status",
        )

    def stage(self, store: TableStore, validated: DataFrame) -> DataFrame:
        """Stage the 'loaded' rows as the table, quarantine the rest, and return all rows."""
        schema = StructType()
        for field in validated.drop(f"old_{self.required[0]}", "status").schema:
            schema.add(
                field.name, field.dataType, nullable=field.name not in self.required
            )
        is_loaded = F.expr("status = 'loaded'")
        quarantine = f"{self.name}_quarantine"
        return store.stage_split(
            self.name, validated, schema, keep=is_loaded, others=quarantine
        )


def _tracks_by_circuit(tables: TableProvider) -> DataFrame:
    return tables["tracks"].selectExpr(
        "track_id AS old_track_id",
        "temp_circuit_id AS track_id",
        "track_name AS short_name",
        "full_track_name AS track_full_name",
        "city_location AS city",
        "country_location AS country",
        "altitude",
    )


def _races_by_source_key(tables: TableProvider) -> DataFrame:
    circuits = tables["tracks"].select("track_id", "temp_circuit_id")
    return remap_key(
        tables["races"], "track_id", circuits, spread_by="race_id"
    ).selectExpr(
        "race_id AS old_race_id",
        "temp_race_id AS race_id",
        "season_id",
        "track_id",
        "race_day",
        "race_start_time",
    )


TRACK_INFORMATION = RekeyedTable(
    "track_information",
    _tracks_by_circuit,
    required=["track_id", "short_name", "track_full_name", "city", "country"],
)
RACE_INFORMATION = RekeyedTable(
    "race_information",
    _races_by_source_key,
    required=["race_id", "season_id", "track_id"],
)


def rebuild_track_information(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy tracks into ``track_information``, keyed by the source circuit id.

    Returns every track with its status; those not 'loaded' are quarantined.
    """
    with publishing(spark, data_dir, out_dir) as store:
        return TRACK_INFORMATION.stage(store, TRACK_INFORMATION.judged(store))


def rebuild_race_information(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy races into ``race_information``, using the source race and circuit ids as keys.

    Returns every race with its status; those not 'loaded' are quarantined.
    """
    with publishing(spark, data_dir, out_dir) as store:
        return RACE_INFORMATION.stage(store, RACE_INFORMATION.judged(store))


def rekey_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign new keys to teams that match the source on constructor id and name.

    Writes ``rekeyed_teams``, ``team_key_map`` and ``teams_without_key``. The teams table itself
    is unchanged because results still reference the old keys.
    """
    with publishing(spark, data_dir, out_dir) as store:
        teams = store["teams"].selectExpr(
            "team_id AS old_team_id",
            "team_name",
            "nationality",
            "constructor_id AS claimed_id",
            "bigint(NULL) AS constructor_id",
        )
        source = store["src_constructors"].select(
            name_key("constructor_name").alias("name"),
            F.col("constructor_id").alias("claimed_id"),
            "constructor_id",
        )
        validated = update_from(
            teams.withColumn("name", name_key("team_name")),
            source.distinct(),
            on=["claimed_id", "name"],
            columns=["constructor_id"],
        )
        rekeyed = number_rows(validated, ["old_team_id"], "number").selectExpr(
            "old_team_id",
            "if(constructor_id IS NULL, NULL, number) AS team_id",
            "team_name",
            "nationality",
            "constructor_id",
        )
        store.stage_all(
            {
                "rekeyed_teams": rekeyed.drop("old_team_id"),
                "team_key_map": rekeyed.select("old_team_id", "team_id"),
                "teams_without_key": rekeyed.where("team_id IS NULL"),
            }
        )
        return rekeyed


def cascade_track_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey tracks by source circuit id and cascade the change to races.

    Tracks with a null or duplicate circuit id are numbered after the maximum id. Races at unknown
    tracks are quarantined in ``races_without_track_id``, as their old key could now reference the
    wrong track. Returns every race with its old and new track key.
    """
    with publishing(spark, data_dir, out_dir) as store:
        remapped = cascade_keys(store, "tracks", "temp_circuit_id", child="races")
    named = remapped.join(track_names(store), "track_id", "left")
    return named.select("race_id", "old_track_id", "track_id", "track_name")


def cascade_season_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey seasons by calendar year and cascade the change to races.

    Races can then be filtered by year without a join. Returns every race with its old and new
    season key. Races with an unknown season get a null new key and are quarantined.
    """
    with publishing(spark, data_dir, out_dir) as store:
        remapped = cascade_keys(store, "seasons", "calendar_year", child="races")
    return remapped.select("race_id", "old_season_id", "season_id")


def cascade_team_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey teams by source constructor id and cascade the change to results.

    Returns every result with its old and new team key and the team name for the new key.
    """
    with publishing(spark, data_dir, out_dir) as store:
        remapped = cascade_keys(store, "teams", "constructor_id", child="race_results")
    named = remapped.join(team_names(store), "team_id", "left")
    return named.select("race_results_id", "old_team_id", "team_id", "team_name")


def cascade_keys(
    store: TableStore, table: str, new_key: str, *, child: str
) -> DataFrame:
    """Stage a table rekeyed by its ``new_key`` column, along with the tables that reference it.

    Rows with a null or duplicate value in that column are numbered after its maximum. Returns
    all rows of ``child`` with their old and new keys; orphaned rows are quarantined.
    """
    key = get_key_column(table)
    parents = store.stage(
        table, _rekey_rows(store[table], key, new_key), store.schema(table)
    )
    children, _ = run_concurrently(
        store.spark,
        partial(
            carry_new_keys,
            store,
            key_graph(store),
            table,
            parents.select(f"old_{key}", key),
        ),
        partial(require_unique, parents, [key]),
    )
    return children[child]


def _rekey_rows(df: DataFrame, key: str, new_key: str) -> DataFrame:
    old_key = f"old_{key}"
    key_counts = df.dropna(subset=new_key).groupBy(new_key).count()
    with_counts = join_summary(
        df.withColumnRenamed(key, old_key), key_counts, [new_key]
    )
    unique_rows = with_counts.where("count = 1").withColumn(key, F.col(new_key))
    renumbered_rows = number_rows(
        with_counts.where("NOT count <=> 1"),
        [old_key],
        key,
        first=get_max_key(df, new_key) + 1,
    )
    return unique_rows.unionByName(renumbered_rows).select(*df.columns, old_key)


def remap_result_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap each result's driver, team and race foreign keys to the source keys.

    The status is 'orphan' if a parent is missing, 'unlinked' if a parent has no source key, and
    'remapped' otherwise. Remapped rows are written to ``remapped_results``; the rest keep their
    old keys in ``remapped_results_quarantine``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        results = store["race_results"]
        keys = [crosswalk.local_key for crosswalk in CROSSWALKS]
        remapped = with_old_keys = results.selectExpr(
            "*", *(f"{key} AS old_{key}" for key in keys)
        )
        for crosswalk in CROSSWALKS:
            key = crosswalk.local_key
            remapped = remap_key(
                remapped,
                key,
                crosswalk.pairs(store),
                found=f"has_{key}",
                spread_by="race_results_id",
                sample=sample_keys(results),
            )
        orphan = " OR ".join(f"NOT has_{key}" for key in keys)
        unlinked = " OR ".join(f"{key} IS NULL" for key in keys)
        status_expr = f"CASE WHEN {orphan} THEN 'orphan' WHEN {unlinked} THEN 'unlinked' ELSE 'remapped' END"
        staged = store.stage_split(
            "remapped_results",
            remapped.selectExpr(*with_old_keys.columns, f"{status_expr} AS status"),
            store.schema("race_results"),
            keep=F.expr("status = 'remapped'"),
            others="remapped_results_quarantine",
        )
        return staged.select("race_results_id", *keys, "status")
