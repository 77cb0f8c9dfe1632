"""Load points-scoring entries from manually entered race sheets into race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.evolution import allow_nulls, conform_to_schema
from lapledger.operators.keys import assign_surrogate_keys
from lapledger.plans.common import reserved_keys
from lapledger.plans.merging.staging import read_with_evolved_schema
from lapledger.plans.quality.sheets import ENTRY_KEY, match_sheets, scoring_lines
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

_DRIVER_RACE_KEY = ["driver_id", "race_id"]

# A null status means the entry can be loaded, unless another has the same driver and race.
_STATUS_EXPR = """
    CASE WHEN race_id IS NULL THEN 'no_race'
         WHEN is_confirmed THEN 'confirmed'
         WHEN driver_id IS NULL OR team_id IS NULL OR race_track != track THEN 'unresolved'
         WHEN has_result THEN 'present' END AS status"""


def link_sheets_to_races(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each sheet to its race, insert missing results, and return every entry's status.

    A 'loaded' entry is inserted with only its driver, team, race and finish position, so
    ``start_position`` is made nullable. A 'confirmed' entry already matches a result. The rest go
    to ``sheet_entries_quarantine`` as 'no_race' (the sheet matches no race), 'unresolved' (a name
    lookup failed), 'present' (the driver has a result with another position) or 'ambiguous'
    (several entries share a driver and race). Sheet-to-race links are written to ``sheet_races``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        sheets_df, entries_df = match_sheets(store)
        classified_df = materialize(_with_status(store, _with_keys(store, entries_df)))
        inserts_df = assign_surrogate_keys(
            classified_df.where("status = 'loaded'"),
            "race_results_id",
            ["race_id", "place", "driver_id"],
            after=reserved_keys(store, "race_results"),
        )
        read_with_evolved_schema(store, "race_results")
        schema = allow_nulls(store.schema("race_results"), ["start_position"])
        store.adopt("race_results")
        store.declare("race_results", schema)
        results_df = inserts_df.withColumnRenamed("place", "finish_position")
        store.append("race_results", conform_to_schema(results_df, schema))
        store.stage_all(
            {
                "sheet_races": sheets_df.select("sheet_id", "race_id"),
                "sheet_entries_quarantine": classified_df.where(
                    "status NOT IN ('confirmed', 'loaded')"
                ),
            }
        )
    return classified_df.where("status != 'loaded'").unionByName(
        inserts_df, allowMissingColumns=True
    )


def _with_keys(tables: TableProvider, entries_df: DataFrame) -> DataFrame:
    """Look up ``driver_id`` and ``team_id`` by name; each is null if unmatched or ambiguous."""
    drivers = tables["drivers"].groupBy(name_key("driver_full_name").alias("driver"))
    drivers = drivers.agg(F.expr("if(count(*) = 1, min(driver_id), NULL) AS driver_id"))
    teams = tables["teams"].groupBy(name_key("team_name").alias("team"))
    teams = teams.agg(
        F.expr("min(team_id) AS lowest"), F.expr("max(team_id) AS highest")
    )
    lines_df = scoring_lines(tables["race_sheets"]).where("team != 'null'").distinct()
    entry_teams = join_summary(lines_df, teams, ["team"], "inner").groupBy(*ENTRY_KEY)
    entry_teams = entry_teams.agg(
        F.expr("if(min(lowest) = max(highest), min(lowest), NULL) AS team_id")
    )
    return join_summary(entries_df, drivers, ["driver"]).join(
        entry_teams, ENTRY_KEY, "left"
    )


def _with_status(tables: TableProvider, entries_df: DataFrame) -> DataFrame:
    races_df = tables["races"].join(tables["tracks"], "track_id")
    tracks_df = races_df.select("race_id", name_key("track_name").alias("race_track"))
    existing_df = (
        tables["race_results"]
        .selectExpr(*_DRIVER_RACE_KEY, "true AS has_result")
        .distinct()
    )
    classified_df = materialize(
        join_summary(
            join_summary(entries_df, tracks_df, ["race_id"]),
            existing_df,
            _DRIVER_RACE_KEY,
        ).selectExpr(
            *("sheet_id", "track AS track_name", "driver AS driver_full_name", "place"),
            *("race_id", "driver_id", "team_id", _STATUS_EXPR),
        )
    )
    key_counts_df = (
        classified_df.where("status IS NULL").groupBy(*_DRIVER_RACE_KEY).count()
    )
    status = F.expr("nvl(status, if(count > 1, 'ambiguous', 'loaded'))")
    return (
        join_summary(classified_df, key_counts_df, _DRIVER_RACE_KEY)
        .withColumn("status", status)
        .drop("count")
    )
