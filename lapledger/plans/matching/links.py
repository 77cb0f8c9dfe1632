"""Record linkage for manually entered rows: propose missing source ids and drivers' teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import normalise_name, full_name, name_key
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.pairs import join_via_bridge
from lapledger.operators.similarity import similar_names, join_within_one_edit
from lapledger.plans.common import (
    DRIVER_CROSSWALK,
    RACE_CROSSWALK,
    current_source_results,
)
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore


def approx_name_links(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match drivers without a source id to source drivers by name.

    Similarity is the exact fraction of trigrams that two names share, ignoring case.
    Returns every pair at or above ``threshold``.
    """
    tables = TableStore(spark, data_dir)
    unlinked_df = (
        tables["drivers"]
        .where("temp_driver_id IS NULL")
        .select("driver_id", F.lower(F.trim("driver_full_name")).alias("a"))
        .where("a != ''")
    )
    source_df = (
        tables["src_drivers"]
        .select(
            "src_driver_id",
            F.lower(F.trim(full_name("forename", "surname"))).alias("b"),
        )
        .where("b != ''")
        .distinct()
    )
    matches_df = similar_names(
        unlinked_df.select("a").distinct(), source_df.select("b").distinct(), threshold
    )
    return join_via_bridge(unlinked_df, matches_df, source_df).select(
        "driver_id", "src_driver_id", "similarity"
    )


def infer_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a constructor for each unlinked team, based on results rather than names.

    Each source result with the same driver and race as one of the team's results counts as a
    vote for its constructor. The constructor with the most votes wins; ties go to the lowest id.
    """
    return propose_constructors(TableStore(spark, data_dir))


def propose_constructors(tables: TableProvider) -> DataFrame:
    """Return unlinked teams with ``proposed_constructor_id``, ``votes`` and ``total_votes``."""
    unlinked_df = (
        tables["teams"].where("constructor_id IS NULL").select("team_id", "team_name")
    )
    join_keys = ["src_race_id", "src_driver_id"]
    entries_df = (
        tables["race_results"]
        .join(unlinked_df, "team_id", "left_semi")
        .join(RACE_CROSSWALK.pairs(tables), "race_id")
        .join(DRIVER_CROSSWALK.pairs(tables), "driver_id")
        .select("team_id", *join_keys)
        .distinct()
    )
    votes_df = (
        current_source_results(tables)
        .dropna(subset="constructor_id")
        .groupBy(*join_keys, "constructor_id")
        .count()
        .join(entries_df, join_keys)
        .groupBy("team_id", "constructor_id")
        .agg(F.expr("sum(count) AS count"))
    )
    proposals_df = votes_df.groupBy("team_id").agg(
        F.expr(
            "min_by(constructor_id, struct(-count, constructor_id)) AS proposed_constructor_id"
        ),
        F.expr("max(count) AS votes"),
        F.expr("sum(count) AS total_votes"),
    )
    return unlinked_df.join(proposals_df, "team_id", "left").fillna(
        0, ["votes", "total_votes"]
    )


def infer_track_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tracks without a circuit id to circuits whose short name is within edit distance 1.

    Case, accents and extra spaces do not count as ``edits``. Correct these names before merging
    tracks, or each of the matching circuits is inserted as a duplicate track.
    """
    return propose_circuits(TableStore(spark, data_dir))


def propose_circuits(tables: TableProvider) -> DataFrame:
    """Return candidate circuits for unlinked tracks, with the edit distance in ``edits``."""
    unlinked_df = (
        tables["tracks"]
        .where("temp_circuit_id IS NULL")
        .select("track_id", "track_name")
    )
    circuits_df = tables["src_circuits"].select("circuit_id", "circuit_ref").distinct()
    target_df, source_df = run_concurrently(
        circuits_df.sparkSession,
        lambda: materialize(
            unlinked_df.withColumn("a", normalise_name("track_name"))
        ).where("a != ''"),
        lambda: materialize(
            circuits_df.withColumn("b", normalise_name("circuit_ref"))
        ).where("b != ''"),
    )
    matches_df = join_within_one_edit(
        target_df.select("a").distinct(), source_df.select("b").distinct()
    )
    return join_via_bridge(target_df, matches_df, source_df).selectExpr(
        "track_id", "track_name", "circuit_id", "circuit_ref", "int(a != b) AS edits"
    )


def infer_driver_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's most frequent team on the manually entered race sheets.

    Names are compared as in the merges, and ties go to the lowest id. A ``team_count`` above 1
    indicates that the driver is listed with multiple teams.
    """
    tables = TableStore(spark, data_dir)
    driver_key = name_key("driver_full_name").alias("driver")
    sheet_counts_df = (
        tables["race_sheets"]
        .groupBy(driver_key, name_key("team_assoc").alias("team"))
        .agg(F.expr("count(DISTINCT sheet_id) AS n"))
    )
    teams_by_name = tables["teams"].groupBy(name_key("team_name").alias("team"))
    matched_df = join_summary(
        sheet_counts_df,
        teams_by_name.agg(F.expr("min(team_id) AS team_id")),
        ["team"],
        "inner",
    )
    top_team_df = matched_df.groupBy("driver").agg(
        F.expr("min_by(team_id, struct(-n, team_id)) AS team_id"),
        F.expr("max(n) AS sheets"),
        F.expr("count(*) AS team_count"),
    )
    drivers_df = tables["drivers"].select("driver_id", "driver_full_name", driver_key)
    return (
        join_summary(drivers_df, top_team_df, ["driver"])
        .drop("driver")
        .fillna(0, ["sheets", "team_count"])
    )
