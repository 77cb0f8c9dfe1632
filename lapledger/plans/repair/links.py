"""Apply unambiguous matches proposed by the matching jobs.

Upserts match by name, so they insert a duplicate when a manually entered name differs from the
source. These jobs link such rows to the source. Ambiguous matches are left for manual review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary
from lapledger.operators.mutations import update_where
from lapledger.plans.matching.links import propose_circuits, propose_constructors
from lapledger.plans.matching.variants import identity_clusters
from lapledger.rules import MAX_TEXT_LENGTH
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing


def link_teams_by_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each unlinked team to the source constructor that most of its results match.

    Returns every team with an ``action``: 'linked'; 'contested' if another team is linked or
    matched to that constructor, as a shared id would duplicate results; 'undecided' if there is
    no absolute majority; or 'kept' if it was already linked.
    """
    with publishing(spark, data_dir, out_dir) as store:
        majority_votes = propose_constructors(store).where("2 * votes > total_votes")
        proposals = majority_votes.selectExpr(
            "team_id", "proposed_constructor_id AS proposed_id"
        )
        teams = store["teams"].join(materialize(proposals), "team_id", "left")
        linked = _accept_links(teams, "constructor_id")
        schema = store.schema("teams")
        return store.stage("teams", linked.select(*schema.names, "action"), schema)


def link_tracks_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each unlinked track with the id and name of its only fuzzy-matched circuit.

    Uses the same actions as :func:`link_teams_by_results`. A track stays 'undecided' if several
    circuits match, or if the new name is too long or already used by another track.
    """
    with publishing(spark, data_dir, out_dir) as store:
        tracks = store["tracks"]
        proposals = _usable_circuits(propose_circuits(store), tracks)
        with_proposals = tracks.join(materialize(proposals), "track_id", "left")
        linked = _accept_links(with_proposals, "temp_circuit_id")
        renamed = update_where(
            linked.withColumn("old_name", F.col("track_name")),
            F.expr("action = 'linked'"),
            {"track_name": F.col("circuit_ref")},
        )
        schema = store.schema("tracks")
        staged = store.stage(
            "tracks", renamed.select(*schema.names, "old_name", "action"), schema
        )
    return staged.select(
        "track_id", "old_name", "track_name", "temp_circuit_id", "action"
    )


def _usable_circuits(candidate_pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return tracks that match exactly one circuit, provided its name is valid and available."""
    matches = candidate_pairs.groupBy("track_id").agg(
        F.expr("count(*) AS circuits"),
        F.expr("min(circuit_id) AS proposed_id"),
        F.expr("min(circuit_ref) AS circuit_ref"),
    )
    name_counts = tracks.groupBy(name_key("track_name").alias("name")).agg(
        F.expr("count(*) AS bearers"), F.expr("min(track_id) AS bearer_id")
    )
    return (
        join_summary(
            matches.withColumn("name", name_key("circuit_ref")), name_counts, ["name"]
        )
        .where(f"circuits = 1 AND length(circuit_ref) <= {MAX_TEXT_LENGTH}")
        .where("bearers IS NULL OR (bearers = 1 AND bearer_id = track_id)")
        .select("track_id", "proposed_id", "circuit_ref")
    )


def _accept_links(df: DataFrame, link_col: str) -> DataFrame:
    """Fill a null ``link_col`` with ``proposed_id`` unless another row has or proposes that id."""
    candidates = df.withColumn("claim", F.coalesce(link_col, "proposed_id"))
    id_counts = candidates.dropna(subset="claim").groupBy("claim").count()
    action = f"""
        CASE WHEN {link_col} IS NOT NULL THEN 'kept'
             WHEN proposed_id IS NULL THEN 'undecided'
             WHEN count > 1 THEN 'contested'
             ELSE 'linked' END"""
    classified = join_summary(candidates, id_counts, ["claim"]).withColumn(
        "action", F.expr(action)
    )
    return update_where(
        classified, F.expr("action = 'linked'"), {link_col: F.col("proposed_id")}
    )


def note_duplicate_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark duplicate drivers missed in manual review so the next driver repair merges them.

    A driver with no source id or ``duplicate_of`` is marked as a duplicate of their cluster's
    survivor if the cluster has exactly one source id. To prevent cycles, the survivor must not be
    marked as a duplicate. Returns every driver's ``duplicate_of`` with an ``is_new`` flag.
    """
    with publishing(spark, data_dir, out_dir) as store:
        drivers = store["drivers"]
        unmarked = drivers.where("duplicate_of IS NULL").selectExpr(
            "driver_id AS survivor_id"
        )
        survivors = (
            identity_clusters(drivers)
            .where("source_ids = 1 AND driver_id != survivor_id")
            .join(unmarked, "survivor_id")
            .select("driver_id", "survivor_id")
        )
        is_new = "survivor_id IS NOT NULL AND temp_driver_id IS NULL AND duplicate_of IS NULL"
        flagged = drivers.join(survivors, "driver_id", "left").withColumn(
            "is_new", F.expr(is_new)
        )
        updated = update_where(
            flagged, F.col("is_new"), {"duplicate_of": F.col("survivor_id")}
        )
        staged = store.stage(
            "drivers", updated.drop("survivor_id"), store.schema("drivers")
        )
    return staged.select("driver_id", "driver_full_name", "duplicate_of", "is_new")
