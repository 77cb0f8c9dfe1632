"""Merge the source race calendar into the warehouse.

The warehouse allows one race per season and track. When a circuit hosts several in a year, the
second is assigned to a track named '<track> #2', the third to '<track> #3', and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import TableProvider
from lapledger.operators.keys import assign_surrogate_keys, get_max_key
from lapledger.operators.merge import merge
from lapledger.operators.mutations import insert_rows, update_where
from lapledger.operators.ordering import (
    OrderedGroups,
    hot_group_condition,
    number_rows,
    sum_after,
    sum_before,
)
from lapledger.plans.common import reserved_keys, track_names
from lapledger.plans.merging.staging import stage_merged, read_with_evolved_schema
from lapledger.rules import SEASON_TRACK
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, publishing

_UNRESOLVED_REASON_EXPR = (
    "CASE WHEN track_id IS NULL THEN 'track' WHEN season_id IS NULL THEN 'season' END"
)


def merge_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a season for each source race year that lacks one, and return all seasons.

    :func:`merge_races` quarantines races until their season exists. ``source_races`` holds the
    source race count per season, which helps to spot a mistyped year.
    """
    with publishing(spark, data_dir, out_dir) as store:
        seasons = store["seasons"]
        race_counts = (
            store["src_races"]
            .dropna(subset="race_year")
            .groupBy(F.col("race_year").alias("calendar_year"))
            .agg(F.expr("count(DISTINCT src_race_id) AS source_races"))
        )
        new_years = race_counts.join(seasons, "calendar_year", "left_anti")
        used_keys = reserved_keys(store, "seasons")
        new_seasons = assign_surrogate_keys(
            new_years, "season_id", ["calendar_year"], after=used_keys
        )
        existing = seasons.join(race_counts, "calendar_year", "left").selectExpr(
            *seasons.columns, "nvl(source_races, 0) AS source_races", "'kept' AS action"
        )
        merged = insert_rows(
            existing, new_seasons.selectExpr("*", "'inserted' AS action")
        )
        return store.stage("seasons", merged, store.schema("seasons"))


def resolve_race_collisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage source races with local keys and flag those that need a new track.

    Writes ``staged_races`` and ``tracks_to_add`` without modifying races or tracks.
    """
    with publishing(spark, data_dir, out_dir) as store:
        events = _number_events(_with_local_keys(store), store).selectExpr(
            "src_race_id",
            "track_id",
            "season_id",
            "race_date",
            "event_count",
            "event_number",
            "load_track_name",
            "load_track_id IS NULL AS needs_new_track",
        )
        staged = store.stage("staged_races", events)
        store.stage("tracks_to_add", _tracks_to_add(staged.where("needs_new_track")))
        return staged


def merge_races(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert source races by season and track, and return each race with its merge action."""
    with publishing(spark, data_dir, out_dir) as store:
        return upsert_races(store)


def upsert_races(store: TableStore) -> DataFrame:
    """Stage the merged races, tracks, ``races_quarantine`` and ``orphaned_races``."""
    keyed_races = _with_local_keys(store)
    events = materialize(_number_events(keyed_races, store))
    new_tracks = _copy_tracks(
        _tracks_to_add(events.where("load_track_id IS NULL")), store
    )
    new_track_ids = new_tracks.selectExpr(
        "load_track_name", "track_id AS added_track_id"
    )
    resolved_events = events.join(new_track_ids, "load_track_name", "left").withColumn(
        "track_id", F.coalesce("load_track_id", "added_track_id")
    )
    source = union_all(
        [resolved_events, keyed_races.where("reason IS NOT NULL")]
    ).selectExpr(
        "src_race_id AS temp_race_id",
        "race_year",
        "circuit_id",
        "season_id",
        "track_id",
        "race_date AS race_day",
        "race_time AS race_start_time",
        "reason",
    )
    merged, tracks = run_concurrently(
        store.spark,
        lambda: merge(
            read_with_evolved_schema(store, "races"),
            source,
            on=SEASON_TRACK.columns,
            update=["race_day", "race_start_time", "temp_race_id"],
            key="race_id",
            key_order=["temp_race_id", "track_id", "season_id"],
            used_keys=reserved_keys(store, "races"),
        ),
        lambda: store.stage(
            "tracks", insert_rows(store["tracks"], new_tracks), store.schema("tracks")
        ),
    )
    races = stage_merged(store, "races", merged, unique=[SEASON_TRACK.columns])

    with_track_names = races.join(
        tracks.select("track_id", "track_name"), "track_id", "left"
    )
    with_parents = with_track_names.join(store["seasons"], "season_id", "left")
    store.stage(
        "orphaned_races",
        with_parents.where("track_name IS NULL OR calendar_year IS NULL"),
    )
    return with_track_names.select(*races.columns[:3], "track_name", *races.columns[3:])


def _with_local_keys(tables: TableProvider) -> DataFrame:
    """Join source races to their season and every matching track; set ``reason`` if unmapped."""
    tracks = tables["tracks"].selectExpr(
        "temp_circuit_id AS circuit_id", "track_id", "track_name"
    )
    seasons = tables["seasons"].selectExpr("calendar_year AS race_year", "season_id")
    return (
        tables["src_races"]
        .distinct()
        .join(tracks, "circuit_id", "left")
        .join(seasons, "race_year", "left")
        .selectExpr("*", f"'unmapped:' || {_UNRESOLVED_REASON_EXPR} AS reason")
    )


def _number_events(keyed_races: DataFrame, tables: TableProvider) -> DataFrame:
    """Number races by date within each season and track, and resolve their target tracks.

    ``load_track_id`` is null if no track named ``load_track_name`` exists yet.
    """
    ordered_groups = OrderedGroups.of(
        keyed_races.where("reason IS NULL").selectExpr(
            "*", "race_date IS NULL AS undated"
        ),
        SEASON_TRACK.columns,
        ["undated", "race_date", "src_race_id"],
        hot=hot_group_condition(tables["src_races"], "race_year", "circuit_id"),
    )
    with_counts = ordered_groups.with_running(
        earlier=sum_before("1"), later=sum_after("1")
    ).rows
    events = with_counts.selectExpr(
        "*",
        "nvl(earlier, 0) + 1 + nvl(later, 0) AS event_count",
        "int(nvl(earlier, 0) + 1) AS event_number",
        "concat_ws(' #', track_name, string(earlier + 1)) AS load_track_name",
    )
    track_ids_by_name = (
        track_names(tables)
        .groupBy(F.col("track_name").alias("load_track_name"))
        .agg(F.expr("min(track_id) AS named_track_id"))
    )
    return join_summary(events, track_ids_by_name, ["load_track_name"]).selectExpr(
        "*", "if(event_number = 1, track_id, named_track_id) AS load_track_id"
    )


def _tracks_to_add(unmatched_events: DataFrame) -> DataFrame:
    """Return one row per missing ``load_track_name``, with the ``track_id`` to copy from."""
    return unmatched_events.groupBy("load_track_name").agg(
        F.expr("min(track_id) AS track_id")
    )


def _copy_tracks(missing_tracks: DataFrame, tables: TableStore) -> DataFrame:
    """Build new track rows from existing ones, assigning unused keys and circuit ids.

    Synthetic circuit ids are negative and descending, so future source ids cannot collide.
    """
    tracks = tables["tracks"]
    circuit_ids = (
        tables["src_races"].select("circuit_id").union(tracks.select("temp_circuit_id"))
    )
    copies, max_track_id, min_circuit_id = run_concurrently(
        tracks.sparkSession,
        lambda: number_rows(
            tracks.join(missing_tracks, "track_id"), ["load_track_name"], "number"
        ),
        lambda: get_max_key(reserved_keys(tables, "tracks"), "track_id"),
        lambda: circuit_ids.selectExpr("least(min(circuit_id), 0)").first()[0],
    )
    new_values = {
        "track_id": max_track_id + F.col("number"),
        "track_name": F.col("load_track_name"),
        "temp_circuit_id": min_circuit_id - F.col("number"),
    }
    return copies.withColumns(new_values)


def backfill_races_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill source ids and start times into races, using the date as the only join key.

    A race is 'updated' if exactly one source race matches its date, 'ambiguous' if several do,
    and 'kept' otherwise. Unmatched source races are 'rejected', since a date alone identifies no
    season or track. Writes races, ``backfill_quarantine`` and ``ambiguous_race_days``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        races = read_with_evolved_schema(store, "races")
        source = (
            store["src_races"].distinct().withColumnRenamed("race_date", "race_day")
        )
        # Dates are many-to-many, so join each side to an aggregate of the other to avoid fan-out.
        dated_source = source.dropna(subset="race_day")
        source_by_day = dated_source.groupBy("race_day").agg(
            F.expr("count(*) AS source_races"),
            F.expr("any_value(src_race_id) AS src_race_id"),
            F.expr("any_value(race_time) AS race_time"),
        )
        race_days = races.select("race_day").dropna().distinct()
        backfilled = update_where(
            join_summary(races, source_by_day, ["race_day"]),
            F.expr("source_races = 1"),
            {
                "temp_race_id": F.col("src_race_id"),
                "race_start_time": F.col("race_time"),
            },
        ).selectExpr(
            *races.columns,
            "CASE WHEN source_races = 1 THEN 'updated' WHEN source_races > 1 THEN 'ambiguous'"
            " ELSE 'kept' END AS action",
        )
        rejected = join_summary(
            source, race_days, ["race_day"], "left_anti"
        ).selectExpr("src_race_id AS temp_race_id", "'rejected' AS action")
        ambiguous = source_by_day.where("source_races > 1").join(
            race_days, "race_day", "left_semi"
        )
        store.stage("ambiguous_race_days", ambiguous.select("race_day", "source_races"))
        staged = store.stage_split(
            "races",
            union_all([backfilled, rejected]),
            store.schema("races"),
            keep=F.expr("action != 'rejected'"),
            others="backfill_quarantine",
        )
        return staged.drop("season_id", "track_id")
