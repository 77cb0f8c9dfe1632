"""Reconcile stored results against manually entered race sheets and the source audit sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.pairs import tiled_join
from lapledger.plans.common import build_audit_results
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

CAR_KEY = ["driver_id", "race_id", "car_number"]
PLACING_KEY = ["track", "driver", "place"]
ENTRY_KEY = ["sheet_id", "points_awarded", "track", "driver"]

_CAUSE_EXPR = """
    CASE WHEN first_id IS NULL THEN 'no_source'
         WHEN first_id < last_id THEN 'ambiguous'
         WHEN source_ms IS NOT NULL THEN 'not_loaded'
         WHEN source_place IS NULL THEN 'unclassified'
         WHEN source_laps < distance THEN 'lapped'
         ELSE 'unexplained' END AS cause"""


def explain_missing_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the cause of each missing race time in the stored results.

    'not_loaded' means a load missed the source's time. 'unclassified' and 'lapped' cars have no
    time in the source either; race distance is the minimum lap count among cars with a time. The
    other causes are 'no_source', 'ambiguous' and 'unexplained'. Writes ``sheet_without_times``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        audit_sheet = materialize(build_audit_results(store))
        store.stage("sheet_without_times", audit_sheet.where("race_ms IS NULL"))
    return missing_time_causes(store, audit_sheet)


def missing_time_causes(tables: TableProvider, audit_sheet: DataFrame) -> DataFrame:
    """Return results missing a race time, with a ``cause`` derived from a stored audit sheet."""
    sources = audit_sheet.groupBy(*CAR_KEY).agg(
        F.expr("min(result_id) AS first_id"),
        F.expr("max(result_id) AS last_id"),
        F.expr("max(race_ms) AS source_ms"),
        F.expr("max(finish_position) AS source_place"),
        F.expr("max(laps) AS source_laps"),
    )
    timed = audit_sheet.dropna(subset="race_ms")
    distances = timed.groupBy("race_id").agg(F.expr("min(laps) AS distance"))
    untimed = tables["race_results"].where("race_ms IS NULL")
    return join_summary(
        join_summary(untimed, sources, CAR_KEY), distances, ["race_id"]
    ).selectExpr(
        "race_results_id",
        "race_id",
        "driver_id",
        _CAUSE_EXPR,
        "if(first_id = last_id, first_id, NULL) AS result_id",
        "if(first_id = last_id, source_ms, NULL) AS source_race_ms",
    )


def reconcile_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each manually entered sheet to a stored race by track and points-scoring drivers.

    Selects the race with the most matching entries, breaking ties by lowest id. ``runner_up`` is
    the second-best match count. Entries that don't match are written to ``unconfirmed_entries``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        sheets, entries = match_sheets(store)
        store.stage(
            "unconfirmed_entries",
            entries.where("NOT is_confirmed").drop("is_confirmed"),
        )
    return sheets


def match_sheets(tables: TableProvider) -> tuple[DataFrame, DataFrame]:
    """Return sheets with counts and entries with ``is_confirmed``, both with the matched race."""
    sheet_rows = tables["race_sheets"]
    entries, placings = run_concurrently(
        sheet_rows.sparkSession,
        lambda: materialize(_entries(sheet_rows)),
        lambda: materialize(_placings(tables)),
    )
    match_window = Window.partitionBy("sheet_id").orderBy(F.desc("count"), "race_id")
    best_matches = materialize(
        tiled_join(entries, placings, PLACING_KEY)
        .groupBy("sheet_id", "race_id")
        .count()
        .withColumn("rank", F.row_number().over(match_window))
        .where("rank <= 2")
        .groupBy("sheet_id")
        .agg(
            F.expr("min_by(race_id, rank) AS race_id"),
            F.expr("max(count) AS confirmed"),
            F.expr("max(if(rank = 2, count, 0)) AS runner_up"),
        )
    )
    entry_counts = entries.groupBy("sheet_id").agg(F.expr("count(*) AS entries"))
    sheets = (
        sheet_rows.select("sheet_id")
        .distinct()
        .join(entry_counts, "sheet_id", "left")
        .join(best_matches, "sheet_id", "left")
        .fillna(0, ["entries", "confirmed", "runner_up"])
    )
    assigned = entries.join(
        best_matches.select("sheet_id", "race_id"), "sheet_id", "left"
    )
    confirmations = placings.selectExpr("*", "true AS is_confirmed")
    return sheets, assigned.join(
        confirmations, [*PLACING_KEY, "race_id"], "left"
    ).fillna(False)


def scoring_lines(sheets: DataFrame) -> DataFrame:
    """Return points-scoring rows with track, driver and team names normalized for matching."""
    team = name_key("team_assoc").alias("team")
    scoring = sheets.where("points_awarded > 0")
    return scoring.select(
        "sheet_id", "points_awarded", *_name_key_columns(), team
    ).dropna(subset=ENTRY_KEY)


def _entries(sheets: DataFrame) -> DataFrame:
    """Rank each sheet's distinct scorers by points, windowing over distinct point values only."""
    keys = ["sheet_id", "points_awarded"]
    distinct_points = sheets.where("points_awarded > 0").select(*keys).distinct()
    points_window = Window.partitionBy("sheet_id").orderBy(F.desc("points_awarded"))
    ranks = distinct_points.withColumn("place", F.rank().over(points_window))
    return join_summary(
        scoring_lines(sheets).select(*ENTRY_KEY).distinct(), ranks, keys, "inner"
    )


def _placings(tables: TableProvider) -> DataFrame:
    """Return each race's finishing positions with normalized driver and track names."""
    return (
        tables["race_results"]
        .where("finish_position > 0")
        .join(tables["races"].join(tables["tracks"], "track_id"), "race_id")
        .join(tables["drivers"], "driver_id")
        .select(
            "race_id", *_name_key_columns(), F.col("finish_position").alias("place")
        )
        .distinct()
    )


def _name_key_columns() -> list[Column]:
    return [
        name_key("track_name").alias("track"),
        name_key("driver_full_name").alias("driver"),
    ]
