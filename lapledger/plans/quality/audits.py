"""Load audits that validate crosswalks and reconcile the warehouse with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.reconcile import reconcile
from lapledger.plans.common import CROSSWALKS, current_source_results, with_local_keys
from lapledger.schemas import RESULT_COLUMN_NAMES
from lapledger.sources.store import TableStore, publishing

RECONCILED_COLUMNS = (
    "team_id",
    "start_position",
    "finish_position",
    "classified_finish_position",
    "completed_laps",
    "race_ms",
    "fastest_lap_number",
    "fastest_lap_time",
    "fastest_lap_speed",
)


def driver_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count driver rows per name to verify that a merge created no duplicates."""
    return count_driver_names(TableStore(spark, data_dir)["drivers"])


def count_driver_names(drivers: DataFrame) -> DataFrame:
    """Count drivers, distinct spellings and source ids per normalized name, as used in merges."""
    return drivers.groupBy(name_key("driver_full_name").alias("name_key")).agg(
        F.expr("count(*) AS driver_count"),
        F.expr("count(DISTINCT driver_full_name) AS spellings"),
        F.expr("count(DISTINCT temp_driver_id) AS source_ids"),
    )


def audit_crosswalks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source keys that would drop results ('unmapped') or duplicate them ('ambiguous')."""
    tables = TableStore(spark, data_dir)
    source_keys = current_source_results(tables).selectExpr(
        *(f"{crosswalk.source_key} AS {crosswalk.name}" for crosswalk in CROSSWALKS)
    )
    result_counts = (
        source_keys.unpivot([], source_keys.columns, "crosswalk", "source_key")
        .groupBy("crosswalk", "source_key")
        .agg(F.expr("count(*) AS result_count"))
    )
    mappings = union_all(
        tables[c.table].selectExpr(
            f"'{c.name}' AS crosswalk", f"{c.link} AS source_key"
        )
        for c in CROSSWALKS
    )
    mapping_counts = mappings.groupBy("crosswalk", "source_key").count()
    return (
        result_counts.join(mapping_counts, ["crosswalk", "source_key"], "left")
        .where("NOT count <=> 1")
        .selectExpr(
            "crosswalk",
            "source_key",
            "nvl(count, 0) AS local_rows",
            "if(count IS NULL, 'unmapped', 'ambiguous') AS problem",
            "result_count",
        )
    )


def audit_race_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each race is linked to the correct source race.

    A wrong link makes a merge load another race's results. The status is the first match among
    'unlinked', 'unknown' (not in the source), 'other_season', 'other_track', 'other_day' and
    'agrees'. Nulls are not mismatches, and a track such as 'Arno #2' is treated as 'Arno'.
    """
    tables = TableStore(spark, data_dir)
    tracks = tables["tracks"]
    originals = tracks.groupBy(F.col("track_name").alias("original")).agg(
        F.expr("min(temp_circuit_id) AS original_circuit_id")
    )
    base_name = F.regexp_substr("track_name", F.lit(r"(?s)\A.*(?= #[0-9]+\z)"))
    circuits = join_summary(
        tracks.withColumn("original", base_name), originals, ["original"]
    ).selectExpr(
        "track_id",
        "if(original IS NULL, temp_circuit_id, original_circuit_id) AS own_circuit_id",
    )
    source = tables["src_races"].distinct()
    status_sql = """
        CASE WHEN temp_race_id IS NULL THEN 'unlinked'
             WHEN src_race_id IS NULL THEN 'unknown'
             WHEN calendar_year != race_year THEN 'other_season'
             WHEN own_circuit_id != circuit_id THEN 'other_track'
             WHEN race_day != race_date THEN 'other_day'
             ELSE 'agrees' END AS status"""
    return (
        tables["races"]
        .join(tables["seasons"], "season_id", "left")
        .join(circuits, "track_id", "left")
        .join(source, F.expr("temp_race_id = src_race_id"), "left")
        .selectExpr(
            "race_id", "temp_race_id", "race_day", "race_date AS source_day", status_sql
        )
    )


def reconcile_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile current source results with stored results by driver, race and car.

    Writes ``reconciliation`` and ``reconciliation_totals``. Source rows whose ids cannot be
    mapped to local keys are excluded and written to ``unmapped_results``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        keyed_results = with_local_keys(
            current_source_results(store).drop("time_text"), store
        )
        store.stage_split(
            "translated_results",
            keyed_results,
            keyed_results.drop("unmapped").schema,
            keep=F.isnull("unmapped"),
            others="unmapped_results",
        )
        reconciliation = reconcile(
            store["translated_results"].withColumnsRenamed(RESULT_COLUMN_NAMES),
            store["race_results"],
            keys=["driver_id", "race_id", "car_number"],
            columns=RECONCILED_COLUMNS,
        )
        staged = store.stage("reconciliation", reconciliation)
        totals = staged.groupBy("status").agg(
            F.expr("count(*) AS keys"),
            F.expr("sum(source_rows) AS source_rows"),
            F.expr("sum(target_rows) AS target_rows"),
        )
        store.stage("reconciliation_totals", totals)
        return staged


def audit_race_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each race for missing winners, duplicate or skipped positions and duplicate drivers.

    ``is_sound`` is true if a race's N finishers occupy exactly positions 1 through N.
    """
    tables = TableStore(spark, data_dir)
    results = tables["race_results"]
    position_counts = results.groupBy(
        "race_id", F.col("finish_position").alias("place")
    ).agg(F.expr("count(*) AS cars"), F.expr("count_if(race_ms IS NULL) AS untimed"))
    race_stats = position_counts.groupBy("race_id").agg(
        F.expr("sum(cars) AS entries"),
        F.expr("sum(cars) FILTER (WHERE place IS NOT NULL) AS finishers"),
        F.expr("sum(cars) FILTER (WHERE place = 1) AS winners"),
        F.expr("sum(untimed) FILTER (WHERE place IS NOT NULL) AS untimed_finishers"),
        F.expr("count(place) FILTER (WHERE cars > 1) AS shared_places"),
        F.expr("min(place) = 1 AND max(place) = count(place) AS gapless"),
    )
    duplicate_drivers = (
        results.groupBy("race_id", "driver_id").count().where("count > 1")
    )
    duplicate_counts = duplicate_drivers.groupBy("race_id").agg(
        F.expr("count(*) AS repeated_drivers")
    )
    return (
        tables["races"]
        .select("race_id")
        .join(race_stats, "race_id", "left")
        .join(duplicate_counts, "race_id", "left")
        .fillna(0)
        .selectExpr(
            "race_id",
            "entries",
            "finishers",
            "winners",
            "untimed_finishers",
            "repeated_drivers",
            "shared_places",
            "gapless IS TRUE AND shared_places = 0 AS is_sound",
        )
    )
