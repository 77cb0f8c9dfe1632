"""Rule-based bulk updates and deletes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import name_key, replace_text
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import enforce
from lapledger.operators.mutations import survives_delete, update_from, update_where
from lapledger.plans.common import build_audit_results
from lapledger.plans.quality.sheets import missing_time_causes
from lapledger.rules import fits_text
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, open_output, publishing

log = logging.getLogger(__name__)

# A value is dominant if it appears in at least 4/5 of a driver's results for the season.
MIN_DOMINANT_SHARE = (4, 5)


def correct_mistyped_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace outlier teams and car numbers in manual entries with the driver's dominant values.

    A result is skipped if the driver has another in the same race, as it may be a second car.
    Every change is logged in ``result_corrections``. Returns all results with ``team_changed``
    and ``car_changed`` flags.
    """
    with publishing(spark, data_dir, out_dir) as store:
        corrected = stage_corrected_results(store)
    return corrected.select(
        "race_results_id", "team_id", "car_number", "team_changed", "car_changed"
    )


def stage_corrected_results(store: TableStore) -> DataFrame:
    """Stage corrected results and ``result_corrections``; return the results with old values."""
    results = store["race_results"]
    with_season = results.join(
        store["races"].select("race_id", "season_id"), "race_id", "left"
    )
    duplicate_keys = results.groupBy("driver_id", "race_id").count().where("count > 1")
    df = join_summary(
        with_season, _dominant_values(with_season), ["driver_id", "season_id"]
    )
    is_eligible = "quali_position IS NOT NULL AND count IS NULL"
    df = join_summary(df, duplicate_keys, ["driver_id", "race_id"]).selectExpr(
        *results.columns,
        "team_id AS old_team_id",
        "car_number AS old_car_number",
        "usual_team_id",
        "usual_car_number",
        f"({is_eligible} AND team_id != usual_team_id) IS TRUE AS team_changed",
        f"({is_eligible} AND car_number != usual_car_number) IS TRUE AS car_changed",
    )
    df = update_where(df, F.col("team_changed"), {"team_id": F.col("usual_team_id")})
    df = update_where(
        df, F.col("car_changed"), {"car_number": F.col("usual_car_number")}
    )
    df = df.drop("usual_team_id", "usual_car_number")
    corrected = store.stage("race_results", df, store.schema("race_results"))
    store.stage("result_corrections", _change_log(corrected))
    return corrected


def _dominant_values(results: DataFrame) -> DataFrame:
    """Return the dominant team and car number per driver and season, each null if there is none."""
    group_cols = ["driver_id", "season_id"]
    value_cols = ["team_id", "car_number"]
    value_counts = (
        results.dropna(subset="season_id")
        .groupingSets(
            [[*group_cols, name] for name in value_cols], *group_cols, *value_cols
        )
        .count()
    )
    # The grouping sets count each result once per value column, with null in the other column.
    total, (numerator, denominator) = (
        f"sum(count) div {len(value_cols)}",
        MIN_DOMINANT_SHARE,
    )
    aggs = []
    for name in value_cols:
        freq = f"if({name} IS NULL, 0, count)"
        is_dominant = f"max({freq}) * {denominator} >= {total} * {numerator}"
        aggs.append(
            F.expr(f"if({is_dominant}, max_by({name}, {freq}), NULL) AS usual_{name}")
        )
    return value_counts.groupBy(*group_cols).agg(*aggs)


def _change_log(corrected: DataFrame) -> DataFrame:
    changes = corrected.where("team_changed OR car_changed").selectExpr(
        "race_results_id",
        "stack(2, 'team_id', old_team_id, team_id,"
        " 'car_number', bigint(old_car_number), bigint(car_number))"
        " AS (column_name, old_value, new_value)",
    )
    return changes.where("old_value != new_value")


def standardize_driver_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace misspelt driver names with the canonical name referenced by ``duplicate_of``.

    A correction applies to every driver with that name, whether or not a curator marked them as a
    duplicate. Corrections are not chained. Names with conflicting corrections are left unchanged
    and listed in ``ambiguous_name_corrections``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        staged = stage_standard_names(store)
    return _name_changes(staged)


def stage_standard_names(store: TableStore) -> DataFrame:
    """Stage renamed drivers and ``ambiguous_name_corrections``; return drivers with old names."""
    drivers = store["drivers"].withColumn("variant", name_key("driver_full_name"))
    canonical_names = drivers.selectExpr(
        "driver_id AS duplicate_of", "driver_full_name"
    )
    corrections = (
        drivers.where("duplicate_of != driver_id")
        .select("variant", "duplicate_of")
        .join(canonical_names, "duplicate_of")
        .select("variant", "driver_full_name")
        .distinct()
    )
    variants = corrections.groupBy("variant").agg(
        F.expr("count(*) AS targets"),
        F.expr("min(driver_full_name) AS driver_full_name"),
    )
    renamed = update_from(
        drivers.selectExpr("*", "driver_full_name AS old_name"),
        variants.where("targets = 1"),
        on=["variant"],
        columns=["driver_full_name"],
    )
    ambiguous = join_summary(
        corrections, variants.where("targets > 1"), ["variant"], "left_semi"
    )
    staged, _ = run_concurrently(
        store.spark,
        lambda: store.stage(
            "drivers", renamed.drop("variant"), store.schema("drivers")
        ),
        lambda: store.stage("ambiguous_name_corrections", ambiguous),
    )
    return staged


def replace_in_driver_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    old: str = "  ",
    new: str = " ",
) -> DataFrame:
    """Replace a substring, by default a double space, in all driver names, ignoring case.

    Nothing is published if a changed name would exceed the length limit. Returns every driver's
    old and new name.
    """
    with publishing(spark, data_dir, out_dir) as store:
        drivers = store["drivers"].selectExpr("*", "driver_full_name AS old_name")
        renamed = drivers.withColumn(
            "driver_full_name", replace_text("driver_full_name", old, new)
        )
        names = _name_changes(store.stage("drivers", renamed, store.schema("drivers")))
        enforce(
            {"drivers": names.where("changed")},
            {"drivers": fits_text("driver_full_name")},
        )
        return names


def _name_changes(drivers: DataFrame) -> DataFrame:
    return drivers.selectExpr(
        "driver_id",
        "old_name",
        "driver_full_name",
        "old_name != driver_full_name AS changed",
    )


def fill_missing_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill race times that exist in the source but were not loaded; return all results.

    Fills the rows that :func:`explain_missing_times` classifies as 'not_loaded' and flags them as
    ``time_filled``. Unlike a merge, this never overwrites a stored value or inserts a row.
    """
    with publishing(spark, data_dir, out_dir) as store:
        causes = missing_time_causes(store, materialize(build_audit_results(store)))
        backfill = causes.where("cause = 'not_loaded'").select(
            "race_results_id", "source_race_ms"
        )
        filled = (
            store["race_results"]
            .join(materialize(backfill), "race_results_id", "left")
            .withColumn("race_ms", F.coalesce("race_ms", "source_race_ms"))
            .withColumn("time_filled", F.isnotnull("source_race_ms"))
        )
        schema = store.schema("race_results")
        return store.stage("race_results", filled.drop("source_race_ms"), schema)


def delete_non_starters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    condition: str = "completed_laps = 0",
) -> DataFrame:
    """Delete results matching a condition, by default zero completed laps, and return the rest.

    Rows where the condition evaluates to null are retained. Deleted rows are saved in
    ``deleted_results``, and their count is logged and recorded in the manifest.
    """
    store = open_output(spark, data_dir, out_dir)
    store.stage_split(
        "race_results",
        store["race_results"],
        store.schema("race_results"),
        keep=survives_delete(F.expr(condition)),
        others="deleted_results",
    )
    deleted_count = store["deleted_results"].count()
    log.info("Deleted %d results where %s", deleted_count, condition)
    store.publish(deleted_results=deleted_count)
    return store["race_results"]
