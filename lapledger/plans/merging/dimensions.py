"""Upsert source circuits, drivers and constructors into the dimension tables by name.

By default, name matching ignores case and trailing spaces. Set ``comparison`` to 'exact' for exact
matching, or to 'ignore_accents' so that a name such as Perez matches its accented source spelling.

A matched row keeps its key and name; its source id and attributes are overwritten, even by nulls.
Source rows that fail validation or have an ambiguous name go to a quarantine table with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import comparison_key, full_name
from lapledger.operators.combine import union_all
from lapledger.operators.constraints import NotNull, Unique, first_violation
from lapledger.operators.merge import MergeResult, merge
from lapledger.plans.common import reserved_keys
from lapledger.plans.merging.staging import stage_merged, read_with_evolved_schema
from lapledger.plans.quality.audits import count_driver_names
from lapledger.rules import SOURCE_DOMAINS, fits_text
from lapledger.schemas import get_key_column
from lapledger.session import run_concurrently
from lapledger.sources.scratch import new_output_folder
from lapledger.sources.store import TableStore, publishing

# Maps source circuit columns to their target columns in the tracks table.
CIRCUIT_COLUMN_MAPPING = {
    "circuit_id": "temp_circuit_id",
    "circuit_name": "full_track_name",
    "city": "city_location",
    "country": "country_location",
    "alt": "altitude",
}


def merge_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    comparison: str = "default",
) -> DataFrame:
    """Upsert source circuits into tracks by short name and return each track's merge action."""
    with publishing(spark, data_dir, out_dir) as store:
        return upsert_tracks(store, comparison)


def merge_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    comparison: str = "default",
) -> DataFrame:
    """Upsert source drivers into drivers by full name and return each driver's merge action."""
    with publishing(spark, data_dir, out_dir) as store:
        return upsert_drivers(store, comparison)


def merge_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    comparison: str = "default",
) -> DataFrame:
    """Upsert source constructors into teams by name and return each team's merge action."""
    with publishing(spark, data_dir, out_dir) as store:
        return upsert_teams(store, comparison)


def merge_under_collation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    comparisons: Sequence[str] = ("default", "ignore_accents"),
) -> DataFrame:
    """Merge tracks, drivers and teams under each collation and return each source row's outcome.

    Each collation writes a separate warehouse to ``<out_dir>/<comparison>``, so the results can be
    compared before choosing one. A source row is 'quarantined', 'inserted' or 'matched'. For a
    match, ``updated_rows`` counts the target rows and ``local_id`` is their lowest id.
    """
    out_dir = out_dir or new_output_folder(spark)
    merge_specs = [
        ("tracks", upsert_tracks, "temp_circuit_id"),
        ("drivers", upsert_drivers, "temp_driver_id"),
        ("teams", upsert_teams, "constructor_id"),
    ]

    def merge_all(comparison: str) -> DataFrame:
        with publishing(spark, data_dir, f"{out_dir}/{comparison}") as store:
            merged_dfs = run_concurrently(
                spark,
                *(partial(upsert, store, comparison) for _, upsert, _ in merge_specs),
            )
        outcomes = (
            _merge_outcomes(store, t, id_col, df)
            for (t, _, id_col), df in zip(merge_specs, merged_dfs)
        )
        return union_all(outcomes).select(F.lit(comparison).alias("comparison"), "*")

    return union_all(
        run_concurrently(spark, *(partial(merge_all, name) for name in comparisons))
    )


def _merge_outcomes(
    store: TableStore, table: str, source_id_col: str, merged_df: DataFrame
) -> DataFrame:
    upserted_df = merged_df.where("action != 'kept'").selectExpr(
        source_id_col,
        "if(action = 'updated', 'matched', action) AS outcome",
        f"if(action = 'updated', {get_key_column(table)}, NULL) AS updated_id",
    )
    quarantined_df = store[f"{table}_quarantine"].selectExpr(
        source_id_col, "'quarantined' AS outcome"
    )
    return (
        union_all([upserted_df, quarantined_df])
        .groupBy(
            F.lit(table).alias("table_name"),
            F.col(source_id_col).alias("source_id"),
            "outcome",
        )
        .agg(
            F.expr("count(updated_id) AS updated_rows"),
            F.expr("min(updated_id) AS local_id"),
        )
    )


def upsert_tracks(store: TableStore, comparison: str = "default") -> DataFrame:
    """Stage the merged tracks, ``tracks_quarantine`` and ``shared_track_names``."""
    rules = [NotNull("circuit_ref"), *SOURCE_DOMAINS["src_circuits"]]
    circuits_df = (
        store["src_circuits"].distinct().withColumn("reason", first_violation(rules))
    )
    merge_result = merge(
        read_with_evolved_schema(store, "tracks"),
        circuits_df.withColumnsRenamed(
            {"circuit_ref": "track_name", **CIRCUIT_COLUMN_MAPPING}
        ),
        on=[comparison_key("track_name", comparison)],
        update=list(CIRCUIT_COLUMN_MAPPING.values()),
        key="track_id",
        key_order=["temp_circuit_id"],
        used_keys=reserved_keys(store, "tracks"),
    )
    return _stage_with_name_check(store, "tracks", merge_result, comparison)


def upsert_teams(store: TableStore, comparison: str = "default") -> DataFrame:
    """Stage the merged teams, ``teams_quarantine`` and ``shared_team_names``."""
    rules = [NotNull("constructor_name"), *SOURCE_DOMAINS["src_constructors"]]
    constructors_df = (
        store["src_constructors"]
        .distinct()
        .withColumn("reason", first_violation(rules))
    )
    merge_result = merge(
        read_with_evolved_schema(store, "teams"),
        constructors_df.withColumnRenamed("constructor_name", "team_name"),
        on=[comparison_key("team_name", comparison)],
        update=["constructor_id", "nationality"],
        key="team_id",
        key_order=["constructor_id"],
        used_keys=reserved_keys(store, "teams"),
    )
    return _stage_with_name_check(store, "teams", merge_result, comparison)


def _stage_with_name_check(
    store: TableStore, table: str, merge_result: MergeResult, comparison: str
) -> DataFrame:
    """Stage a merge result, disallowing new duplicate names and reporting existing ones."""
    key_col, name_col, *_ = store.schema(table).names
    normalized_df = merge_result.sharing.withColumn(
        name_col, comparison_key(name_col, comparison)
    )
    reports = {
        f"shared_{name_col}s": Unique((name_col,)).offending_keys(normalized_df, store)
    }
    return stage_merged(
        store, table, merge_result, unique=[[key_col], [name_col]], reports=reports
    )


def upsert_drivers(store: TableStore, comparison: str = "default") -> DataFrame:
    """Stage the merged drivers, ``drivers_quarantine`` and ``shared_driver_names``.

    Driver names are not unique, so unmatched source drivers with the same name are all inserted.
    """
    src_drivers_df = store["src_drivers"].distinct()
    source_df = src_drivers_df.select(
        F.col("src_driver_id").alias("temp_driver_id"),
        full_name("forename", "surname").alias("driver_full_name"),
        "driver_number",
        "nationality",
    )
    quarantine_reason = F.when(
        F.trim("driver_full_name") == "", "blank:driver_full_name"
    ).otherwise(
        first_violation(fits_text("driver_full_name", "driver_number", "nationality"))
    )
    merge_result = merge(
        read_with_evolved_schema(store, "drivers"),
        source_df.withColumn("reason", quarantine_reason),
        on=[comparison_key("driver_full_name", comparison)],
        update=["temp_driver_id", "driver_number", "nationality"],
        key="driver_id",
        key_order=["temp_driver_id"],
        used_keys=reserved_keys(store, "drivers"),
        insert_repeats=True,
    )
    reports = {"shared_driver_names": count_driver_names(merge_result.sharing)}
    return stage_merged(store, "drivers", merge_result, reports=reports)
