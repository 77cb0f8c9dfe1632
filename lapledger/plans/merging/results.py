"""Merge source results into the fact table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import TableProvider, first_violation
from lapledger.operators.duplicates import get_duplicate_keys
from lapledger.operators.merge import MergeResult, SplitWriter, merge
from lapledger.plans.common import (
    archived_keys,
    current_source_results,
    with_local_keys,
)
from lapledger.plans.merging.staging import (
    stage_existing,
    stage_inserted,
    read_with_evolved_schema,
)
from lapledger.plans.quality.checks import repeated_result_keys
from lapledger.rules import RESULT_LOAD_RULES
from lapledger.schemas import RESULT_COLUMN_NAMES
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, all_or_nothing, publishing

# Columns updated on a match. Team, grid position and car number keep their entered values.
OUTCOME_COLUMNS = (
    "finish_position",
    "classified_finish_position",
    "completed_laps",
    "race_ms",
    "fastest_lap_number",
    "fastest_lap_time",
    "fastest_lap_speed",
)

DRIVER_RACE_KEY = ("driver_id", "race_id")
DRIVER_RACE_CAR_KEY = (*DRIVER_RACE_KEY, "car_number")


def merge_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    match_on: Sequence[str] = DRIVER_RACE_KEY,
) -> DataFrame:
    """Upsert current source results via the crosswalks, and return each result with its action.

    If a driver has two cars in one race, both rows are inserted, but the match is ambiguous once
    either is stored. Use :func:`merge_results_by_car` to distinguish them.
    """
    with publishing(spark, data_dir, out_dir) as store:
        return upsert_results(store, match_on)


def merge_results_by_car(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert source results by driver, race and car number; return each result with its action.

    Car numbers are compared with null-safe equality. Correct mistyped numbers first, or the
    source row will not match and will be inserted alongside the manually entered one.
    """
    return merge_results(spark, data_dir, out_dir, match_on=DRIVER_RACE_CAR_KEY)


def upsert_results(
    store: TableStore,
    match_on: Sequence[str] = DRIVER_RACE_KEY,
    source: TableProvider | None = None,
) -> DataFrame:
    """Stage the merged results, ``race_results_quarantine`` and ``repeated_result_keys``.

    ``src_results`` is read from ``source`` if provided. Existing results are written only once.
    """
    target = read_with_evolved_schema(store, "race_results")
    schema = store.schema("race_results")
    tables = ChainMap({"src_results": (source or store)["src_results"]}, store)
    with all_or_nothing(store) as draft:
        merged = merge_offers(
            target,
            prepare_incoming_results(tables, current_source_results(tables)),
            # Wrap nullable join keys, such as the car number, in a struct for null-safe equality.
            on=[F.struct(name) if schema[name].nullable else name for name in match_on],
            used_keys=union_all([target, *archived_keys(store, "race_results")]),
            write=partial(stage_existing, draft, "race_results"),
        )
        # Both unique keys include driver, race and car, so only rows sharing those can conflict.
        candidates = (
            merged.sharing if set(match_on) <= set(DRIVER_RACE_CAR_KEY) else merged.rows
        )
        reports = {"repeated_result_keys": repeated_result_keys(candidates)}
        return stage_inserted(draft, "race_results", merged, reports)


def merge_offers(
    target: DataFrame,
    incoming: DataFrame,
    *,
    on: Sequence[Column | str],
    used_keys: DataFrame,
    write: SplitWriter | None = None,
    offers_are_stored: bool = False,
) -> MergeResult:
    """Upsert the output of :func:`prepare_incoming_results` into the target results.

    New keys are assigned in source ``result_id`` order, so that later deduplication keeps the
    row with the highest source id.
    """
    return merge(
        target,
        incoming,
        on=on,
        update=OUTCOME_COLUMNS,
        key="race_results_id",
        key_order=["result_id", "driver_id", "team_id", "race_id"],
        used_keys=used_keys,
        insert_repeats=True,
        write=write,
        cluster_by="race_id",
        source_is_stored=offers_are_stored,
    )


def preview_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored value that merging the source results would change, as a dry run.

    ``change`` is 'filled', 'replaced' or 'erased'. Review 'erased' rows, where a null in the
    source would overwrite a manually entered value. Values are cast to strings.
    """
    tables = TableStore(spark, data_dir)
    outcome = F.struct(*OUTCOME_COLUMNS)
    valid = prepare_incoming_results(tables, current_source_results(tables)).where(
        "reason IS NULL"
    )
    incoming = materialize(
        valid.select(*DRIVER_RACE_KEY, "result_id", outcome.alias("new"))
    )
    updates = join_summary(
        incoming,
        get_duplicate_keys(incoming, DRIVER_RACE_KEY),
        DRIVER_RACE_KEY,
        "left_anti",
    )
    target = tables["race_results"].withColumn("old", outcome)
    comparisons_sql = ", ".join(
        f"struct('{name}' AS column_name, string(old.{name}) AS old_value,"
        f" string(new.{name}) AS new_value, old.{name} <=> new.{name} AS same)"
        for name in OUTCOME_COLUMNS
    )
    change_type = F.when(F.isnull("old_value"), "filled").when(
        F.isnull("new_value"), "erased"
    )
    return (
        target.join(updates, list(DRIVER_RACE_KEY))
        .where("old != new")
        .selectExpr("race_results_id", "result_id", f"inline(array({comparisons_sql}))")
        .where("NOT same")
        .drop("same")
        .withColumn("change", change_type.otherwise("replaced"))
    )


def prepare_incoming_results(
    tables: TableProvider, source_results: DataFrame
) -> DataFrame:
    """Map current source results to local keys and column names; set ``reason`` if invalid."""
    reason = F.coalesce(
        F.expr("'unmapped:' || unmapped"), first_violation(RESULT_LOAD_RULES)
    )
    return (
        with_local_keys(source_results, tables)
        .withColumn("reason", reason)
        .drop("unmapped", "time_text")
        .withColumnsRenamed(RESULT_COLUMN_NAMES)
    )
