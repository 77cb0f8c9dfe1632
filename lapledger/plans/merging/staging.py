"""Prepare a target table for a merge and stage the merge output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.constraints import require_unique
from lapledger.operators.evolution import add_columns, allow_nulls
from lapledger.operators.merge import MergeResult
from lapledger.schemas import WAREHOUSE_SCHEMAS
from lapledger.session import run_concurrently
from lapledger.sources.store import TableStore


def read_with_evolved_schema(store: TableStore, table: str) -> DataFrame:
    """Read a table, first adding columns and relaxing nullability as the source requires.

    A new warehouse lacks these columns. Its files are not rewritten; added columns read as null.
    """
    current = store.schema(table)
    required = WAREHOUSE_SCHEMAS[table]
    evolved = allow_nulls(
        add_columns(current, required), [f.name for f in required if f.nullable]
    )
    if evolved != current:
        store.adopt(table)
        store.declare(table, evolved)
    return store[table]


def stage_merged(
    store: TableStore,
    table: str,
    merged: MergeResult,
    unique: Sequence[Sequence[str]] = (),
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Stage merged rows, quarantine and reports; fail if an insert violates a unique key."""
    rows, _ = run_concurrently(
        store.spark,
        partial(store.stage, table, merged.rows, store.schema(table)),
        partial(
            store.stage_all, {f"{table}_quarantine": merged.refused, **(reports or {})}
        ),
    )
    checks = (
        partial(require_unique, rows, key, is_new="action = 'inserted'")
        for key in unique
    )
    run_concurrently(store.spark, *checks)
    return rows


def stage_existing(
    store: TableStore, table: str, rows: DataFrame, existing: Column
) -> tuple[DataFrame, DataFrame]:
    """Stage existing rows directly into the table's next version, as a merge ``write`` callback.

    That version is incomplete until :func:`stage_inserted` has run.
    """
    draft = store.draft()
    draft.stage_split(table, rows, rows.schema, keep=existing, others="offers")
    store.replace_parts(table, store.parts(table), draft.parts(table))
    return draft[table], draft["offers"]


def stage_inserted(
    store: TableStore, table: str, merged: MergeResult, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Stage inserts, quarantine and reports after :func:`stage_existing`; return all merged rows."""
    inserted, _ = run_concurrently(
        store.spark,
        partial(store.append, table, merged.inserted),
        partial(store.stage_all, {f"{table}_quarantine": merged.refused, **reports}),
    )
    return merged.existing.unionByName(inserted.withColumn("action", F.lit("inserted")))
