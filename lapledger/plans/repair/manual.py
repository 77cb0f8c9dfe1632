"""Manual inserts, updates, deletes and key changes, validated against warehouse constraints.

Each function stages a change, or raises IntegrityError and stages nothing if the change would
introduce a violation. Multiple changes can be published together. Inserts write only the new
rows; updates and non-cascading deletes rewrite only the files containing affected rows.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.operators.cascades import delete_with_dependents
from lapledger.operators.constraints import count_violations
from lapledger.operators.edits import Edit, try_edit
from lapledger.operators.keys import get_max_key
from lapledger.operators.mutations import insert_rows, remap_key
from lapledger.plans.common import key_graph, reserved_keys, active_rules
from lapledger.session import run_concurrently
from lapledger.sources.literals import literal_rows
from lapledger.sources.store import TableStore


def insert(store: TableStore, table: str, *rows: Mapping[str, Any]) -> Sequence[int]:
    """Insert rows given as column-to-value mappings and return their generated keys."""
    schema = store.schema(table)
    if invalid_columns := {name for row in rows for name in row} - set(
        schema.names[1:]
    ):
        raise ValueError(f"Cannot set {', '.join(sorted(invalid_columns))} in {table}")
    first_key = get_max_key(reserved_keys(store, table), schema.names[0]) + 1
    values = [
        (key, *map(row.get, schema.names[1:]))
        for key, row in enumerate(rows, first_key)
    ]
    new_rows = literal_rows(store.spark, values, schema.toNullable()).coalesce(1)
    _reject_new_violations(
        store, {table: insert_rows(store[table], new_rows, by_position=True)}
    )
    store.append(table, new_rows)
    return range(first_key, first_key + len(rows))


def update(store: TableStore, table: str, where: str, **values: Any) -> None:
    """Set columns to literals or Column expressions in rows matching a SQL predicate."""
    _apply_edit(store, table, Edit(where, values))


def delete(store: TableStore, table: str, where: str, *, cascade: bool = False) -> None:
    """Delete rows matching a SQL predicate, provided no other row references them.

    With ``cascade``, dependent rows in other tables are deleted too, and all deleted rows are
    archived in ``deleted_<name>`` tables.
    """
    if cascade:
        delete_with_dependents(store, key_graph(store), table, F.expr(where))
    else:
        _apply_edit(store, table, Edit(where, None))


def change_keys(store: TableStore, table: str, mapping: DataFrame) -> None:
    """Apply an old-to-new mapping to a table's primary key and all foreign keys referencing it."""
    graph = key_graph(store)
    key = store.schema(table).names[0]
    df = store[table]
    unassigned_keys = mapping.toDF("old", key).select(key).join(df, key, "left_anti")
    if graph.into(table) and (
        orphans := graph.uses(store, table, unassigned_keys).first()
    ):
        raise IntegrityError(
            f"Orphans in {orphans.reference} would attach to a wrong parent"
        )
    changes = {table: remap_key(df, key, mapping, keep_unmapped=True)}
    for foreign_key in graph.into(table):
        child_df = ChainMap(changes, store)[foreign_key.child]
        changes[foreign_key.child] = remap_key(
            child_df,
            foreign_key.column,
            mapping,
            keep_unmapped=True,
            spread_by=graph.keys[foreign_key.child],
        )
    _reject_new_violations(store, changes)
    for name, remapped in changes.items():
        store.stage(name, remapped, store.schema(name))


def _apply_edit(store: TableStore, table: str, edit: Edit) -> None:
    outcome = try_edit(store, key_graph(store), table, edit, active_rules(store, table))
    if outcome.refusal:
        raise IntegrityError(outcome.refusal)


def _reject_new_violations(store: TableStore, changes: Mapping[str, DataFrame]) -> None:
    rules = {table: active_rules(store, table) for table in changes}
    before, after = run_concurrently(
        store.spark,
        partial(count_violations, store, rules),
        partial(count_violations, ChainMap(changes, store), rules),
    )
    new_violations = [
        f"{count - before[table, rule]} more rows of {table} would break {rule}"
        for (table, rule), count in after.items()
        if count > before[table, rule]
    ]
    if new_violations:
        raise IntegrityError("; ".join(new_violations))
