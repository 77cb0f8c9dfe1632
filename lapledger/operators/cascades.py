"""Cascading updates and deletes that preserve referential integrity.

Each function traverses a :class:`KeyGraph`, so tables added to the graph are handled without
changes to this module. Nothing is staged if a function raises IntegrityError.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.operators.combine import union_all
from lapledger.operators.constraints import Rule, TableProvider, Unique, require_unique
from lapledger.operators.duplicates import (
    collapse_duplicates,
    split_duplicate_candidates,
    find_superseded_rows,
)
from lapledger.operators.evolution import add_columns, conform_to_schema
from lapledger.operators.mutations import remap_key
from lapledger.operators.references import KeyGraph
from lapledger.operators.salting import sample_keys, look_up
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, all_or_nothing


@dataclass(frozen=True)
class DedupKey:
    """Rows that match on ``columns`` are duplicates, provided they also match on ``agree_on``."""

    columns: tuple[str, ...]
    agree_on: tuple[str, ...] = ()

    def clashes(self, rows: DataFrame, mappings: Mapping[str, DataFrame]) -> DataFrame:
        """Return the keys where remapping would make rows that differ in ``agree_on`` collide."""
        with_old_key = rows.withColumn("_before", F.struct(*self.columns))
        grouped = _remap_foreign_keys(with_old_key, mappings).groupBy(*self.columns)
        values = F.struct(*self.agree_on)
        has_conflict = (F.min("_before") != F.max("_before")) & (
            F.min(values) != F.max(values)
        )
        return grouped.agg(has_conflict.alias("_clash")).where("_clash").drop("_clash")


def merge_duplicates_cascade(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    survivors: DataFrame,
    dedup_keys: Mapping[str, DedupKey],
) -> dict[str, DataFrame]:
    """Remap foreign keys from duplicates to their survivors, then delete the duplicates.

    ``survivors`` has two columns: each duplicate's key and its final survivor's key. Dependent
    tables with a dedup key are then deduplicated, keeping the row with the highest primary key,
    and the remapping cascades to their dependents. The merge is rejected if it would make rows
    with conflicting values collide. Returns the changed tables as staged; deduplicated dependents
    include ``rows_merged``.
    """
    key_maps = {table: survivors}
    staged = {}
    checks = []
    with all_or_nothing(store) as txn:
        for child in graph.dependents(table):
            mappings = {
                r.column: key_maps[r.parent]
                for r in graph.out_of(child)
                if r.parent in key_maps
            }
            if not mappings:
                continue
            rows, dedup_key = _remap_foreign_keys(
                store[child], mappings
            ), dedup_keys.get(child)
            if dedup_key:
                if (
                    dedup_key.agree_on
                    and not dedup_key.clashes(store[child], mappings).isEmpty()
                ):
                    raise IntegrityError(
                        f"Different {child} would be equal in {dedup_key.columns}"
                    )
                dedup_cols = [*dedup_key.columns, *dedup_key.agree_on]
                if graph.into(child):
                    key_maps[child] = materialize(
                        find_superseded_rows(rows, dedup_cols, graph.keys[child])
                    )
                rows = collapse_duplicates(rows, dedup_cols, graph.keys[child])
            staged[child] = txn.stage(child, rows, store.schema(child))
            if dedup_key:
                candidates_df, _ = split_duplicate_candidates(staged[child], dedup_cols)
                checks.append(partial(require_unique, candidates_df, dedup_cols))

        def delete_duplicates() -> None:
            remaining_df = _drop_merged_duplicates(
                store[table], graph, table, survivors
            )
            staged[table] = txn.stage(table, remaining_df, store.schema(table))
            _raise_on_orphans(
                graph.uses(txn, t, m.select(m.columns[0])) for t, m in key_maps.items()
            )

        run_concurrently(store.spark, delete_duplicates, *checks)
    return staged


def carry_new_keys(
    store: TableStore, graph: KeyGraph, table: str, mapping: DataFrame
) -> dict[str, DataFrame]:
    """Update all foreign keys to a renumbered table using an old-to-new key mapping.

    An orphaned row could now reference the wrong parent, so it is quarantined in
    ``<child>_without_<column>``. Returns all rows of each child table, with ``old_<column>``.
    """
    staged = {}
    for reference in graph.into(table):
        child, column = reference.child, reference.column
        rows = store[child].selectExpr("*", f"{column} AS old_{column}")
        staged[child] = store.stage_split(
            child,
            remap_key(rows, column, mapping, spread_by=graph.keys[child]),
            store.schema(child),
            keep=F.isnotnull(column) | F.isnull(f"old_{column}"),
            others=f"{child}_without_{column}",
        )
    return staged


def delete_with_dependents(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    condition: Column,
    prefix: str = "deleted_",
) -> None:
    """Delete matching rows and their dependents, appending them to the ``<prefix><name>`` tables.

    Deletes do not cascade through self-references. If one would be orphaned, nothing is deleted.
    """
    with all_or_nothing(store) as txn:
        deleted_keys = _move_rows(txn, graph, table, condition, target=prefix)
        _raise_on_orphans(
            graph.uses(txn, name, keys) for name, keys in deleted_keys.items()
        )


def archive_with_dependents(
    store: TableStore, graph: KeyGraph, table: str, condition: Column, prefix: str
) -> None:
    """Move matching rows and their dependents to self-contained ``<prefix><name>`` archive tables.

    The parent rows they reference are archived too, and also stay in the live tables if a live
    row still references them. Previously archived rows are kept. Both the live and the archive
    tables are checked for newly orphaned references.
    """
    with all_or_nothing(store) as txn:
        for archive_table in filter(
            store.can_read, (prefix + name for name in graph.keys)
        ):
            txn.adopt(archive_table)
        moved_keys = _move_rows(txn, graph, table, condition, target=prefix)
        archive = {name: txn[prefix + name] for name in moved_keys}
        for name in reversed(graph.parents_first()):
            if name not in moved_keys:
                archive[name] = _share_out(txn, graph, name, archive, prefix)
        _raise_on_orphans(
            graph.uses(
                tables,
                name,
                store[name].select(key).join(tables[name], key, "left_anti"),
            )
            for tables in (txn, archive)
            for name, key in graph.keys.items()
            if graph.into(name)
        )


def restore_with_dependents(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    condition: Column,
    prefix: str,
    *,
    rules: Mapping[str, Sequence[Rule]],
    names: Mapping[str, Column],
) -> None:
    """Undo :func:`archive_with_dependents` for matching rows, their dependents and their parents.

    A parent that is still live keeps its current values, and a parent also stays in the archive
    while an archived row references it. The tables may have changed since archiving, so the
    restore is rejected if a restored row duplicates a live row's primary or unique key, or
    references a key whose ``names`` value differs between the live and archive tables. Existing
    duplicates within either set of tables do not block the restore.
    """
    live = {name: store[name] for name in graph.keys}
    old_archive = {name: store[prefix + name] for name in graph.keys}
    with all_or_nothing(store) as txn:
        affected_tables = table, *graph.dependents(table)
        run_concurrently(
            store.spark, *(partial(txn.adopt, name) for name in affected_tables)
        )
        moved_keys = _move_rows(txn, graph, table, condition, source=prefix)
        restored = {
            name: old_archive[name].join(moved_keys[name], graph.keys[name], "semi")
            for name in moved_keys
        }
        for name in reversed(graph.parents_first()):
            if name not in moved_keys:
                restored[name] = _restore_missing_parents(
                    txn, graph, name, restored, prefix
                )

        archive = {name: txn[prefix + name] for name in graph.keys}
        orphans = (
            graph.uses(
                archive,
                name,
                old_archive[name].select(key).join(archive[name], key, "left_anti"),
            )
            for name, key in graph.keys.items()
            if graph.into(name)
        )
        conflicts = [
            _find_key_conflicts(name, columns, restored[name], live[name])
            for name in moved_keys
            for columns in _unique_keys(graph, name, rules)
        ]
        conflicts += (
            _find_name_conflicts(
                name, graph.keys[name], name_col, restored[name], live[name]
            )
            for name, name_col in names.items()
        )
        run_concurrently(
            store.spark,
            partial(_raise_on_orphans, orphans),
            partial(_raise_on_conflicts, conflicts),
        )


def _remap_foreign_keys(
    rows: DataFrame, mappings: Mapping[str, DataFrame]
) -> DataFrame:
    key, sample = rows.columns[0], sample_keys(rows)
    for column, mapping in mappings.items():
        rows = remap_key(
            rows, column, mapping, keep_unmapped=True, spread_by=key, sample=sample
        )
    return rows


def _drop_merged_duplicates(
    rows: DataFrame, graph: KeyGraph, table: str, survivors: DataFrame
) -> DataFrame:
    """Drop duplicates and remap self-referencing keys, nulling any that would become self-loops."""
    key = graph.keys[table]
    rows = rows.join(survivors.toDF(key, "_survivor"), key, "left_anti")
    for fk in (r.column for r in graph.into(table) if r.child == table):
        remapped_df = _remap_foreign_keys(
            rows.selectExpr("*", f"{fk} AS _before"), {fk: survivors}
        )
        new_value = F.expr(f"if({fk} = {key} AND _before != {key}, NULL, {fk})")
        rows = remapped_df.withColumn(fk, new_value).drop("_before")
    return rows


def _move_rows(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    condition: Column,
    *,
    source: str = "",
    target: str = "",
) -> dict[str, DataFrame]:
    """Move matching rows and their dependents from ``<source><name>`` to ``<target><name>``.

    Tables are processed parents first. Each is split in a single pass, with the moved rows
    appended to the target. Returns the keys moved out of each table.
    """
    moved_keys: dict[str, DataFrame] = {}
    for name in (table, *graph.dependents(table)):
        rows = store[source + name]
        schema = store.schema(name)
        key = graph.keys[name]
        if source:
            # The source and target schemas may have drifted, so merge them to avoid losing data.
            schema = add_columns(schema, store.schema(source + name))
            rows = conform_to_schema(rows, schema)
        should_move = condition if name == table else F.lit(False)
        for reference in (r for r in graph.out_of(name) if r.parent in moved_keys):
            flag = f"_{reference.column}_left"
            parents = (
                moved_keys[reference.parent]
                .toDF(reference.column)
                .withColumn(flag, F.lit(True))
            )
            rows = look_up(rows, parents, reference.column, "left", spread_by=key)
            should_move |= F.col(flag)
        flagged_df = rows.select(
            *schema.names, should_move.eqNullSafe(True).alias("_leaves")
        )
        target_table = target + name
        staged_df = store.stage_split(
            source + name,
            flagged_df,
            schema,
            keep=~F.col("_leaves"),
            others=target_table,
            append_to=[target_table],
        )
        store.declare(target_table, schema)
        moved_keys[name] = staged_df.where("_leaves").select(key)
    return moved_keys


def _share_out(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    archive: Mapping[str, DataFrame],
    prefix: str,
) -> DataFrame:
    """Archive referenced parent rows, also keeping those still in use. Return the archived rows."""
    key = graph.keys[table]
    schema = store.schema(table)
    live_df = store[table]
    old_archive_df = store.read_or_create(prefix + table, schema)
    combined_df = live_df.unionByName(
        old_archive_df.join(live_df, key, "left_anti"), allowMissingColumns=True
    )
    required_df = graph.needed(archive, table, combined_df, old_archive_df.select(key))
    archive_df = store.stage(prefix + table, required_df, schema)
    live_only_keys = live_df.join(archive_df, key, "left_anti").select(key)
    store.stage(table, graph.needed(store, table, live_df, live_only_keys), schema)
    return archive_df


def _restore_missing_parents(
    store: TableStore, graph: KeyGraph, table: str, restored: TableProvider, prefix: str
) -> DataFrame:
    """Restore the missing parents of restored rows. Return all archived parents they reference."""
    key = graph.keys[table]
    live_df = store[table]
    archive_df = store[prefix + table]
    required_df = graph.needed(
        restored, table, archive_df, archive_df.select(key).limit(0)
    )
    missing_df = conform_to_schema(
        required_df.join(live_df, key, "left_anti"), store.schema(table)
    )
    staged_df = store.stage(table, live_df.unionByName(missing_df), store.schema(table))
    archive_only_keys = archive_df.join(staged_df, key, "left_anti").select(key)
    archive = {name: store[prefix + name] for name in graph.keys}
    retained_df = graph.needed(archive, table, archive_df, archive_only_keys)
    store.stage(prefix + table, retained_df, store.schema(prefix + table))
    return required_df


def _unique_keys(
    graph: KeyGraph, table: str, rules: Mapping[str, Sequence[Rule]]
) -> list[tuple[str, ...]]:
    declared_keys = (
        rule.columns for rule in rules.get(table, ()) if isinstance(rule, Unique)
    )
    return [(graph.keys[table],), *declared_keys]


def _find_key_conflicts(
    table: str, columns: Sequence[str], restored_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    shared_keys = (
        restored_df.select(*columns)
        .distinct()
        .intersect(live_df.select(*columns).distinct())
    )
    message = f"values of {table} ({', '.join(columns)}) are in use again"
    return shared_keys.select(F.lit(message).alias("problem"))


def _find_name_conflicts(
    table: str, key: str, name_col: Column, restored_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    joined_df = restored_df.select(key, name_col.alias("_then")).join(
        live_df.select(key, name_col.alias("_now")), key
    )
    message = f"keys of {table} now stand for another name"
    return joined_df.where("NOT (_then <=> _now)").select(
        F.lit(message).alias("problem")
    )


def _raise_on_conflicts(conflicts: Iterable[DataFrame]) -> None:
    if conflict_counts := sorted(
        union_all(conflicts).groupBy("problem").count().collect()
    ):
        raise IntegrityError(
            "; ".join(f"{count} {message}" for message, count in conflict_counts)
        )


def _raise_on_orphans(uses: Iterable[DataFrame]) -> None:
    orphan_counts = (
        union_all(uses).groupBy("reference").agg(F.sum("row_count")).collect()
    )
    if orphan_counts:
        raise IntegrityError(
            "; ".join(
                f"{count} values of {name} would lose their parent"
                for name, count in orphan_counts
            )
        )
