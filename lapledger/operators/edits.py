"""Small updates and deletes whose validation and write cost scales with the affected rows.

Validation covers only the matched rows and the rows that could collide with or reference them.
Only files that contain matched rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import ForeignKey, Rule, UniqueName, ValueRule
from lapledger.operators.mutations import survives_delete, update_where
from lapledger.operators.pruning import near_keys
from lapledger.operators.references import KeyGraph
from lapledger.sources.rewrite import rewrite_files
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore


@dataclass(frozen=True)
class Edit:
    """Set ``values`` (literals or Columns) on rows matching a SQL predicate. None deletes them."""

    where: str
    values: Mapping[str, Any] | None

    def __str__(self) -> str:
        set_clause = ", ".join(
            f"{name} = {value!r}" for name, value in (self.values or {}).items()
        )
        return f"{'DELETE' if self.values is None else f'SET {set_clause}'} WHERE {self.where}"

    @property
    def assignments(self) -> dict[str, Column]:
        return {name: F.lit(value) for name, value in (self.values or {}).items()}

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the edit applied."""
        if self.values is None:
            return df.where(survives_delete(F.expr(self.where)))
        return update_where(df, F.expr(self.where), self.assignments)


@dataclass(frozen=True)
class EditResult:
    """The matched rows as ``old`` and ``new`` (null for a delete), and any rejection reason."""

    changes: DataFrame
    refusal: str | None


def try_edit(
    store: TableStore, graph: KeyGraph, table: str, edit: Edit, rules: Sequence[Rule]
) -> EditResult:
    """Validate and stage an edit, or reject it entirely. Existing violations do not block it.

    The edit is rejected if an assigned value cannot be cast to its column type or violates a
    value rule or foreign key, if it introduces duplicates on a unique key, or if it removes a key
    that is still referenced.
    """
    schema = store.schema(table)
    if unknown_cols := sorted(edit.assignments.keys() - set(schema.names)):
        raise ValueError(f"Cannot set {', '.join(unknown_cols)} in {table}")
    casts = {
        name: v.try_cast(schema[name].dataType) for name, v in edit.assignments.items()
    }
    new_row = F.struct(
        *(casts.get(name, F.col(name)).alias(name) for name in schema.names)
    )
    cast_failures = (
        F.when(v.isNotNull() & casts[n].isNull(), n)
        for n, v in edit.assignments.items()
    )
    changes = materialize(
        store[table]
        .where(edit.where)
        .select(
            F.struct(*schema.names).alias("old"),
            F.when(F.lit(edit.values is not None), new_row).alias("new"),
            F.coalesce(*cast_failures, F.lit(None).cast("string")).alias("unfit"),
        )
    )
    violations_df = union_all(
        _find_edit_violations(store, graph, table, edit, rules, changes)
    )
    violation_counts = (
        violations_df.groupBy("objection").agg(F.sum("row_count")).collect()
    )
    if not violation_counts:
        rewrite_files(store, table, F.expr(edit.where), edit.applied_to)
    rejection_reason = "; ".join(
        f"{count} {message}" for message, count in sorted(violation_counts)
    )
    return EditResult(changes.drop("unfit"), rejection_reason or None)


def _find_edit_violations(
    store: TableStore,
    graph: KeyGraph,
    table: str,
    edit: Edit,
    rules: Sequence[Rule],
    changes: DataFrame,
) -> Iterator[DataFrame]:
    """Yield DataFrames of violations (``objection``, ``row_count``), all empty for a valid edit."""
    yield changes.dropna(subset="unfit").selectExpr(
        "'values do not fit the type of ' || unfit AS objection", "1L AS row_count"
    )
    unmatched_df = store[table].where(survives_delete(F.expr(edit.where)))
    updated_df = changes.where("new IS NOT NULL").select("new.*")

    for rule in rules:
        if edit.assignments.keys().isdisjoint(rule.columns):
            continue
        if isinstance(rule, ValueRule):
            violations_df = updated_df.where(rule.broken).selectExpr("1L AS row_count")
        elif isinstance(rule, ForeignKey):
            violations_df = _find_orphan_keys(updated_df, rule, store[rule.parent])
        else:
            violations_df = _find_new_duplicates(changes, unmatched_df, rule)
        message = F.lit(f"more rows of {table} would break {rule}")
        yield violations_df.select(message.alias("objection"), "row_count")

    key = updated_df.columns[0]
    if graph.into(table) and (edit.values is None or key in edit.values):
        tables_after_edit = {r.child: store[r.child] for r in graph.into(table)}
        tables_after_edit[table] = unmatched_df.union(updated_df)
        removed_keys = changes.select(f"old.{key}").subtract(updated_df.select(key))
        yield graph.uses(tables_after_edit, table, removed_keys).selectExpr(
            "'values of ' || reference || ' would lose their parent' AS objection",
            "row_count",
        )


def _find_orphan_keys(
    df: DataFrame, rule: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    parent_keys = parent_df.select(F.col(parent_df.columns[0]).alias(rule.column))
    return rule.offending_keys(
        df, {rule.parent: parent_keys.join(df, rule.column, "left_semi")}
    )


def _find_new_duplicates(
    changes: DataFrame, unmatched_df: DataFrame, rule: Rule
) -> DataFrame:
    """Return the duplicate groups that the edit creates or adds to, each with its ``row_count``."""
    normalize = name_key if isinstance(rule, UniqueName) else F.col

    def build_key(prefix: str) -> Column:
        return F.struct(
            *(normalize(prefix + name).alias(name) for name in rule.columns)
        )

    changed_keys = changes.select(
        build_key("new.").alias("now"), build_key("old.").alias("before")
    )
    candidates_df = near_keys(unmatched_df, changes.select("new.*"), rule.columns[0])
    candidate_keys = candidates_df.select(
        build_key("").alias("now"), build_key("").alias("before")
    )
    return (
        changed_keys.union(
            join_summary(
                candidate_keys,
                changed_keys.select("now").distinct(),
                ["now"],
                "left_semi",
            )
        )
        .groupBy("now")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(before) != max(before) AS mixed"),
        )
        .where("mixed")
    )
