"""Upsert source rows into a table with surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.duplicates import filter_duplicate_rows
from lapledger.operators.evolution import conform_to_schema
from lapledger.operators.keys import assign_surrogate_keys
from lapledger.operators.mutations import insert_rows
from lapledger.operators.ordering import hot_group_condition
from lapledger.operators.pruning import split_by_candidate_keys
from lapledger.sources.scratch import COMPRESSION_OPTIONS, materialize

# Writes rows in one pass and returns the written rows split by a condition: (matching, rest).
SplitWriter = Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    ``existing`` holds the target rows, with an ``action`` of 'updated' or 'kept'.
    ``inserted`` holds the new rows with their surrogate keys, in the same schema.
    ``refused`` holds the rejected source rows, with their ``reason``.
    ``sharing`` is the subset of ``rows`` with duplicate merge keys.
    """

    existing: DataFrame
    inserted: DataFrame
    refused: DataFrame
    sharing: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The full table after the merge."""
        return insert_rows(self.existing, self.inserted)


def _write_to_scratch(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(rows, COMPRESSION_OPTIONS)
    return materialized.where(condition), materialized.where(~condition)


def merge(
    target: DataFrame,
    source: DataFrame,
    *,
    on: Sequence[Column | str],
    update: Sequence[str],
    key: str,
    key_order: Sequence[Column | str],
    used_keys: DataFrame | None = None,
    insert_repeats: bool = False,
    write: SplitWriter | None = None,
    cluster_by: str | None = None,
    source_is_stored: bool = False,
) -> MergeResult:
    """Upsert ``source`` into ``target``: update matched rows and insert unmatched source rows.

    Args:
        target: The current table.
        source: Rows using the target's column names. A row with a non-null ``reason`` failed
            upstream validation; it is rejected and does not make any other row ambiguous. The
            source is computed once, so updates, inserts and rejections all see the same rows.
        on: The merge keys: columns, or expressions valid on both sides, compared for equality.
            Nulls never match. One source row may match many target rows.
        update: The columns to copy from the source on a match. Nulls overwrite existing values.
        key: The surrogate key column. New keys continue from the current maximum.
        key_order: The order in which keys are assigned to inserted rows.
        used_keys: The ``key`` values to continue from; defaults to the target's. Include keys
            referenced by other tables, or a new row may become the parent of their orphaned rows.
        insert_repeats: Source rows with duplicate merge keys are rejected as 'ambiguous'. With
            this flag they are all inserted instead, provided that they match no target row.
            An empty target then skips both matching and ``write``.
        write: Writes existing and incoming rows separately, by default to a scratch table.
            Existing rows are final by then, so a large table can reuse their files to save a copy.
        cluster_by: If this column is in ``on``, rows with the same value are co-located in the
            shuffle and the output, which greatly improves compression. Disabled by a hot value.
        source_is_stored: The source is a plain scan of a stored table, so skip materializing it.
    """
    derived_keys = {f"_on_{i}": c for i, c in enumerate(on) if not isinstance(c, str)}
    merge_keys = [*(c for c in on if isinstance(c, str)), *derived_keys]
    if "reason" not in source.columns:
        source = source.selectExpr("*", "string(NULL) AS reason")
    if not source_is_stored:
        source = materialize(source, COMPRESSION_OPTIONS)
    target_casts = {
        c: F.col(c).cast(dtype) for c, dtype in target.dtypes if c in source.columns
    }
    valid_source = (
        source.where("reason IS NULL").withColumns(target_casts).drop("reason")
    )
    pruned_source = _prune_columns(valid_source, [*target.columns, *key_order])
    used_keys = target if used_keys is None else used_keys
    invalid_source = source.dropna(subset="reason")
    if insert_repeats and target.isEmpty():
        existing = target.withColumn("action", F.lit("kept"))
        new_rows = assign_surrogate_keys(pruned_source, key, key_order, after=used_keys)
        inserted = conform_to_schema(
            new_rows.withColumn("action", F.lit("inserted")), existing.schema
        )
        duplicates = filter_duplicate_rows(
            inserted.withColumns(derived_keys), merge_keys
        ).drop(*derived_keys)
        return MergeResult(
            existing=existing,
            inserted=inserted,
            refused=invalid_source,
            sharing=duplicates,
        )

    tagged_inputs = target.withColumn("_new", F.lit(False)), pruned_source.withColumn(
        "_new", F.lit(True)
    )
    combined = union_all(tagged_inputs)
    action_expr = f"""
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in merge_keys)}
                 THEN if(_new, 'inserted', 'kept')
             WHEN NOT _new THEN if(_offers = 1, 'updated', 'kept')
             WHEN _holders = 0 AND (_offers = 1 OR {insert_repeats}) THEN 'inserted'
             WHEN _offers > 1 THEN 'ambiguous' END"""
    value_exprs = (
        f"if(action = 'updated', _offer.{c}, {c}) AS {c}" if c in update else c
        for c in combined.drop("_new").columns
    )
    classified = (
        _with_key_summary(
            combined.withColumns(derived_keys), merge_keys, update, cluster_by
        )
        .withColumn("action", F.expr(action_expr))
        .dropna(subset="action")
        .selectExpr(
            *value_exprs, "action", "nvl(nullif(_holders, 0), _offers) > 1 AS _sharing"
        )
    )
    merged_target, incoming = (write or _write_to_scratch)(
        classified, F.col("action").isin("updated", "kept")
    )

    new_rows = assign_surrogate_keys(
        incoming.where("action = 'inserted'"), key, key_order, after=used_keys
    )
    existing = merged_target.select(*target.columns, "action", "_sharing")
    inserted = conform_to_schema(new_rows, existing.schema)

    # Source-only columns were pruned before the shuffle, so re-read rejected rows from the source.
    ambiguous_keys = (
        incoming.where("action = 'ambiguous'")
        .withColumns(derived_keys)
        .select(*merge_keys)
    )
    candidates, _ = split_by_candidate_keys(
        valid_source.withColumns(derived_keys), ambiguous_keys, merge_keys
    )
    ambiguous = conform_to_schema(
        join_summary(candidates, ambiguous_keys.distinct(), merge_keys, "left_semi"),
        source.schema,
    )
    return MergeResult(
        existing=existing.drop("_sharing"),
        inserted=inserted.drop("_sharing"),
        refused=invalid_source.union(ambiguous.fillna("ambiguous", "reason")),
        sharing=existing.union(inserted).where("_sharing").drop("_sharing"),
    )


def _prune_columns(rows: DataFrame, required_cols: Sequence[Column | str]) -> DataFrame:
    """Select the required columns, or all if one is an expression, which could reference any."""
    if all(isinstance(column, str) for column in required_cols):
        return rows.select(*(name for name in rows.columns if name in required_cols))
    return rows


def _with_key_summary(
    rows: DataFrame, keys: Sequence[str], update: Sequence[str], cluster_by: str | None
) -> DataFrame:
    """Add each key's target row count, source row count and one source row's update values.

    Both sides are shuffled once, with no many-to-many join. Rows with a hot key are not shuffled:
    their aggregates are broadcast, which is safe as there are no more hot keys than tasks.
    """
    aggregates = {
        "_holders": F.expr("count_if(NOT _new)"),
        "_offers": F.expr("count_if(_new)"),
        "_offer": F.first(F.when(F.col("_new"), F.struct(*update)), ignorenulls=True),
    }
    key_window = Window.partitionBy(*sorted(keys, key=lambda name: name != cluster_by))
    window_exprs = {name: value.over(key_window) for name, value in aggregates.items()}
    if cluster_by in keys and hot_group_condition(rows, cluster_by) is None:
        return rows.repartition(cluster_by).withColumns(window_exprs)
    is_hot = hot_group_condition(rows, *keys)
    if is_hot is None:
        return rows.withColumns(window_exprs)
    hot_summary = (
        rows.where(is_hot)
        .groupBy(*keys)
        .agg(*(v.alias(name) for name, v in aggregates.items()))
    )
    hot_rows = join_summary(rows.where(is_hot), F.broadcast(hot_summary), keys)
    return rows.where(~is_hot).withColumns(window_exprs).unionByName(hot_rows)
