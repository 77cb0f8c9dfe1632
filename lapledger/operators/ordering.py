"""Skew-resistant row numbers, running aggregates, ranks and medians.

A window sorts each group in a single task, or the whole table if it is unpartitioned. This module
instead range-partitions large inputs by the sort order. Each partition is processed independently
and then adjusted using a small summary of the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.session import shuffle_partitions
from lapledger.sources.scratch import materialize

# Up to this many rows, sorting in one task is faster than distributing the sort.
SMALL_GROUP_ROWS = 20_000
# Expected number of rows sampled from a group of that size when detecting hot groups.
_SAMPLED_ROWS = 200

_SLICE = "_slice"
_SLOT = "_slot"


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition id and the zero-based index within it.

    Range boundaries come from a sample, so the result is materialized: every later read,
    including a retry after an executor failure, must see the same partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return materialize(
        partitioned.selectExpr(
            "*", f"spark_partition_id() AS {_SLICE}", f"{index_expr} AS {_SLOT}"
        )
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    first: int = 1,
    step: int = 1,
) -> DataFrame:
    """Assign gapless global row numbers, which are deterministic if ``order_by`` has no ties."""
    partitioned = _range_partition(rows, order_by)
    has_multiple_partitions = len(partitioned.inputFiles()) > 1
    sizes = (
        dict(partitioned.groupBy(_SLICE).count().collect())
        if has_multiple_partitions
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_expr = f"nvl(get(array({', '.join(map(str, offsets))}), {_SLICE}), 0)"
    row_number = F.expr(f"({offset_expr} + {_SLOT}) * {step} + {first}")
    return partitioned.withColumn(output_col, row_number).drop(_SLICE, _SLOT)


def hot_group_condition(rows: DataFrame, *keys: str) -> Column | None:
    """Return a predicate on ``keys`` that selects hot (skewed) groups, or None if there are none.

    A group is hot if it is large and exceeds the average row count per task, so there are never
    more hot groups than tasks. Sampling is sufficient, as the result only affects plan selection.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    fraction = _SAMPLED_ROWS / max(SMALL_GROUP_ROWS, _SAMPLED_ROWS)
    sample = rows.select(*keys).sample(fraction, seed=0)
    large_groups = (
        sample.groupBy(key_hash)
        .count()
        .where(F.col("count") > SMALL_GROUP_ROWS * fraction)
    )
    top_groups = large_groups.orderBy(F.desc("count")).take(num_partitions)
    avg_partition_size = sample.count() // num_partitions if top_groups else 0
    hot_hashes = [
        group_hash for group_hash, size in top_groups if size > avg_partition_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class Running:
    """An aggregate over the rows preceding or following the current row; null if there are none.

    ``combine`` merges the partition-local result with the result from other partitions. Without
    an ``aggregate``, the adjacent row's value is used, as in ``lag`` or ``lead``.
    """

    value: Column
    aggregate: Callable[[Column], Column] | None
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def sum_before(expr: str) -> Running:
    """Sum an expression over the preceding rows in the group."""
    return Running(F.expr(expr), F.sum, _null_safe_add)


def sum_after(expr: str) -> Running:
    """Sum an expression over the following rows in the group."""
    return replace(sum_before(expr), looks_ahead=True)


def max_before(expr: str) -> Running:
    """Take the maximum of an expression over the preceding rows in the group."""
    return Running(F.expr(expr), F.max, F.greatest)


def previous_row(*columns: str) -> Running:
    """Select columns from the previous row in the group as a struct, like ``lag``."""
    return Running(F.struct(*columns), None, F.coalesce)


def next_row(*columns: str) -> Running:
    """Select columns from the next row in the group as a struct, like ``lead``."""
    return replace(previous_row(*columns), looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted groups of rows over which running aggregates can be computed."""

    _parts: Sequence[_WindowedGroups | _RangePartitionedGroups]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        hot: Column | None,
    ) -> OrderedGroups:
        """Group rows by ``keys`` and sort ascending by ``order_by``, which must have no ties.

        Only ``hot`` groups are range-partitioned, as that costs an extra shuffle and a scratch
        table. Get the predicate by calling :func:`hot_group_condition` on the cheapest table
        that shows the skew.
        """
        if hot is None:
            return cls([_WindowedGroups(rows, keys, order_by)])
        windowed = _WindowedGroups(rows.where(~hot), keys, order_by)
        return cls(
            [windowed, _RangePartitionedGroups.of(rows.where(hot), keys, order_by)]
        )

    @property
    def rows(self) -> DataFrame:
        """All rows with their running aggregates, in no particular order."""
        return union_all(part.rows.drop(_SLICE, _SLOT) for part in self._parts)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows within each group."""
        return OrderedGroups(
            [replace(p, rows=p.rows.where(condition)) for p in self._parts]
        )

    def with_running(self, **columns: Running) -> OrderedGroups:
        """Add a column for each running aggregate."""
        return OrderedGroups(
            [replace(p, rows=p.with_running(columns)) for p in self._parts]
        )


@dataclass(frozen=True)
class _WindowedGroups:
    """Groups that each fit in one task and can use a regular window."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def with_running(self, columns: dict[str, Running]) -> DataFrame:
        return self.rows.withColumns(
            {
                name: _aggregate_over_window(r, r.value, self.keys, self.order)
                for name, r in columns.items()
            }
        )


@dataclass(frozen=True)
class _RangePartitionedGroups:
    """Groups that are split across range partitions.

    Only a partition's first and last groups (``edges``) can span other partitions. The broadcast
    tables have one row per boundary group, so at most two rows per partition.
    """

    rows: DataFrame
    keys: Sequence[str]
    edges: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _RangePartitionedGroups:
        partitioned = _range_partition(rows, [*keys, *order_by])
        group_key = F.struct(*keys)
        boundary_keys = F.array_distinct(
            F.array(F.min_by(group_key, _SLOT), F.max_by(group_key, _SLOT))
        )
        boundaries = (
            partitioned.groupBy(_SLICE)
            .agg(boundary_keys.alias("ends"))
            .select(_SLICE, F.inline("ends"))
        )
        return cls(partitioned, keys, boundaries)

    def with_running(self, columns: dict[str, Running]) -> DataFrame:
        partition_keys = [_SLICE, *self.keys]
        local_results = _WindowedGroups(
            self.rows, partition_keys, [_SLOT]
        ).with_running(columns)

        boundary_rows = join_summary(
            self.rows, F.broadcast(self.edges), partition_keys, "left_semi"
        )
        partial_aggs = boundary_rows.groupBy(*partition_keys).agg(
            *(
                _partial_aggregate(running).alias(name)
                for name, running in columns.items()
            )
        )
        carry_exprs = {
            f"_far_{n}": _aggregate_over_window(r, F.col(n), self.keys, [_SLICE])
            for n, r in columns.items()
        }
        carry_values = partial_aggs.withColumns(carry_exprs).select(
            *partition_keys, *carry_exprs
        )

        combined = {
            n: r.combine(F.col(n), F.col(f"_far_{n}")) for n, r in columns.items()
        }
        return (
            join_summary(local_results, F.broadcast(carry_values), partition_keys)
            .withColumns(combined)
            .drop(*carry_exprs)
        )


def _aggregate_over_window(
    running: Running, value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys)
    if running.aggregate is None:
        return (F.lead if running.looks_ahead else F.lag)(value).over(
            window.orderBy(*order_by)
        )
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
    window = window.orderBy(*map(F.desc if running.looks_ahead else F.asc, order_by))
    return running.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _partial_aggregate(running: Running) -> Column:
    if running.aggregate is None:
        return (F.min_by if running.looks_ahead else F.max_by)(running.value, _SLOT)
    return running.aggregate(running.value)


def rank_by_score(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Rank rows within each group by descending score; ties share a rank.

    The window processes one row per distinct score. Count-based scores have low cardinality:
    k distinct counts require a total of about k * k / 2.
    """
    score_counts = rows.groupBy(*keys, *score_cols).count()
    higher_count = _aggregate_over_window(
        sum_after("count"), F.col("count"), keys, score_cols
    )
    ranks = score_counts.select(
        *keys, *score_cols, (F.coalesce(higher_count, F.lit(0)) + 1).alias(output_col)
    )
    return join_summary(rows, ranks, [*keys, *score_cols])


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    hot: Column | None,
) -> DataFrame:
    """Return one row per group with the exact median of its non-null values.

    Spark's ``median`` holds a group's values in memory, so ``hot`` groups are sorted instead.
    """
    rows = rows.dropna(subset=value_col)
    if hot is None:
        return rows.groupBy(*keys).agg(F.median(value_col).alias(output_col))
    value_counts = rows.where(hot).groupBy(*keys, value_col).count()
    cumulative_counts = _RangePartitionedGroups.of(
        value_counts, keys, [value_col]
    ).with_running({"below": sum_before("count"), "above": sum_after("count")})
    middle_values = cumulative_counts.where(
        "abs(nvl(below, 0) - nvl(above, 0)) <= count"
    )
    medians = middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
    return medians.unionByName(
        exact_median(rows.where(~hot), keys, value_col, output_col, hot=None)
    )
