"""Join and union helpers shared across the library."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Iterable[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary that has one row per key, using null-safe equality.

    Prefer this to a plain join directly before or after an aggregation on the same keys. A plain
    join shares its partitioning with the aggregation, which prevents adaptive query execution from
    splitting a skewed key across tasks. A null-safe join gets its own shuffles.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(summary_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where Spark underestimates broadcast cost (exploded rows, loops)."""
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
