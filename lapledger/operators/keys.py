"""Surrogate key generation and helpers for loading lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.ordering import number_rows
from lapledger.session import run_concurrently, shuffle_partitions

# Maximum number of rows that one input row is exploded into in a single step.
RUN_LENGTH = 100_000


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 if it has no values."""
    return df.selectExpr(f"nvl(max({key}), 0)").first()[0]


def assign_surrogate_keys(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], *, after: DataFrame
) -> DataFrame:
    """Assign consecutive keys to new rows, continuing from the maximum ``key`` in ``after``."""
    numbered, max_key = run_concurrently(
        rows.sparkSession,
        lambda: number_rows(rows, order_by, key),
        lambda: get_max_key(after, key),
    )
    return numbered.withColumn(key, F.col(key) + max_key)


def find_new_names(
    rows: DataFrame,
    name_col: str,
    *,
    known: DataFrame,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated names missing from ``known``, keeping the spelling that sorts first.

    Nulls and placeholders are excluded. Comparisons ignore case and trailing spaces.
    """
    key = name_key(name_col).alias("_name")
    distinct_names = (
        rows.dropna(subset=name_col).groupBy(key).agg(F.min(name_col).alias(name_col))
    )
    for placeholder in placeholders:
        distinct_names = distinct_names.where(
            F.col("_name") != name_key(F.lit(placeholder))
        )
    return distinct_names.join(known.select(key).distinct(), "_name", "left_anti").drop(
        "_name"
    )


def number_by_value(
    rows: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Number each group's values from 1 in descending order; ties get separate row numbers.

    ``value_col`` must be a small integer type, which bounds the distinct values per group
    regardless of group size. The value counts give each value a range of row numbers, and long
    ranges are split across tasks.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    ranges = (
        rows.groupBy(group_col, value_col)
        .count()
        .withColumn("last", F.sum("count").over(window))
    )
    chunks = ranges.selectExpr(
        "*", f"explode(sequence(last - count + 1, last, {RUN_LENGTH}L)) AS first"
    )
    row_number_expr = f"explode(sequence(first, least(first + {RUN_LENGTH - 1}, last))) AS {output_col}"
    repartitioned = chunks.repartition(
        shuffle_partitions(rows.sparkSession), group_col, "first"
    )
    return repartitioned.selectExpr(group_col, row_number_expr, value_col)
