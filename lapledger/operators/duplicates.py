"""Deduplication and record versioning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary
from lapledger.operators.ordering import (
    OrderedGroups,
    hot_group_condition,
    next_row,
    previous_row,
    sum_before,
)
from lapledger.operators.pruning import split_by_candidate_keys
from lapledger.sources.scratch import materialize


def get_latest_versions(
    df: DataFrame, key: str | list[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, breaking ties arbitrarily.

    Spark also applies the row number filter before the shuffle, so each task shuffles at most
    one row per key regardless of skew.
    """
    window = Window.partitionBy(key).orderBy(F.desc(version_col))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Rows are also deduplicated map-side, before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*keys)
    return (
        df.withColumn("_copy", F.row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )


def build_version_history(df: DataFrame, key: str, effective_col: str) -> DataFrame:
    """Build an SCD Type 2 history with ``version_number``, ``valid_from`` and ``valid_to``.

    A row with the same values as the previous row does not start a new version. Rows that match
    on ``key`` and ``effective_col`` must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in (key, effective_col)]
    is_hot_key = hot_group_condition(df, key)
    if is_hot_key is not None:
        # Exact duplicates tie in the sort order, so drop them before a hot group is sliced.
        df = df.where(~is_hot_key).union(df.where(is_hot_key).distinct())
    versions = (
        OrderedGroups.of(df, [key], [effective_col], hot=is_hot_key)
        .with_running(previous=previous_row(*value_cols))
        .where(~F.col("previous").eqNullSafe(F.struct(*value_cols)))
        .with_running(earlier=sum_before("1"), following=next_row(effective_col))
    )
    return versions.rows.selectExpr(
        key,
        "int(nvl(earlier, 0) + 1) AS version_number",
        f"{effective_col} AS valid_from",
        f"following.{effective_col} AS valid_to",
        *value_cols,
    )


def get_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row.

    The result is usually small. Once it is materialized, Spark knows its size and can split the
    input into duplicate and unique rows without a shuffle.
    """
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def filter_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with duplicate ``keys``, shuffling only the key columns to find them."""
    return join_summary(
        df, materialize(get_duplicate_keys(df, keys)), keys, "left_semi"
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``keys`` and rows known to be unique.

    Rows with equal keys go to the same output. Only the key is shuffled, or a 40-bit hash for a
    composite key; hash collisions only add false positives to the candidates.
    """
    short_key = (
        F.shiftrightunsigned(F.xxhash64(*keys), 24) if len(keys) > 1 else F.col(keys[0])
    )
    keyed_df = df.withColumn("_short_key", short_key)
    candidates_df, unique_df = split_by_candidate_keys(
        keyed_df, get_duplicate_keys(keyed_df, ["_short_key"]), ["_short_key"]
    )
    return candidates_df.drop("_short_key"), unique_df.drop("_short_key")


def find_superseded_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Map each superseded row's id to ``survivor_id``, the highest id with the same ``keys``."""
    groups = df.groupBy(*keys).agg(
        F.max(row_id).alias("survivor_id"), F.count("*").alias("_n")
    )
    duplicates_df = join_summary(df, groups.where("_n > 1"), keys, "inner")
    return duplicates_df.select(row_id, "survivor_id").where(f"{row_id} != survivor_id")


def collapse_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Merge rows with the same ``keys`` into the row with the highest id.

    The survivor keeps its values, and its nulls are filled with the group's maximum for that
    column. ``rows_merged`` is the group size. Rows known to be unique are not shuffled.
    """
    value_cols = [name for name in df.columns if name not in (*keys, row_id)]
    candidates_df, unique_df = split_duplicate_candidates(df, keys)
    merged_df = candidates_df.groupBy(*keys).agg(
        F.max(F.struct(row_id, *value_cols)).alias("_survivor"),
        F.expr("count(*) AS rows_merged"),
        *(F.max(name).alias(name) for name in (row_id, *value_cols)),
    )
    fill_exprs = (
        f"nvl(_survivor.{c}, {c}) AS {c}" if c in value_cols else c for c in df.columns
    )
    survivors_df = merged_df.selectExpr(*fill_exprs, "rows_merged")
    return unique_df.selectExpr("*", "1L AS rows_merged").union(survivors_df)


def find_conflicting_values(
    df: DataFrame, keys: Sequence[str], row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per duplicate group and integer column with conflicting non-null values."""
    summary_structs = ", ".join(
        f"struct('{name}' AS column_name, int(min({name})) AS lowest, int(max({name})) AS highest,"
        f" int(max_by({name}, {row_id})) AS survivor_value)"
        for name in columns
    )
    duplicates_df = filter_duplicate_rows(df, keys)
    groups = duplicates_df.groupBy(*keys).agg(
        F.expr(f"max({row_id}) AS survivor_id"),
        F.expr("count(*) AS group_size"),
        F.expr(f"array({summary_structs}) AS summaries"),
    )
    return (
        groups.where("group_size > 1")
        .selectExpr("survivor_id", "group_size", "inline(summaries)")
        .where("lowest < highest")
        .select(
            "survivor_id",
            "column_name",
            "group_size",
            "lowest",
            "highest",
            "survivor_value",
        )
    )
