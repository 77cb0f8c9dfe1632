"""Data profiling: null counts, string lengths, cardinality and key uniqueness."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lapledger.operators.combine import join_summary, union_all
from lapledger.session import run_concurrently
from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import materialize

# 2 ** 14 registers per HyperLogLog sketch give a standard error of under 1%.
SKETCH_BITS = 14


def describe_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the null count and maximum string length of each schema column, in a single scan."""
    stats_exprs = []
    for ordinal, field in enumerate(schema, start=1):
        max_length = (
            f"max(length({field.name}))"
            if field.dataType == StringType()
            else "int(NULL)"
        )
        stats_exprs.append(
            f"struct('{field.name}' AS column_name, {ordinal} AS ordinal,"
            f" '{field.dataType.simpleString()}' AS data_type, {field.nullable} AS is_nullable,"
            f" count(*) AS row_count, count(*) - count({field.name}) AS null_count,"
            f" {max_length} AS max_length)"
        )
    return df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def count_nulls_and_distinct(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``null_count`` and ``distinct_count``.

    Columns of the same type are unpivoted and aggregated together. This shuffles single values,
    whereas ``count(DISTINCT ...)`` on every column would shuffle a copy of each row per column.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    value_counts = union_all(
        df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr("column_name", "value IS NULL AS missing", "count")
        for names in columns_by_type.values()
    )
    # Add a zero null count per column so that every column is reported even for an empty table.
    zero_counts = [(name, True, 0) for name in df.columns]
    return (
        value_counts.union(
            literal_rows(df.sparkSession, zero_counts, value_counts.schema)
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(missing, count, 0)) AS null_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
        )
    )


def profile_candidate_keys(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row of uniqueness and duplicate statistics per named candidate key.

    A row that is unique on a key is also unique on any superset of its columns. Only the minimal
    candidates are therefore counted over the full table, and the rest over their duplicate rows.
    """
    candidates_by_base: dict[str, list[str]] = defaultdict(list)
    for name, key in candidates.items():
        subkeys = (
            other for other, columns in candidates.items() if set(columns) <= set(key)
        )
        candidates_by_base[
            min(subkeys, key=lambda other: len(candidates[other]))
        ].append(name)

    def count_duplicates(table: DataFrame, name: str) -> DataFrame:
        key_counts = table.groupBy(*candidates[name]).agg(F.expr("count(*) AS n"))
        return key_counts.where("n > 1").withColumn("candidate", F.lit(name))

    def count_group_duplicates(base: str) -> DataFrame:
        base_duplicates = materialize(count_duplicates(df, base))
        supersets = [name for name in candidates_by_base[base] if name != base]
        if not supersets:
            return base_duplicates
        columns = sorted({column for name in supersets for column in candidates[name]})
        duplicate_rows = materialize(
            join_summary(
                df.select(columns), base_duplicates, candidates[base], "left_semi"
            )
        )
        return union_all(
            [
                base_duplicates,
                *(count_duplicates(duplicate_rows, name) for name in supersets),
            ]
        )

    spark = df.sparkSession
    row_count, *duplicates = run_concurrently(
        spark,
        df.count,
        *(partial(count_group_duplicates, base) for base in candidates_by_base),
    )
    # Add a group of size 1 per candidate so that candidates without duplicates are reported too.
    placeholders = literal_rows(
        spark, [(name, 1) for name in candidates], "candidate string, n long"
    )
    return (
        union_all([placeholders, *duplicates])
        .groupBy("candidate")
        .agg(
            F.expr(f"{row_count} - sum(n - 1) AS distinct_keys"),
            F.expr("count_if(n > 1) AS repeated_keys"),
            F.expr("sum(n - 1) AS surplus_rows"),
            F.expr(f"least(max(n), {row_count}) AS largest_group"),
            F.expr("max(n) = 1 AS holds"),
        )
    )


def estimate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the cardinality of each non-empty subset of ``columns``, shuffling only sketches."""
    subsets = [
        s for size in range(1, len(columns) + 1) for s in combinations(columns, size)
    ]
    # xxhash64 skips nulls, so hash each column first to distinguish (null, 1) from (1, null).
    hashed = df.selectExpr(
        *(f"xxhash64({name}) AS {name}" for name in columns)
    ).selectExpr(
        *(
            f"xxhash64({', '.join(subset)}) AS subset_{i}"
            for i, subset in enumerate(subsets)
        )
    )
    estimate_exprs = ", ".join(
        f"struct('{','.join(subset)}' AS key_columns, count(*) AS row_count,"
        f" hll_sketch_estimate(hll_sketch_agg(subset_{i}, {SKETCH_BITS})) AS distinct_estimate)"
        for i, subset in enumerate(subsets)
    )
    return hashed.selectExpr(f"inline(array({estimate_exprs}))")
