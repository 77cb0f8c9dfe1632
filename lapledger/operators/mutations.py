"""Insert, update and delete operations that return the resulting table as a new DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary
from lapledger.operators.evolution import conform_to_schema
from lapledger.operators.salting import look_up


def insert_rows(
    target: DataFrame, new_rows: DataFrame, *, by_position: bool = False
) -> DataFrame:
    """Append rows, cast to the target's types.

    Columns are matched by name and missing ones are null. With ``by_position``, all columns are
    matched by position instead.
    """
    aligned = new_rows.toDF(*target.columns) if by_position else new_rows
    return target.union(conform_to_schema(aligned, target.schema))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions see the pre-update values."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def survives_delete(condition: Column) -> Column:
    """Return a predicate for the rows a delete retains: those whose condition is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def update_from(
    df: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update columns from the source row with the same join key, including null values.

    Unmatched rows are unchanged, and null keys never match. The query fails if multiple source
    rows match one row.
    """
    joined = _join_unique_match(df, source, on, columns)
    new_values = {name: F.col(f"_new_{name}") for name in columns}
    return update_where(joined, F.col("_found"), new_values).select(*df.columns)


def remap_key(
    df: DataFrame,
    key_col: str,
    mapping: DataFrame,
    *,
    keep_unmapped: bool = False,
    found: str | None = None,
    spread_by: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Remap a key column using a two-column mapping of old key to new key.

    Each row is remapped once, so old and new keys may overlap. Unmapped keys become null because
    they could refer to a different row in the new key space; set ``keep_unmapped`` if the key
    space is unchanged. ``found`` names an output column that flags whether the key was mapped.
    The query fails if a referenced key is duplicated in the mapping.

    For a foreign key, pass the primary key of ``df`` as ``spread_by`` to salt skewed parent keys
    across tasks. See :func:`look_up` for ``sample``.
    """
    key_mapping = mapping.toDF(key_col, "key")
    joined = _join_unique_match(df, key_mapping, [key_col], ["key"], spread_by, sample)
    new_key = F.when(F.col("_found"), F.col("_new_key"))
    remapped = joined.withColumn(
        key_col, new_key.otherwise(F.col(key_col)) if keep_unmapped else new_key
    ).drop("_new_key")
    return (
        remapped.withColumnRenamed("_found", found)
        if found
        else remapped.drop("_found")
    )


def _join_unique_match(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    spread_by: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a ``_found`` flag and the unique matching source row's columns as ``_new_<column>``."""
    value_exprs = (F.expr(f"any_value({name}) AS _new_{name}") for name in columns)
    source_by_key = (
        source.dropna(subset=list(on))
        .groupBy(*on)
        .agg(F.expr("count(*) AS _found"), *value_exprs)
    )
    error_expr = f"raise_error('Several source rows match on {', '.join(on)}')"
    found = F.expr(f"if(_found > 1, {error_expr}, _found IS NOT NULL)")
    if spread_by is None:
        return join_summary(df, source_by_key, on).withColumn("_found", found)
    joined = look_up(df, source_by_key, on, "left", spread_by=spread_by, sample=sample)
    return joined.select(*df.columns, *source_by_key.drop(*on).columns).withColumn(
        "_found", found
    )
