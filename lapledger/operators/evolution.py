"""Schema evolution: add and drop columns, relax nullability and change data types."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def add_columns(schema: StructType, fields: Iterable[StructField]) -> StructType:
    """Append missing fields to the schema as nullable, since existing rows have no value."""
    new_fields = [
        StructField(f.name, f.dataType) for f in fields if f.name not in schema.names
    ]
    return StructType([*schema, *new_fields])


def allow_nulls(schema: StructType, names: Collection[str]) -> StructType:
    """Make the named columns nullable."""
    _require_columns(schema, names)
    return StructType(
        [StructField(f.name, f.dataType, f.nullable or f.name in names) for f in schema]
    )


def retype_columns(schema: StructType, types: Mapping[str, DataType]) -> StructType:
    """Change the data types of the named columns, preserving column order."""
    _require_columns(schema, types)
    return StructType(
        [StructField(f.name, types.get(f.name, f.dataType), f.nullable) for f in schema]
    )


def drop_columns(schema: StructType, names: Collection[str]) -> StructType:
    """Remove the named columns from the schema."""
    _require_columns(schema, names)
    return StructType([field for field in schema if field.name not in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a schema by name: cast types, fill missing ones with null, drop extras."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _require_columns(schema: StructType, names: Collection[str]) -> None:
    if missing := sorted(set(names) - set(schema.names)):
        raise ValueError(f"No such columns: {', '.join(missing)}")
