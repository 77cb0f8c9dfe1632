"""Schema evolution for the results table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from lapledger.operators.evolution import (
    add_columns,
    allow_nulls,
    conform_to_schema,
    drop_columns,
    retype_columns,
)
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.sources.store import TableStore, publishing

# Maps each initially non-nullable result column to its source column.
TARGET_TO_SOURCE_COLUMNS = {
    "driver_id": "src_driver_id",
    "team_id": "constructor_id",
    "race_id": "src_race_id",
    "start_position": "grid",
    "finish_position": "finish_position",
    "car_number": "car_number",
    "quali_position": None,
}


def relax_nullability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the required result columns that must become nullable before the source can be loaded.

    The initial schema, with only those columns made nullable, is published as the schema of the
    empty table ``relaxed_race_results``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        null_counts = count_source_nulls(store["src_results"], TARGET_TO_SOURCE_COLUMNS)
        report = store.stage("required_column_gaps", null_counts)
        relaxed_schema = allow_nulls(
            INITIAL_SCHEMAS["race_results"], _columns_with_nulls(report)
        )
        store.declare("relaxed_race_results", relaxed_schema)
        return report


def count_source_nulls(
    df: DataFrame, column_mapping: Mapping[str, str | None]
) -> DataFrame:
    """Count the source rows that would be null in each target column, in a single scan."""
    count_exprs = []
    for target, source in column_mapping.items():
        label, non_null_expr = (
            (f"'{source}'", f"count({source})") if source else ("string(NULL)", "0")
        )
        count_exprs.append(
            f"struct('{target}' AS column_name, {label} AS source_column,"
            f" count(*) AS source_rows, count(*) - {non_null_expr} AS null_rows)"
        )
    null_counts = df.selectExpr(f"inline(array({', '.join(count_exprs)}))")
    return null_counts.selectExpr("*", "null_rows > 0 AS must_allow_null")


def _columns_with_nulls(null_counts: DataFrame) -> list[str]:
    return [row.column_name for row in null_counts.where("must_allow_null").collect()]


def append_with_schema_evolution(store: TableStore, table: str, df: DataFrame) -> None:
    """Append rows with a newer schema, first adding columns and relaxing nullability as needed.

    Existing files are not rewritten, so their rows read as null in the added columns.
    """
    store.adopt(table)
    schema = store.schema(table)
    incoming_columns = {name: name for name in df.columns}
    required = {
        field.name: incoming_columns.get(field.name)
        for field in schema
        if not field.nullable
    }
    if required:
        schema = allow_nulls(
            schema, _columns_with_nulls(count_source_nulls(df, required))
        )
    schema = add_columns(schema, df.schema)
    store.declare(table, schema)
    store.append(table, conform_to_schema(df, schema))


def rewrite_with_schema_changes(
    store: TableStore,
    table: str,
    *,
    retype: Mapping[str, DataType] | None = None,
    drop: Collection[str] = (),
) -> None:
    """Cast and drop columns by rewriting the table, since Parquet supports neither in place."""
    schema = drop_columns(retype_columns(store.schema(table), retype or {}), drop)
    store.stage(table, conform_to_schema(store[table], schema), schema)
