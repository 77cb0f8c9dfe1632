"""Populate the warehouse lookup tables from manually entered race sheets and seed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.functions.text import name_key
from lapledger.operators.combine import union_all
from lapledger.operators.constraints import find_value_violations, require_unique
from lapledger.operators.evolution import conform_to_schema
from lapledger.operators.keys import (
    assign_surrogate_keys,
    get_max_key,
    find_new_names,
    number_by_value,
)
from lapledger.operators.mutations import update_where
from lapledger.rules import MAX_TEXT_LENGTH, fits_text
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.session import run_concurrently
from lapledger.sources.literals import literal_rows
from lapledger.sources.store import TableStore, publishing

ENGINE_MAKERS = ("Avrel", "Brontik", "Calduro", "Dremmo")

# A sheet may include a bonus point for second place; the points scale stores the base value.
WITH_BONUS_POINT, WITHOUT_BONUS_POINT = 19, 18


class SheetColumn(NamedTuple):
    """A name column in the race sheets and its placeholders for missing values."""

    name: str
    placeholders: tuple[str, ...] = ()


SHEET_COLUMNS = {
    "tracks": SheetColumn("track_name"),
    "teams": SheetColumn("team_assoc", ("Null",)),
    "drivers": SheetColumn("driver_full_name", ("",)),
}


def create_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the nine typed tables, load the five lookup tables and return the lookup rows."""
    with publishing(spark, data_dir, out_dir) as store:
        create_tables(store)
    return union_all(
        store[table]
        .toDF("id", "value")
        .selectExpr(f"'{table}' AS table_name", "id", "string(value) AS value")
        for table in (*SHEET_COLUMNS, "positions", "engine_manufacturers")
    )


def create_tables(store: TableStore) -> None:
    """Stage a new warehouse, using the points scale from the first sheet."""
    if existing := [table for table in INITIAL_SCHEMAS if table in store]:
        raise IntegrityError(f"{store.folder.uri} already holds {', '.join(existing)}")
    for table, schema in INITIAL_SCHEMAS.items():
        store.declare(table, schema)
    run_concurrently(
        store.spark,
        *(partial(_append_sheet_names, store, table) for table in SHEET_COLUMNS),
        partial(_quarantine_long_names, store, list(SHEET_COLUMNS)),
        partial(_load_positions, store),
        partial(add_engine_makers, store, ENGINE_MAKERS),
    )


def add_engine_makers(store: TableStore, names: Sequence[str]) -> None:
    """Insert engine makers in the given order. A duplicate name fails the whole batch."""
    table = "engine_manufacturers"
    rows = enumerate(names, start=get_max_key(store[table], "engine_man_id") + 1)
    new_makers = literal_rows(store.spark, rows, store.schema(table))
    combined = (
        store[table]
        .unionByName(new_makers)
        .withColumn("manufac_name", name_key("manufac_name"))
    )
    require_unique(combined, ["manufac_name"])
    store.append(table, new_makers.coalesce(1))


def load_points_scales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each sheet's position-to-points lookup and write it as ``points_scales``."""
    with publishing(spark, data_dir, out_dir) as store:
        scales = without_bonus_points(parse_points_scales(store["race_sheets"]))
        return store.stage("points_scales", scales)


def parse_points_scales(sheets: DataFrame) -> DataFrame:
    """Rank each sheet's non-zero points in descending order, so the key is the finish position."""
    points = sheets.where("points_awarded != 0").selectExpr(
        "sheet_id", "points_awarded AS finish_points_award"
    )
    return number_by_value(points, "sheet_id", "finish_points_award", "position_id")


def first_sheet_scale(sheets: DataFrame) -> DataFrame:
    """Return the unadjusted points scale of the sheet with the lowest id."""
    first_sheet = sheets.where(
        F.col("sheet_id") == sheets.selectExpr("min(sheet_id)").first()[0]
    )
    return parse_points_scales(first_sheet).drop("sheet_id")


def without_bonus_points(scale: DataFrame) -> DataFrame:
    """Remove the second-place bonus point from a points scale, leaving positions unchanged."""
    return update_where(
        scale,
        F.col("finish_points_award") == WITH_BONUS_POINT,
        {"finish_points_award": F.lit(WITHOUT_BONUS_POINT)},
    )


def append_sheet_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new drivers from the race sheets and return all drivers with an ``is_new`` flag."""
    with publishing(spark, data_dir, out_dir) as store:
        store.adopt("drivers")
        existing = store["drivers"]
        appended, _ = run_concurrently(
            spark,
            partial(_append_sheet_names, store, "drivers"),
            partial(_quarantine_long_names, store, ["drivers"]),
        )
    return union_all(
        [
            existing.selectExpr("*", "false AS is_new"),
            appended.selectExpr("*", "true AS is_new"),
        ]
    )


def _append_sheet_names(store: TableStore, table: str) -> DataFrame:
    sheet_column = SHEET_COLUMNS[table]
    existing = store[table]
    key_column, name_column = existing.columns[:2]
    raw_names = store["race_sheets"].selectExpr(f"{sheet_column.name} AS {name_column}")
    valid_names = raw_names.where(F.length(name_column) <= MAX_TEXT_LENGTH)
    new_names = find_new_names(
        valid_names, name_column, known=existing, placeholders=sheet_column.placeholders
    )
    with_keys = assign_surrogate_keys(
        new_names, key_column, [name_column], after=existing
    )
    return store.append(table, conform_to_schema(with_keys, existing.schema))


def _quarantine_long_names(store: TableStore, tables: Sequence[str]) -> None:
    rules = fits_text(*(SHEET_COLUMNS[table].name for table in tables))
    violations = find_value_violations(store["race_sheets"], rules, "sheet_id")
    store.stage(
        "race_sheets_quarantine", violations.withColumnRenamed("row_id", "sheet_id")
    )


def _load_positions(store: TableStore) -> None:
    store.append(
        "positions", without_bonus_points(first_sheet_scale(store["race_sheets"]))
    )
