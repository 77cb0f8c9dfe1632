"""Schemas for the warehouse, the external source and the manually entered sheets.

The first column of every table except ``race_sheets`` is its primary key. Source and warehouse IDs
are independent, and are linked by the crosswalk columns ``temp_circuit_id``, ``temp_driver_id``,
``temp_race_id`` and ``teams.constructor_id``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

WAREHOUSE_SCHEMAS = {
    "seasons": (
        StructType()
        .add("season_id", "long", nullable=False)
        .add("calendar_year", "integer", nullable=False)
    ),
    "tracks": (
        StructType()
        .add("track_id", "long", nullable=False)
        .add("track_name", "string", nullable=False)
        .add("temp_circuit_id", "long")
        .add("full_track_name", "string")
        .add("city_location", "string")
        .add("country_location", "string")
        .add("altitude", "integer")
    ),
    "teams": (
        StructType()
        .add("team_id", "long", nullable=False)
        .add("team_name", "string", nullable=False)
        .add("nationality", "string")
        .add("constructor_id", "long")
    ),
    "drivers": (
        StructType()
        .add("driver_id", "long", nullable=False)
        .add("driver_full_name", "string", nullable=False)
        .add("temp_driver_id", "long")
        .add("driver_number", "string")
        .add("nationality", "string")
        .add("duplicate_of", "long")
    ),
    "races": (
        StructType()
        .add("race_id", "long", nullable=False)
        .add("season_id", "long", nullable=False)
        .add("track_id", "long", nullable=False)
        .add("race_day", "date")
        .add("race_start_time", "string")
        .add("temp_race_id", "long")
    ),
    "race_results": (
        StructType()
        .add("race_results_id", "long", nullable=False)
        .add("driver_id", "long", nullable=False)
        .add("team_id", "long", nullable=False)
        .add("race_id", "long", nullable=False)
        .add("quali_position", "integer")
        .add("start_position", "integer", nullable=False)
        .add("finish_position", "integer")
        .add("car_number", "short")
        .add("classified_finish_position", "short")
        .add("completed_laps", "short")
        .add("race_ms", "integer")
        .add("fastest_lap_number", "short")
        .add("fastest_lap_time", "string")
        .add("fastest_lap_speed", "double")
    ),
}

SOURCE_SCHEMAS = {
    "src_circuits": (
        StructType()
        .add("circuit_id", "long", nullable=False)
        .add("circuit_ref", "string")
        .add("circuit_name", "string")
        .add("city", "string")
        .add("country", "string")
        .add("alt", "integer")
    ),
    "src_drivers": (
        StructType()
        .add("src_driver_id", "long", nullable=False)
        .add("driver_number", "string")
        .add("forename", "string")
        .add("surname", "string")
        .add("nationality", "string")
    ),
    "src_constructors": (
        StructType()
        .add("constructor_id", "long", nullable=False)
        .add("constructor_name", "string")
        .add("nationality", "string")
    ),
    "src_races": (
        StructType()
        .add("src_race_id", "long", nullable=False)
        .add("race_year", "integer")
        .add("circuit_id", "long")
        .add("race_date", "date")
        .add("race_time", "string")
    ),
    "src_results": (
        StructType()
        .add("result_id", "long", nullable=False)
        .add("src_race_id", "long")
        .add("src_driver_id", "long")
        .add("constructor_id", "long")
        .add("car_number", "short")
        .add("grid", "integer")
        .add("finish_position", "integer")
        .add("position_order", "short")
        .add("laps", "short")
        .add("time_text", "string")
        .add("race_ms", "integer")
        .add("fastest_lap", "short")
        .add("fastest_lap_time", "string")
        .add("fastest_lap_speed", "double")
        .add("published_at", "timestamp_ntz", nullable=False)
    ),
}

SHEET_SCHEMAS = {
    "race_sheets": (
        StructType()
        .add("sheet_id", "long", nullable=False)
        .add("track_name", "string")
        .add("driver_full_name", "string")
        .add("team_assoc", "string")
        .add("points_awarded", "short")
    ),
    "engine_supplies": (
        StructType()
        .add("supply_id", "long", nullable=False)
        .add("calendar_year", "integer")
        .add("team_name", "string")
        .add("manufac_name", "string")
    ),
}

INPUT_TABLES = {**WAREHOUSE_SCHEMAS, **SOURCE_SCHEMAS, **SHEET_SCHEMAS}


def _non_nullable_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type, nullable=False)
    return schema


# Schemas of a new warehouse, before external data adds columns. Only race_day is nullable.
INITIAL_SCHEMAS = {
    "tracks": _non_nullable_schema(track_id="long", track_name="string"),
    "teams": _non_nullable_schema(team_id="long", team_name="string"),
    "drivers": _non_nullable_schema(driver_id="long", driver_full_name="string"),
    "positions": _non_nullable_schema(position_id="long", finish_points_award="short"),
    "engine_manufacturers": _non_nullable_schema(
        engine_man_id="long", manufac_name="string"
    ),
    "seasons": _non_nullable_schema(season_id="long", calendar_year="integer"),
    "races": _non_nullable_schema(
        race_id="long", season_id="long", track_id="long"
    ).add("race_day", "date"),
    "team_engine_by_season": _non_nullable_schema(
        team_engine_id="long", season_id="long", team_id="long", engine_man_id="long"
    ),
    "race_results": _non_nullable_schema(
        race_results_id="long",
        driver_id="long",
        team_id="long",
        race_id="long",
        quali_position="integer",
        start_position="integer",
        finish_position="integer",
        car_number="short",
    ),
}

# Source-to-warehouse mapping for result columns whose names differ.
RESULT_COLUMN_NAMES = {
    "grid": "start_position",
    "position_order": "classified_finish_position",
    "laps": "completed_laps",
    "fastest_lap": "fastest_lap_number",
}


def get_key_column(table: str) -> str:
    """Return the name of a table's key column."""
    return (INPUT_TABLES.get(table) or INITIAL_SCHEMAS[table]).names[0]
