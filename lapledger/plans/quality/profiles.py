"""Column profiling for the warehouse and candidate key discovery for race results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.combine import union_all
from lapledger.operators.profiling import (
    describe_columns,
    estimate_combinations,
    profile_candidate_keys,
)
from lapledger.rules import MAX_TEXT_LENGTH, START_FINISH_CAR, TEAM_RACE_CAR
from lapledger.schemas import WAREHOUSE_SCHEMAS
from lapledger.sources.store import TableStore

CANDIDATE_KEYS = {
    "driver_race": ("driver_id", "race_id"),
    "team_race": ("driver_id", "team_id", "race_id"),
    "team_race_car": TEAM_RACE_CAR.columns,
    "places": ("quali_position", "start_position", "finish_position", "race_id"),
    "start_finish": ("driver_id", "start_position", "finish_position", "race_id"),
    "start_finish_car": START_FINISH_CAR.columns,
}

SCREENED_COLUMNS = ("driver_id", "team_id", "race_id", "start_position", "car_number")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse column's definition with its observed null count and maximum length."""
    tables = TableStore(spark, data_dir)
    return union_all(
        describe_columns(tables[table], tables.schema(table)).selectExpr(
            f"'{table}' AS table_name",
            "column_name",
            "ordinal",
            "data_type",
            f"if(data_type = 'string', {MAX_TEXT_LENGTH}, NULL) AS declared_length",
            "is_nullable",
            "row_count",
            "null_count",
            "max_length",
        )
        for table in WAREHOUSE_SCHEMAS
    )


def compare_candidate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Mapping[str, Sequence[str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Measure uniqueness violations for each candidate key of ``race_results``."""
    return profile_candidate_keys(
        TableStore(spark, data_dir)["race_results"], candidates
    )


def approx_key_screening(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SCREENED_COLUMNS
) -> DataFrame:
    """Estimate the cardinality of every combination of result columns to shortlist keys."""
    return estimate_combinations(TableStore(spark, data_dir)["race_results"], columns)
