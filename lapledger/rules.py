"""Warehouse integrity constraints and source validation rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ShortType, StringType, StructField, StructType

from lapledger.operators.cascades import DedupKey
from lapledger.operators.constraints import (
    ForeignKey,
    Length,
    NotNull,
    PrimaryKey,
    Range,
    Unique,
    UniqueName,
    ValueRule,
)
from lapledger.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS, get_key_column

# Maximum length of every string column, and allowed range of every ShortType column.
MAX_TEXT_LENGTH = 50
SMALL_NUMBER_RANGE = (0, 255)


def fits_text(*columns: str) -> list[Length]:
    """Return rules that limit the given columns to ``MAX_TEXT_LENGTH`` characters."""
    return [Length(name, MAX_TEXT_LENGTH) for name in columns]


def fits_small_number(*columns: str) -> list[Range]:
    """Return rules that restrict the given columns to ``SMALL_NUMBER_RANGE``."""
    return [Range(name, *SMALL_NUMBER_RANGE) for name in columns]


def not_null_rules(fields: Iterable[StructField]) -> list[NotNull]:
    """Return a not-null rule for each non-nullable field."""
    return [NotNull(field.name) for field in fields if not field.nullable]


def _domain_rules(fields: Iterable[StructField]) -> list[ValueRule]:
    builders = {StringType(): fits_text, ShortType(): fits_small_number}
    return [
        rule
        for f in fields
        if f.dataType in builders
        for rule in builders[f.dataType](f.name)
    ]


PRIMARY_KEYS = {
    table: [PrimaryKey(get_key_column(table))] for table in WAREHOUSE_SCHEMAS
}

FOREIGN_KEYS = {
    "races": [ForeignKey("season_id", "seasons"), ForeignKey("track_id", "tracks")],
    "race_results": [
        ForeignKey("driver_id", "drivers"),
        ForeignKey("team_id", "teams"),
        ForeignKey("race_id", "races"),
    ],
}

# A driver may race two cars in one race, so both unique keys of a result include the car number.
TEAM_RACE_CAR = Unique(("driver_id", "team_id", "race_id", "car_number"))
START_FINISH_CAR = Unique(
    ("driver_id", "start_position", "finish_position", "race_id", "car_number")
)
SEASON_TRACK = Unique(("season_id", "track_id"))
SEASON_TEAM_MAKER = Unique(("season_id", "team_id", "engine_man_id"))

DUPLICATE_OF_FOREIGN_KEY = ForeignKey("duplicate_of", "drivers")

# Unique and foreign key constraints by table.
KEY_RULES = {
    "seasons": [Unique(("calendar_year",))],
    "tracks": [UniqueName(("track_name",))],
    "teams": [UniqueName(("team_name",))],
    "drivers": [DUPLICATE_OF_FOREIGN_KEY],
    "races": [SEASON_TRACK, *FOREIGN_KEYS["races"]],
    "race_results": [TEAM_RACE_CAR, START_FINISH_CAR, *FOREIGN_KEYS["race_results"]],
    "engine_manufacturers": [UniqueName(("manufac_name",))],
    "team_engine_by_season": [
        SEASON_TEAM_MAKER,
        ForeignKey("season_id", "seasons"),
        ForeignKey("team_id", "teams"),
        ForeignKey("engine_man_id", "engine_manufacturers"),
    ],
}

# Key constraints after a migration replaces tracks and races with tables keyed by source IDs.
MIGRATED_KEY_RULES = {
    **{
        table: rules
        for table, rules in KEY_RULES.items()
        if table not in ("tracks", "races")
    },
    "track_information": [],
    "race_information": [
        ForeignKey("season_id", "seasons"),
        ForeignKey("track_id", "track_information"),
    ],
    "race_results": [
        (
            ForeignKey("race_id", "race_information")
            if rule.columns == ("race_id",)
            else rule
        )
        for rule in KEY_RULES["race_results"]
    ],
}

# Deduplication keys for rows that collide after a repair. A track may host two races in a season,
# so races are duplicates only if they fall on the same day.
IDENTITIES = {
    "races": DedupKey(SEASON_TRACK.columns, agree_on=("race_day",)),
    "race_results": DedupKey(TEAM_RACE_CAR.columns),
    "team_engine_by_season": DedupKey(SEASON_TEAM_MAKER.columns),
}


def value_rules(schema: StructType) -> list[ValueRule]:
    """Return the not-null, range and length rules for a schema."""
    return [*not_null_rules(schema), *_domain_rules(schema)]


# Range and length rules for source columns. time_text is free text and is not loaded.
SOURCE_DOMAINS = {
    table: _domain_rules(field for field in schema if field.name != "time_text")
    for table, schema in SOURCE_SCHEMAS.items()
}

RESULT_LOAD_RULES = [NotNull("grid"), *SOURCE_DOMAINS["src_results"]]
