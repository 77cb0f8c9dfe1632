"""Tests for manual inserts, updates, deletes and key changes. All names are fictional."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.plans.repair import manual
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.sources.store import TableStore, open_output
from tests.support import to_multiset, records


@pytest.fixture
def store(spark, folder_of, out_dir):
    """Create a small warehouse where one race already references an unknown track."""
    data = folder_of(
        seasons=records("season_id calendar_year", (1, 2023), (2, 2024), (3, 2025)),
        tracks=records("track_id track_name", (1, "Arno")),
        races=records("race_id season_id track_id", (1, 1, 1), (2, 2, 404)),
        drivers=records(
            "driver_id driver_full_name duplicate_of", (1, "Bo", None), (5, "Boo", 1)
        ),
    )
    return open_output(spark, data, out_dir)


def test_insert_generates_unreferenced_keys(store):
    rows = [{"track_name": "Brel", "altitude": 5}, {"track_name": "Cavo"}]
    assert list(manual.insert(store, "tracks", *rows)) == [405, 406]
    assert to_multiset(
        store["tracks"].select("track_id", "track_name", "altitude")
    ) == to_multiset([(1, "Arno", None), (405, "Brel", 5), (406, "Cavo", None)])
    with pytest.raises(ValueError, match="track_id"):
        manual.insert(store, "tracks", {"track_id": 9, "track_name": "Duno"})


@pytest.mark.parametrize(
    ("name", "rule"), [("Arno", "Unique"), (None, "NotNull"), ("x" * 51, "Length")]
)
def test_insert_with_constraint_violation_stages_nothing(store, name, rule):
    with pytest.raises(IntegrityError, match=rule):
        manual.insert(store, "tracks", {"track_name": name})
    assert "tracks" not in store


def test_update_allows_existing_violations_but_rejects_new_ones(store):
    manual.update(store, "races", "race_id = 2", season_id=F.col("season_id") + 1)
    assert to_multiset(store["races"].select("race_id", "season_id")) == to_multiset(
        [(1, 1), (2, 3)]
    )
    with pytest.raises(IntegrityError, match="1 more rows of races"):
        manual.update(store, "races", "race_id = 1", track_id=405)


def test_only_unreferenced_rows_can_be_deleted(store):
    with pytest.raises(IntegrityError, match="races"):
        manual.delete(store, "seasons", "calendar_year >= 2024")
    manual.delete(store, "seasons", "calendar_year = 2025")
    assert store["seasons"].count() == 2


def test_key_changes_cascade_to_child_tables_and_self_references(store, frame):
    key_mapping_df = frame("old long, new long", [(1, 2), (2, 1)])
    manual.change_keys(store, "seasons", key_mapping_df)
    manual.change_keys(store, "drivers", key_mapping_df)
    assert to_multiset(store["seasons"]) == to_multiset(
        [(2, 2023), (1, 2024), (3, 2025)]
    )
    assert to_multiset(store["races"].select("race_id", "season_id")) == to_multiset(
        [(1, 2), (2, 1)]
    )
    assert to_multiset(
        store["drivers"].select("driver_id", "duplicate_of")
    ) == to_multiset([(2, None), (5, 2)])


@pytest.mark.parametrize(
    ("table", "new_key", "problem"),
    [("seasons", 2, "PrimaryKey"), ("tracks", 404, "wrong parent")],
)
def test_change_keys_rejects_key_already_in_use(store, frame, table, new_key, problem):
    with pytest.raises(IntegrityError, match=problem):
        manual.change_keys(store, table, frame("old long, new long", [(1, new_key)]))


@pytest.fixture
def new_store(spark, out_dir):
    """Create an empty warehouse with the initial schemas."""
    store = TableStore(spark, out_dir)
    for table, schema in INITIAL_SCHEMAS.items():
        store.declare(table, schema)
    return store


def test_new_warehouse_enforces_initial_schema_constraints(new_store):
    assert list(
        manual.insert(new_store, "drivers", {"driver_full_name": "Bo Holm"})
    ) == [1]
    with pytest.raises(IntegrityError, match="quali_position"):
        manual.insert(new_store, "race_results", {"driver_id": 1})


@pytest.mark.parametrize("table", ["teams", "tracks", "engine_manufacturers"])
def test_name_uniqueness_ignores_case_and_trailing_spaces(new_store, table):
    name_column = new_store.schema(table).names[1]
    manual.insert(new_store, table, {name_column: "Red"}, {name_column: " Red"})
    with pytest.raises(IntegrityError, match="UniqueName"):
        manual.insert(new_store, table, {name_column: "RED "})


def test_points_scale_can_be_updated(new_store):
    manual.insert(
        new_store, "positions", *({"finish_points_award": n} for n in (25, 19))
    )
    manual.update(new_store, "positions", "position_id = 2", finish_points_award=18)
    assert to_multiset(new_store["positions"]) == to_multiset([(1, 25), (2, 18)])


def test_team_engine_pair_is_unique_per_season(new_store):
    supply = {"season_id": 1, "team_id": 1, "engine_man_id": 1}
    with pytest.raises(IntegrityError, match="ForeignKey"):
        manual.insert(new_store, "team_engine_by_season", supply)
    manual.insert(new_store, "seasons", {"calendar_year": 2024})
    manual.insert(new_store, "teams", {"team_name": "Red"})
    manual.insert(
        new_store, "engine_manufacturers", *({"manufac_name": name} for name in "AB")
    )
    manual.insert(
        new_store, "team_engine_by_season", supply, supply | {"engine_man_id": 2}
    )
    with pytest.raises(IntegrityError, match="Unique"):
        manual.insert(new_store, "team_engine_by_season", supply)
