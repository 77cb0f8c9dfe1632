"""Tests for the warehouse tables written by the merge jobs. All names are fictional."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from lapledger.plans import merging
from lapledger.plans.repair import manual
from lapledger.schemas import WAREHOUSE_SCHEMAS
from lapledger.sources.scratch import scratch_block, scratch_folder
from lapledger.sources.store import TableStore
from tests.support import to_multiset, records


@pytest.mark.parametrize("table", ["tracks", "teams"])
def test_merge_is_idempotent(spark, data_dirs, out_dir, table):
    job = getattr(merging, f"merge_{table}")
    first_merge_df = job(spark, data_dirs["odd"], out_dir)
    job(spark, data_dirs["odd"], out_dir)
    stored_df = TableStore(spark, out_dir)[table]
    assert stored_df.columns == WAREHOUSE_SCHEMAS[table].names
    assert to_multiset(stored_df) == to_multiset(first_merge_df.drop("action"))


def test_rejected_drivers_and_duplicate_names_are_reported(spark, folder_of, out_dir):
    ambiguous_rows = [(0, "Ana", "Ruiz"), (1, "ANA", "RUIZ ")]
    same_name_rows = [(2, "Bo", None), (3, "Bo", None)]
    invalid_rows = [(4, None, " "), (5, "x" * 50, "")]
    data = folder_of(
        drivers=[{"driver_id": 1, "driver_full_name": "Ana Ruiz"}],
        src_drivers=records(
            "src_driver_id forename surname",
            *ambiguous_rows,
            *same_name_rows,
            *invalid_rows,
        ),
    )
    merging.merge_drivers(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert dict(
        store["drivers_quarantine"].select("temp_driver_id", "reason").collect()
    ) == {
        0: "ambiguous",
        1: "ambiguous",
        4: "blank:driver_full_name",
        5: "length:driver_full_name",
    }
    assert to_multiset(store["shared_driver_names"]) == to_multiset([("bo", 2, 1, 2)])


def test_preexisting_duplicate_names_are_reported(spark, folder_of, out_dir):
    names = [(1, "Red"), (2, "RED "), (3, "Blue")]
    data = folder_of(
        teams=records("team_id team_name", *names),
        tracks=records("track_id track_name", *names),
    )
    merging.merge_teams(spark, data, out_dir)
    merging.merge_tracks(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert (
        to_multiset(store["shared_team_names"])
        == to_multiset(store["shared_track_names"])
        == to_multiset([("red", 2)])
    )


@pytest.fixture
def repeat_events(folder_of):
    """Create three races at Arno in one year, plus an existing 'Arno #2' with its own race."""
    return folder_of(
        seasons=[{"season_id": 1, "calendar_year": 2020}],
        tracks=records(
            "track_id track_name temp_circuit_id altitude",
            (1, "Arno", 9, 150),
            (2, "Arno #2", 8, 0),
        ),
        races=records(
            "race_id season_id track_id race_day", (1, 1, 77, date(2020, 8, 2))
        ),
        src_races=records(
            "src_race_id race_year circuit_id race_date",
            (1, 2020, 9, None),
            (2, 2020, 9, date(2020, 8, 9)),
            (3, 2020, 9, date(2020, 8, 2)),
            (4, 2020, 8, date(2020, 8, 2)),
            (5, 2025, 9, None),
            (6, 2020, None, None),
        ),
    )


def test_repeat_events_are_assigned_separate_tracks(spark, repeat_events, out_dir):
    inserted_races_df = merging.merge_races(spark, repeat_events, out_dir).where(
        "action = 'inserted'"
    )
    store = TableStore(spark, out_dir)
    assert dict(inserted_races_df.select("temp_race_id", "track_name").collect()) == {
        3: "Arno",
        1: "Arno #3",
    }
    inserted_tracks_df = store["tracks"].where("track_id > 2")
    assert to_multiset(inserted_tracks_df) == to_multiset(
        [(78, "Arno #3", -1, None, None, None, 150)]
    )
    assert dict(
        store["races_quarantine"].select("temp_race_id", "reason").collect()
    ) == {
        2: "ambiguous",
        4: "ambiguous",
        5: "unmapped:season",
        6: "unmapped:track",
    }
    assert [row.track_id for row in store["orphaned_races"].collect()] == [77]


def test_collision_resolution_lists_new_tracks_without_inserting_them(
    spark, repeat_events, out_dir
):
    merging.resolve_race_collisions(spark, repeat_events, out_dir)
    store = TableStore(spark, out_dir)
    assert (
        to_multiset(store["tracks_to_add"]) == to_multiset([("Arno #3", 1)])
        and "tracks" not in store
    )


def test_backfill_quarantines_incomplete_races(spark, repeat_events, out_dir):
    merging.backfill_races_by_date(spark, repeat_events, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(store["races"]) == to_multiset(
        TableStore(spark, repeat_events)["races"]
    )
    assert to_multiset(store["ambiguous_race_days"]) == to_multiset(
        [(date(2020, 8, 2), 2)]
    )
    assert to_multiset(
        store["backfill_quarantine"].select("temp_race_id")
    ) == to_multiset(zip([1, 2, 5, 6]))


def test_multi_car_results_insert_once_and_update_only_by_car_number(
    spark, folder_of, out_dir
):
    data = folder_of(
        drivers=records("driver_id driver_full_name temp_driver_id", (1, "Ana", 7)),
        teams=records("team_id team_name constructor_id", (1, "Red", 7)),
        races=records("race_id season_id track_id temp_race_id", (1, 1, 1, 7)),
        src_results=records(
            "result_id constructor_id car_number grid",
            *[
                (1, 7, 2, 1),
                (2, 7, None, 1),
                (3, 8, 5, 1),
                (4, 7, 256, 1),
                (5, 7, 6, None),
            ],
            src_driver_id=7,
            src_race_id=7,
            published_at=datetime(2020, 1, 1),
        ),
    )

    def run_merge(job=merging.merge_results):
        merged_df = job(spark, data, out_dir)
        actions = [row.action for row in merged_df.collect()]
        quarantined_df = TableStore(spark, out_dir)["race_results_quarantine"]
        return actions, dict(quarantined_df.select("result_id", "reason").collect())

    validation_errors = {3: "unmapped:team", 4: "range:car_number", 5: "not_null:grid"}
    assert run_merge() == (["inserted"] * 2, validation_errors)
    assert TableStore(spark, out_dir)["repeated_result_keys"].isEmpty()
    assert run_merge() == (
        ["kept"] * 2,
        validation_errors | {1: "ambiguous", 2: "ambiguous"},
    )
    assert run_merge(merging.merge_results_by_car) == (
        ["updated"] * 2,
        validation_errors,
    )


STORED_RESULT_COUNT = 500


@pytest.fixture
def two_offers(folder_of):
    """Create many stored results and a source that updates the first and inserts one more."""
    return folder_of(
        drivers=records(
            "driver_id driver_full_name temp_driver_id", (1, "Ana", 7), (0, "Bo", 8)
        ),
        teams=records("team_id team_name constructor_id", (1, "Red", 7)),
        races=records("race_id season_id track_id temp_race_id", (1, 1, 1, 7)),
        race_results=records(
            "race_results_id driver_id",
            *((n, n) for n in range(1, STORED_RESULT_COUNT + 1)),
            team_id=1,
            race_id=1,
            start_position=1,
        ),
        src_results=records(
            "result_id src_driver_id laps",
            *[(1, 7, 50), (2, 8, 49)],
            constructor_id=7,
            src_race_id=7,
            grid=1,
            published_at=datetime(2020, 1, 1),
        ),
    )


def test_merge_writes_each_stored_result_once(spark, two_offers, out_dir):
    with scratch_block(spark):
        merged_df = merging.merge_results(spark, two_offers, out_dir)
        folders = Path(out_dir), Path(urlsplit(scratch_folder(spark)).path)
        files = [file for folder in folders for file in folder.rglob("part-*.parquet")]
        assert (
            sum(pq.read_metadata(file).num_rows for file in files)
            < STORED_RESULT_COUNT + 10
        )
    action_counts = dict(merged_df.groupBy("action").count().collect())
    assert action_counts == {
        "kept": STORED_RESULT_COUNT - 1,
        "updated": 1,
        "inserted": 1,
    }
    stored_df = TableStore(spark, out_dir)["race_results"]
    assert stored_df.columns == WAREHOUSE_SCHEMAS["race_results"].names
    assert to_multiset(stored_df) == to_multiset(merged_df.drop("action"))


def test_existing_and_inserted_results_can_be_deleted_after_merge(
    spark, two_offers, out_dir
):
    merging.merge_results(spark, two_offers, out_dir)
    store = TableStore(spark, out_dir)
    manual.delete(store, "race_results", "completed_laps > 0")
    remaining_ids = to_multiset(store["race_results"].select("race_results_id"))
    assert remaining_ids == to_multiset([n] for n in range(2, STORED_RESULT_COUNT + 1))
