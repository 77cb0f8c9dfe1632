"""Hand-computed test cases for collation, sheets, backfills and cleansing. Names are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lapledger.plans import loading, merging, quality, repair, reports
from lapledger.plans.common import key_graph
from lapledger.sources.store import TableStore
from tests.support import to_multiset, records


def test_accent_insensitive_matching_is_opt_in_and_strips_only_accents(
    spark, folder_of, out_dir
):
    input_dir = folder_of(
        drivers=records(
            "driver_id driver_full_name",
            (1, "sol perez "),
            (2, "Sol Pe\u0301rez"),
            (3, "Bo Holm"),
        ),
        src_drivers=records(
            "src_driver_id forename surname",
            (7, "Sol", "P\u00e9rez"),
            (8, "Bø", "Holm"),
        ),
    )
    assert to_multiset(
        merging.merge_under_collation(spark, input_dir, out_dir).drop("table_name")
    ) == to_multiset(
        [
            ("default", 7, "inserted", 0, None),
            ("default", 8, "inserted", 0, None),
            ("ignore_accents", 7, "matched", 2, 1),
            ("ignore_accents", 8, "inserted", 0, None),
        ]
    )
    matched_df = TableStore(spark, f"{out_dir}/ignore_accents")["drivers"].where(
        "temp_driver_id = 7"
    )
    assert to_multiset(matched_df.select("driver_full_name")) == to_multiset(
        [("sol perez ",), ("Sol Pérez",)]
    )
    with pytest.raises(ValueError, match="ignore_accents"):
        merging.merge_drivers(spark, input_dir, comparison="loose")


def test_sheet_entries_get_first_matching_status(spark, folder_of, out_dir):
    expected_status_by_row = {
        (1, "Arno", "Ana", "Red", 25): "confirmed",
        (1, "ARNO ", "Bo", "red ", 18): "loaded",
        (1, "Arno", "Cy", "Red", 15): "present",
        (1, "Arno", "Di", "Red", 12): "ambiguous",
        (1, "Arno", "Di", "Red", 10): "ambiguous",
        (1, "Arno", "Ed", "Null", 8): "unresolved",
        (1, "Brel", "Ed", "Red", 6): "unresolved",
        (2, "Brel", "Ana", "Red", 25): "no_race",
    }
    input_dir = folder_of(
        race_sheets=records(
            "sheet_id track_name driver_full_name team_assoc points_awarded",
            *expected_status_by_row,
            (1, "Arno", "Bo", "No such team", 18),
        ),
        tracks=records("track_id track_name", (1, "Arno")),
        teams=records("team_id team_name", (5, "Red"), (6, "Null")),
        drivers=records(
            "driver_id driver_full_name", *enumerate("Ana Bo Cy Di Ed".split(), 1)
        ),
        races=records("race_id season_id track_id", (9, 1, 1)),
        race_results=records(
            "race_results_id driver_id finish_position",
            *[(10, 1, 1), (20, 3, 7)],
            **{"team_id": 5, "race_id": 9, "start_position": 1},
        ),
    )
    entries_df = loading.link_sheets_to_races(spark, input_dir, out_dir).orderBy(
        "sheet_id", "place"
    )
    assert [row.status for row in entries_df.collect()] == list(
        expected_status_by_row.values()
    )
    store = TableStore(spark, out_dir)
    inserted_df = store["race_results"].where("start_position IS NULL")
    assert to_multiset(inserted_df) == to_multiset(
        [(21, 2, 5, 9, None, None, 2, *[None] * 7)]
    )
    assert store.schema("race_results")["start_position"].nullable
    assert to_multiset(store["sheet_races"]) == to_multiset([(1, 9), (2, None)])
    assert store["sheet_entries_quarantine"].count() == 6


def test_fill_missing_times_backfills_only_not_loaded_times(spark, data_dirs, out_dir):
    causes_df = quality.explain_missing_times(spark, data_dirs["medium"])
    filled_df = repair.fill_missing_times(spark, data_dirs["medium"], out_dir).where(
        "time_filled"
    )
    not_loaded_df = causes_df.where("cause = 'not_loaded'").select(
        "race_results_id", "source_race_ms"
    )
    assert (
        to_multiset(filled_df.select("race_results_id", "race_ms"))
        == to_multiset(not_loaded_df)
        != to_multiset([])
    )
    remaining_df = quality.explain_missing_times(spark, out_dir)
    assert to_multiset(remaining_df) == to_multiset(
        causes_df.where("cause != 'not_loaded'")
    )


def test_results_are_deduplicated_after_car_number_correction(
    spark, folder_of, out_dir
):
    columns = "race_results_id driver_id race_id car_number"
    input_dir = folder_of(
        seasons=records("season_id calendar_year", (1, 2024)),
        races=records("race_id track_id", *((n, n) for n in range(1, 6)), season_id=1),
        drivers=records(
            "driver_id driver_full_name duplicate_of", (1, "Bo", None), (2, "Boo", 1)
        ),
        race_results=records(
            columns,
            *[*((n, 1, n, 14) for n in range(1, 5)), (5, 1, 5, 41), (6, 2, 5, 14)],
            **{
                "team_id": 1,
                "quali_position": 1,
                "start_position": 1,
                "finish_position": 1,
            },
        ),
    )
    assert to_multiset(
        repair.cleanse_warehouse(spark, input_dir, out_dir)
    ) == to_multiset(
        [
            (2024, 1, "Bo", 5, 125, 1, 5, 125, 1),
            (2024, 2, None, 1, 25, 2, None, None, None),
        ]
    )
    store = TableStore(spark, out_dir)
    assert store.version == 1
    assert to_multiset(store["result_corrections"]) == to_multiset(
        [(5, "car_number", 41, 14)]
    )


def test_migrated_warehouse_supports_race_sheets_schedule_and_foreign_keys(
    spark, folder_of, out_dir
):
    race_day = date(2024, 5, 5)
    track_attrs = {"full_track_name": "Arno Ring", "city_location": "Arno"}
    input_dir = folder_of(
        seasons=records("season_id calendar_year", (1, 2024)),
        tracks=records(
            "track_id track_name temp_circuit_id country_location",
            (1, "Arno", 2, "Vel"),
            **track_attrs,
        ),
        races=records(
            "race_id season_id track_id race_day temp_race_id", (3, 1, 1, race_day, 30)
        ),
        teams=records("team_id team_name constructor_id", (5, "Red", 50)),
        drivers=records("driver_id driver_full_name temp_driver_id", (7, "Bo", 70)),
        race_results=records("race_results_id driver_id team_id race_id", (1, 7, 5, 3)),
        src_results=records(
            "result_id src_race_id src_driver_id constructor_id car_number",
            *[(1, 30, 70, 50, None), (2, 30, 70, 50, 4), (3, 3, 70, 50, 4)],
            published_at=datetime(2024, 5, 6),
        ),
    )
    sheet_df = repair.audit_migrated_warehouse(spark, input_dir, out_dir)
    assert to_multiset(
        sheet_df.select("result_id", "race_id", "short_name", "stored_rows")
    ) == to_multiset([(1, 30, "Arno", 1), (2, 30, "Arno", 0)])
    store = TableStore(spark, out_dir)
    expected_schedule = to_multiset([(2024, race_day, None, "Vel")])
    assert to_multiset(store["race_schedule_since"]) == expected_schedule
    assert to_multiset(reports.race_schedule(spark, out_dir)) == expected_schedule
    assert key_graph(store).dependents("seasons") == [
        "race_information",
        "race_results",
    ]
