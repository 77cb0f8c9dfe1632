"""Test loads, repairs and audits against hand-computed results for a small synthetic warehouse."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lapledger.errors import IntegrityError
from lapledger.jobs import JOBS
from lapledger.plans import loading, merging, quality, repair, reports
from lapledger.plans.repair import manual
from lapledger.plans.reports.stored_scale import points_by_stored_scale
from lapledger.sources.store import TableStore
from tests.support import to_multiset, records, write_tables

MAY, JUNE = date(2020, 5, 3), date(2020, 6, 7)
PUBLICATION_TIMES = [datetime(2020, 7, day) for day in (1, 2, 3, 4)]

# Driver 3 is a duplicate of driver 1. Season 2 and team 3 are referenced but do not exist.
WAREHOUSE = {
    "seasons": records("season_id calendar_year", (1, 2020)),
    "tracks": records(
        "track_id track_name temp_circuit_id full_track_name city_location country_location",
        (1, "Arno", 2, "Arno Ring", "Arno", "Vel"),
        (2, "Brel", 1, "Brel Park", "Brel", "Oro"),
        (3, "Cavo", None, None, None, None),
    ),
    "teams": records(
        "team_id team_name constructor_id", (1, "Red", 7), (2, "Blue", None)
    ),
    "drivers": records(
        "driver_id driver_full_name temp_driver_id duplicate_of",
        *[(1, "Ana", 11, None), (2, "Bo", 12, None), (3, "ANA ", None, 1)],
    ),
    "races": records(
        "race_id season_id track_id race_day temp_race_id",
        *[
            (1, 1, 1, MAY, 2),
            (2, 1, 2, MAY, 1),
            (3, 1, 3, None, None),
            (4, 2, 1, JUNE, 9),
        ],
    ),
    "race_results": records(
        "race_results_id race_id driver_id team_id car_number finish_position race_ms",
        (1, 1, 1, 1, 5, 1, None),
        (2, 1, 2, 2, 6, 2, None),
        (3, 1, 3, 1, 5, 1, 900),
        (4, 3, 2, 3, None, 2, None),
        (5, 3, 2, 3, None, 3, 950),
        start_position=1,
    ),
    "src_races": records(
        "src_race_id race_year circuit_id race_date",
        *[
            (2, 2020, 2, MAY),
            (1, 2020, 1, JUNE),
            (3, 2021, 1, None),
            (3, 2021, 1, None),
        ],
    ),
    "src_results": records(
        "result_id published_at src_driver_id constructor_id car_number finish_position laps"
        " race_ms",
        (1, PUBLICATION_TIMES[3], 11, 7, 5, 1, 50, 900),
        (1, PUBLICATION_TIMES[0], 11, 7, 5, 1, 50, 900),
        (1, PUBLICATION_TIMES[1], 11, 7, 5, 1, 50, 900),
        (1, PUBLICATION_TIMES[2], 11, 7, 5, None, 50, None),
        (2, PUBLICATION_TIMES[0], 12, 7, 6, 3, 49, None),
        src_race_id=2,
        grid=1,
    ),
    "race_sheets": records(
        "sheet_id track_name driver_full_name team_assoc points_awarded",
        (1, "ARNO ", "ana", "red", 25),
        (1, "Arno", "Bo", "Red", 19),
        (2, "Cavo", "Cy", "Null", 25),
        (2, "Cavo", "Bo", "Blue", 18),
        (3, "Brel", "Bo", "BLUE ", 0),
    ),
    "engine_supplies": records(
        "supply_id calendar_year team_name manufac_name",
        *[
            (1, 2020, "RED ", "AVREL"),
            (2, 2020, "Red", "avrel "),
            (3, 2020, "Red", "zeta"),
        ],
        *[(4, 2020, "Blue", "Zeta"), (5, 20, "Red", "ZETA"), (6, 2020, " Red", "Zeta")],
        (7, 2020, "Red", "NULL "),
    ),
}

EXPECTED = {
    "merge_seasons": [(1, 2020, 2, "kept"), (3, 2021, 1, "inserted")],
    "preview_result_updates": [
        (1, 1, "completed_laps", None, "50", "filled"),
        (1, 1, "race_ms", None, "900", "filled"),
        (2, 2, "completed_laps", None, "49", "filled"),
        (2, 2, "finish_position", "2", "3", "replaced"),
    ],
    "cascade_team_keys": [
        *[(1, 1, 7, "Red"), (2, 2, 8, "Blue"), (3, 1, 7, "Red")],
        *[(4, 3, None, None), (5, 3, None, None)],
    ],
    "duplicate_driver_results": [(1, 1, 1, 5, n, n, None, 1, 1, 2) for n in (1, 3)],
    "duplicate_result_conflicts": [(5, "finish_position", 2, 2, 3, 3)],
    "check_unique_keys": [("team_race_car", 4, 2, 5), ("team_race_car", 5, 2, 5)],
    "check_delete_restrict": [(3, "ANA ", 1, 1, False)],
    "driver_name_frequency": [("ana", 2, 2, 1), ("bo", 1, 1, 1)],
    "compare_candidate_keys": [
        *(
            (name, 4, 1, 1, 2, False)
            for name in ("driver_race", "team_race", "team_race_car")
        ),
        ("places", 4, 1, 1, 2, False),
        *((name, 5, 0, 0, 1, True) for name in ("start_finish", "start_finish_car")),
    ],
    "audit_race_classifications": [
        *[(1, 3, 3, 2, 2, 0, 1, False), (2, 0, 0, 0, 0, 0, 0, False)],
        *[(3, 2, 2, 0, 1, 1, 0, False), (4, 0, 0, 0, 0, 0, 0, False)],
    ],
    "infer_team_links": [(2, "Blue", 7, 1, 1)],
    "link_teams_by_results": [
        (1, "Red", None, 7, "kept"),
        (2, "Blue", None, None, "contested"),
    ],
    "audit_race_links": [
        *[(1, 2, MAY, MAY, "agrees"), (2, 1, MAY, JUNE, "other_day")],
        *[(3, None, None, None, "unlinked"), (4, 9, JUNE, None, "unknown")],
    ],
    "infer_driver_teams": [
        (1, "Ana", 1, 1, 1),
        (2, "Bo", 2, 2, 2),
        (3, "ANA ", 1, 1, 1),
    ],
    "result_version_history": [
        (1, 1, PUBLICATION_TIMES[0], PUBLICATION_TIMES[2], 7, 1, 900),
        (1, 2, PUBLICATION_TIMES[2], PUBLICATION_TIMES[3], 7, None, None),
        (1, 3, PUBLICATION_TIMES[3], None, 7, 1, 900),
        (2, 1, PUBLICATION_TIMES[0], None, 7, 3, None),
    ],
    "assign_result_ids": [(1, 6), (2, 7)],
    "load_points_scales": [(1, 1, 25), (1, 2, 18), (2, 1, 25), (2, 2, 18)],
    "load_team_engines": [(2020, "Avrel", 1, 2, 2, 50), (2020, "Zeta", 2, 3, 2, 68)],
    "migrate_to_rekeyed_tables": [
        (2, 2, 2020, MAY, "Arno", "Vel", 3, "ANA ", "Red"),
        (1, 1, 2020, MAY, "Brel", "Oro", 0, None, None),
    ],
    "rescore_from_stored_scale": [
        ("team_points", None, 1, "Red", 2, 50, 50),
        ("team_points", None, 2, "Blue", 1, 19, 18),
        ("driver_points", 1, 1, "Ana", 1, 25, 25),
        ("driver_points", 3, 1, "ANA ", 1, 25, 25),
        ("driver_points", 2, 2, "Bo", 1, 19, 18),
        ("driver_points", 2, 3, "Bo", 1, 19, 18),
    ],
    "explain_missing_times": [
        (1, 1, 1, "not_loaded", 1, 900),
        (2, 1, 2, "lapped", 2, None),
        (4, 3, 2, "no_source", None, None),
    ],
    "reconcile_sheets": [(1, 2, 1, 2, 0), (2, 2, 3, 1, 0), (3, 0, None, 0, 0)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), WAREHOUSE)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data, name):
    assert to_multiset(JOBS[name](spark, data)) == to_multiset(EXPECTED[name])


def test_engine_load_quarantines_invalid_rows_and_is_idempotent(spark, data, out_dir):
    for _ in range(2):
        loading.load_team_engines(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(
        store["engine_supplies_quarantine"].select("supply_id", "reason")
    ) == to_multiset(
        [(5, "unmapped:season"), (6, "unmapped:team"), (7, "blank:manufac_name")]
    )
    manufacturers = ["Avrel", "Brontik", "Calduro", "Dremmo", "Zeta"]
    assert to_multiset(store["engine_manufacturers"]) == to_multiset(
        enumerate(manufacturers, 1)
    )
    assert to_multiset(store["team_engine_by_season"]) == to_multiset(
        [(1, 1, 1, 1), (2, 1, 1, 5), (3, 1, 2, 5)]
    )


def test_migration_rekeys_or_quarantines_every_row_and_excludes_legacy_tables(
    spark, data, out_dir
):
    repair.migrate_to_rekeyed_tables(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert not store.can_read("races") and not store.can_read("tracks")
    assert to_multiset(store["race_results"].select("race_id")) == to_multiset(
        [(2,)] * 3
    )
    assert to_multiset(
        store["race_results_quarantine"].select("old_race_id")
    ) == to_multiset([(3,)] * 2)
    assert to_multiset(
        store["race_information_quarantine"].select("old_race_id", "status")
    ) == to_multiset([(3, "missing_value"), (4, "unknown_season")])
    with pytest.raises(IntegrityError, match="old keys"):
        repair.migrate_to_rekeyed_tables(spark, data, data)


def test_points_reflect_updates_to_stored_scale(spark, data, out_dir):
    reports.rescore_from_stored_scale(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    manual.update(store, "positions", "position_id = 1", finish_points_award=30)
    team_points_df = (
        points_by_stored_scale(store).where("driver_id IS NULL").select("name", "total")
    )
    assert to_multiset(team_points_df) == to_multiset([("Red", 60), ("Blue", 18)])


def test_missing_times_and_unconfirmed_entries_are_written(spark, data, out_dir):
    quality.explain_missing_times(spark, data, out_dir)
    quality.reconcile_sheets(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    missing_time_rows = reports.source_race_sheet(
        spark, data, missing_times=True
    ).collect()
    assert [row.result_id for row in missing_time_rows] == [2]
    assert to_multiset(store["sheet_without_times"]) == to_multiset(missing_time_rows)
    assert to_multiset(
        store["unconfirmed_entries"].select("sheet_id", "driver")
    ) == to_multiset([(2, "cy")])


def test_views_refresh_automatically_after_merge(spark, data, out_dir):
    merging.merge_seasons(spark, data, out_dir)
    reports.publish_report_views(spark, out_dir)
    assert to_multiset(spark.table("team_points")) == to_multiset(
        [(1, "Red", 50), (2, "Blue", 18)]
    )
    merging.merge_results(spark, data, out_dir)
    assert to_multiset(spark.table("team_points")) == to_multiset(
        [(1, "Red", 50), (2, "Blue", 15)]
    )
    repair.delete_non_starters(spark, data)
    assert to_multiset(spark.table("team_points")) == to_multiset(
        [(1, "Red", 50), (2, "Blue", 15)]
    )


def test_new_keys_do_not_collide_with_orphaned_foreign_keys(spark, folder_of, out_dir):
    input_dir = folder_of(
        seasons=records("season_id calendar_year", (1, 2020)),
        tracks=records("track_id track_name temp_circuit_id", (1, "Arno", 9)),
        teams=records("team_id team_name", (1, "Red")),
        drivers=records("driver_id driver_full_name duplicate_of", (1, "Ana", 3)),
        races=records(
            "race_id season_id track_id race_day", (1, 1, 2, date(2020, 1, 1))
        ),
        race_results=records("race_results_id driver_id team_id race_id", (1, 2, 2, 2)),
        src_circuits=records("circuit_id circuit_ref", (8, "Brel")),
        src_constructors=records("constructor_id constructor_name", (1, "Blue")),
        src_drivers=records("src_driver_id forename", (1, "Bo"), (2, "Cy")),
        src_races=records(
            "src_race_id race_date", (1, MAY), (2, JUNE), race_year=2020, circuit_id=9
        ),
    )
    assert to_multiset(merging.merge_races(spark, input_dir)) == to_multiset(
        [
            (1, 1, 2, None, date(2020, 1, 1), None, None, "kept"),
            (3, 1, 1, "Arno", MAY, None, 1, "inserted"),
            (4, 1, 3, "Arno #2", JUNE, None, 2, "inserted"),
        ]
    )
    loading.refresh_warehouse(spark, input_dir, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(store["orphaned_races"].select("race_id")) == to_multiset([(1,)])
    orphans = [
        ("race_results", key, 2, 1) for key in ("driver_id", "team_id", "race_id")
    ]
    assert to_multiset(store["missing_parents"]) == to_multiset(
        [*orphans, ("races", "track_id", 2, 1)]
    )
    assert to_multiset(store["drivers"].select("driver_id")) == to_multiset(
        [(1,), (4,), (5,)]
    )
