"""Tests for cascading merges, re-keying, deletes and archiving. All names are fictional."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.operators import cascades
from lapledger.operators.graph import find_reachable_nodes
from lapledger.operators.references import KeyGraph, ForeignKeyReference
from lapledger.plans import loading, repair
from lapledger.plans.common import key_graph
from lapledger.plans.loading.engines import MAKERS, SUPPLIES
from lapledger.plans.repair import manual
from lapledger.plans.repair.duplicates import consolidate
from lapledger.sources.store import TableStore, open_output, publishing
from tests.support import to_multiset, records, write_tables

MAY, JUNE = date(2024, 5, 5), date(2024, 6, 2)
ENGINE_SUPPLY_KEY = "season_id", "team_id", "engine_man_id"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    """Teams 1 and 2 are duplicates, as are tracks 1 and 2. Team 3 has an engine but no results."""
    input_dir = write_tables(
        tmp_path_factory.mktemp("references"),
        {
            "seasons": records(
                "season_id calendar_year", (1, 2010), (2, 2024), (3, 2020)
            ),
            "tracks": records(
                "track_id track_name temp_circuit_id",
                *[
                    (1, "Arno", 7),
                    (2, "Arnno", 7),
                    (3, "Brel", 8),
                    (4, "Brell", 8),
                    (5, "Cavo", 9),
                ],
            ),
            "teams": records(
                "team_id team_name constructor_id",
                *[(1, "Red", 50), (2, "Ruby", 50), (3, "Blue", 60), (4, "Grey", 70)],
            ),
            "drivers": records(
                "driver_id duplicate_of",
                *[(1, None), (2, 3), (3, 4), (4, 3), (5, 4), (6, None)],
                driver_full_name="Bo",
            ),
            "races": records(
                "race_id season_id track_id race_day",
                *[
                    (1, 1, 5, None),
                    (2, 2, 1, MAY),
                    (3, 2, 2, MAY),
                    (4, 2, 3, MAY),
                    (5, 2, 4, JUNE),
                ],
            ),
            "race_results": records(
                "race_results_id driver_id team_id race_id finish_position",
                *[(9, 2, 1, 1, 1), (2, 1, 2, 2, 2), (3, 1, 2, 3, None)],
                start_position=1,
            ),
            "engine_supplies": records(
                "supply_id calendar_year team_name manufac_name",
                *[
                    (1, 2010, "Red", "Avrel"),
                    (2, 2024, "Red", "Avrel"),
                    (3, 2024, "Ruby", "Avrel"),
                ],
                *[(4, 2024, "Ruby", "Ávrell"), (5, 2020, "Blue", "Ávrelll")],
            ),
        },
    )
    loading.load_team_engines(spark, input_dir, f"{input_dir}/loaded")
    return f"{input_dir}/loaded"


@pytest.fixture
def store(spark, warehouse, out_dir):
    return open_output(spark, warehouse, out_dir)


def test_key_graph_includes_only_existing_tables(spark, store, data_dirs):
    assert set(key_graph(store).dependents("seasons")) == {
        "races",
        "race_results",
        SUPPLIES,
    }
    graph_without_engines = key_graph(TableStore(spark, data_dirs["small"]))
    assert graph_without_engines.dependents("seasons") == ["races", "race_results"]


def test_merging_teams_remaps_and_deduplicates_engine_supplies(
    spark, warehouse, out_dir
):
    repair.repair_duplicate_teams(spark, warehouse, out_dir)
    supplies = TableStore(spark, out_dir)[SUPPLIES]
    assert to_multiset(supplies.select(*ENGINE_SUPPLY_KEY)) == to_multiset(
        [(1, 2, 1), (2, 2, 1), (2, 2, 5), (3, 3, 6)]
    )
    report = repair.consolidate_engine_makers(spark, warehouse, out_dir)
    assert to_multiset(report.where("supplies_before > 0")) == to_multiset(
        [
            ("Avrel", "Avrel", 2, 3, 43, 43),
            ("Ávrell", "Avrel", 1, 0, 18, 0),
            ("Ávrelll", "Avrel", 1, 0, 0, 0),
        ]
    )
    assert TableStore(spark, out_dir)[MAKERS].count() == 4


def test_merging_tracks_cascades_to_races_and_results(spark, warehouse, out_dir):
    races = repair.repair_duplicate_tracks(spark, warehouse, out_dir)
    assert to_multiset(
        races.select("race_id", "track_id", "rows_merged", "result_count")
    ) == to_multiset([(1, 5, 1, 1), (3, 2, 2, 1), (4, 3, 1, 0), (5, 4, 1, 0)])
    published = TableStore(spark, out_dir)
    results = published["race_results"].select(
        "race_results_id", "race_id", "finish_position"
    )
    assert to_multiset(results) == to_multiset([(9, 1, 1), (3, 3, 2)])
    assert to_multiset(published["tracks_kept_apart"]) == to_multiset([(3, 4)])


@pytest.mark.parametrize(
    ("table", "pairs", "problem"),
    [
        ("tracks", [(3, 4)], "Different races"),
        ("teams", [(1, 2), (2, 3)], "lose their parent"),
    ],
)
def test_rejected_merge_stages_nothing(store, frame, table, pairs, problem):
    with pytest.raises(IntegrityError, match=problem):
        consolidate(store, table, frame("duplicate long, survivor long", pairs))
    assert not any(name in store for name in key_graph(store).keys)


def test_merging_seasons_and_drivers_updates_all_foreign_keys(store, frame):
    consolidate(store, "seasons", frame("duplicate long, survivor long", [(1, 2)]))
    assert to_multiset(store["races"].select("season_id").distinct()) == to_multiset(
        [(2,)]
    )
    assert store[SUPPLIES].where("team_id = 1").count() == 1
    consolidate(store, "drivers", frame("duplicate long, survivor long", [(4, 3)]))
    duplicate_links = store["drivers"].select("driver_id", "duplicate_of").dropna()
    assert to_multiset(duplicate_links) == to_multiset([(2, 3), (5, 3)])


def test_key_changes_cascade_to_engine_supplies(
    spark, store, frame, warehouse, tmp_path
):
    manual.change_keys(store, "teams", frame("old long, new long", [(3, 30)]))
    manual.change_keys(store, MAKERS, frame("old long, new long", [(6, 60)]))
    assert to_multiset(
        store[SUPPLIES].where("season_id = 3").select(*ENGINE_SUPPLY_KEY)
    ) == to_multiset([(3, 30, 60)])
    repair.cascade_season_keys(spark, warehouse, str(tmp_path))
    season_ids = (
        TableStore(spark, str(tmp_path))[SUPPLIES].select("season_id").distinct()
    )
    assert to_multiset(season_ids) == to_multiset([(2010,), (2020,), (2024,)])


@pytest.mark.parametrize(
    ("table", "where"),
    [
        ("teams", "team_id = 3"),
        ("seasons", "season_id = 3"),
        (MAKERS, "engine_man_id = 6"),
    ],
)
def test_delete_rejects_row_referenced_only_by_engine_supply(store, table, where):
    with pytest.raises(IntegrityError, match=f"1 values of {SUPPLIES}"):
        manual.delete(store, table, where)


def test_delete_cascades_to_dependents_but_not_flagged_duplicates(store):
    with pytest.raises(IntegrityError, match="drivers.duplicate_of"):
        manual.delete(store, "drivers", "driver_id = 3", cascade=True)
    assert "drivers" not in store
    manual.delete(store, "seasons", "calendar_year = 2024", cascade=True)
    for table, remaining_count, deleted_count in (
        ("races", 1, 4),
        ("race_results", 1, 2),
        (SUPPLIES, 2, 3),
    ):
        assert (store[table].count(), store[f"deleted_{table}"].count()) == (
            remaining_count,
            deleted_count,
        )
        assert store[f"deleted_{table}"].columns == store[table].columns


def test_archive_is_self_contained_and_accumulates_across_runs(
    spark, warehouse, out_dir
):
    def archive_and_get_locations(table, year, *dirs):
        report = repair.archive_old_seasons(spark, *dirs, first_year=year)
        return dict(
            report.where(F.col("table_name") == table).drop("table_name").collect()
        )

    driver_locations = archive_and_get_locations(
        "drivers", 2019, warehouse, f"{out_dir}-first"
    )
    assert [
        driver_locations[key] for key in "123456"
    ] == "active archive both both active active".split()
    team_locations = archive_and_get_locations(
        "teams", 2021, f"{out_dir}-first", out_dir
    )
    assert team_locations == {"1": "both", "2": "active", "3": "archive", "4": "active"}

    store = TableStore(spark, out_dir)
    assert to_multiset(store["archive_seasons"]) == to_multiset([(1, 2010), (3, 2020)])
    assert to_multiset(store["archive_drivers"].select("driver_id")) == to_multiset(
        [(2,), (3,), (4,)]
    )
    new_result = {"driver_id": 1, "team_id": 2, "race_id": 4, "start_position": 1}
    assert list(manual.insert(store, "race_results", new_result)) == [10]


def test_archive_with_orphaned_rows_is_not_published(
    spark, warehouse, out_dir, monkeypatch
):
    monkeypatch.setattr(
        cascades, "_share_out", lambda store, _, table, *__: store[table].limit(0)
    )
    with pytest.raises(IntegrityError, match="races.track_id"):
        repair.archive_old_seasons(spark, warehouse, out_dir)
    assert TableStore(spark, out_dir).version == 0


@pytest.fixture(scope="module")
def archived(spark, warehouse, tmp_path_factory) -> str:
    """Return the path of a warehouse with the 2010 and 2020 seasons archived."""
    archived_dir = str(tmp_path_factory.mktemp("archived"))
    repair.archive_old_seasons(spark, warehouse, archived_dir, first_year=2021)
    return archived_dir


def test_restoring_all_seasons_recovers_original_tables(
    spark, warehouse, archived, out_dir
):
    repair.restore_archived_seasons(spark, archived, out_dir)
    before = TableStore(spark, warehouse)
    after = TableStore(spark, out_dir)
    for table in key_graph(before).keys:
        assert to_multiset(after[table]) == to_multiset(before[table])
        assert after.schema(table) == before.schema(table)
        assert after[f"archive_{table}"].isEmpty()


def test_restore_rejects_reused_year_and_key_with_changed_name(
    spark, archived, out_dir
):
    with publishing(spark, archived, out_dir) as store:
        for table, old, new in (("seasons", 2024, 2020), ("teams", "Red", "Rose")):
            store.stage(table, store[table].replace(old, new), store.schema(table))
    error_pattern = r"1 keys of teams now stand .*; 1 values of seasons \(calendar_year\) are in use"
    with pytest.raises(IntegrityError, match=error_pattern):
        repair.restore_archived_seasons(spark, out_dir, out_dir)
    assert TableStore(spark, out_dir).version == 1

    repair.restore_archived_seasons(
        spark, out_dir, out_dir, last_year=2010, trust_keys=True
    )
    store = TableStore(spark, out_dir)
    assert to_multiset(store["teams"].select("team_name")) == to_multiset(
        zip(["Rose", "Ruby", "Grey"])
    )
    assert to_multiset(store["archive_teams"].select("team_name")) == to_multiset(
        [("Blue",)]
    )
    assert to_multiset(store["archive_seasons"]) == to_multiset([(3, 2020)])


def test_restore_requires_archive(spark, warehouse, out_dir):
    with pytest.raises(IntegrityError, match="no archive"):
        repair.restore_archived_seasons(spark, warehouse, out_dir)


def test_dependent_row_reachable_by_multiple_paths_is_counted_once(frame):
    graph = KeyGraph(
        {"teams": "id", "cars": "id", "runs": "id"},
        [
            ForeignKeyReference("cars", "team", "teams"),
            ForeignKeyReference("runs", "team", "teams"),
            ForeignKeyReference("runs", "car", "cars"),
        ],
    )
    tables = {
        "teams": frame("id long", [(1,), (2,), (3,)]),
        "cars": frame("id long, team long", [(7, 1), (8, 99), (9, None)]),
        "runs": frame(
            "id long, team long, car long", [(1, 1, 7), (2, 2, 7), (3, None, 8)]
        ),
    }
    expected = [(1, "cars", 1), (1, "runs", 2), (2, "runs", 1)]
    assert to_multiset(graph.dependent_rows(tables, "teams")) == to_multiset(expected)


def test_find_reachable_nodes_handles_long_chain_ending_in_cycle(frame):
    edges = frame(
        "id long, next long", [*((i, i + 1) for i in range(40)), (40, 20), (50, 0)]
    )
    reachable_nodes = find_reachable_nodes(frame("id long", [(3,), (99,)]), edges)
    assert to_multiset(reachable_nodes) == to_multiset(zip([*range(3, 41), 99]))
