"""Tests for the tables that repair jobs publish to the warehouse. All names are fictional."""

from __future__ import annotations

import pytest

from lapledger.errors import IntegrityError
from lapledger.plans import quality, repair, reports
from lapledger.sources.store import TableStore
from tests.support import to_multiset, records


def test_driver_deduplication_accounts_for_all_results_and_is_idempotent(
    spark, data_dirs, out_dir
):
    input_dir = data_dirs["odd"]
    chains = repair.resolve_duplicate_chains(spark, input_dir).collect()
    repaired_df = repair.repair_duplicate_drivers(spark, input_dir, out_dir)
    store = TableStore(spark, out_dir)

    def get_driver_ids(rows, *statuses):
        return sorted(
            row.driver_id for row in rows if not statuses or row.status in statuses
        )

    merged_count = sum(row.rows_merged for row in repaired_df.collect())
    assert merged_count == TableStore(spark, input_dir)["race_results"].count()
    assert get_driver_ids(store["drivers"].collect()) == get_driver_ids(
        chains, "survivor", "loop", "dangling"
    )
    assert get_driver_ids(store["broken_duplicate_notes"].collect()) == get_driver_ids(
        chains, "loop", "dangling"
    )

    repair.repair_duplicate_drivers(spark, input_dir, out_dir)
    for table in ("drivers", "race_results"):
        assert to_multiset(TableStore(spark, out_dir)[table]) == to_multiset(
            store[table]
        )


@pytest.mark.parametrize(
    ("job", "table", "good"),
    [
        (repair.rebuild_track_information, "track_information", "loaded"),
        (repair.rebuild_race_information, "race_information", "loaded"),
        (repair.remap_result_keys, "remapped_results", "remapped"),
    ],
)
def test_each_row_is_loaded_or_quarantined(spark, data_dirs, out_dir, job, table, good):
    classified_df = job(spark, data_dirs["odd"], out_dir)
    store = TableStore(spark, out_dir)
    is_valid = classified_df.status == good
    common_columns = [
        name for name in classified_df.columns if name in store[table].columns
    ]
    assert to_multiset(store[table].select(common_columns)) == to_multiset(
        classified_df.where(is_valid).select(common_columns)
    )
    assert to_multiset(
        store[f"{table}_quarantine"].select(classified_df.columns)
    ) == to_multiset(classified_df.where(~is_valid))
    assert "status" not in common_columns and not store[table].isEmpty()


def test_reports_are_unchanged_after_track_key_cascade(spark, data_dirs, out_dir):
    races = repair.cascade_track_keys(spark, data_dirs["odd"], out_dir)
    before, after = (
        to_multiset(reports.race_schedule(spark, path))
        for path in (data_dirs["odd"], out_dir)
    )
    assert before == after
    quarantined_df = TableStore(spark, out_dir)["races_without_track_id"].select(
        "race_id"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        races.where("track_id IS NULL").select("race_id")
    )


def test_rekey_assigns_no_key_to_unconfirmed_teams(spark, folder_of, out_dir):
    input_dir = folder_of(
        teams=records(
            "team_id team_name constructor_id", (10, "Red", 2), (20, "blue ", 2)
        ),
        src_constructors=records(
            "constructor_id constructor_name", (2, "Blue"), (2, "Blue")
        ),
    )
    repair.rekey_teams(spark, input_dir, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(store["team_key_map"]) == to_multiset([(10, None), (20, 2)])
    assert to_multiset(store["rekeyed_teams"]) == to_multiset(
        [(None, "Red", None, None), (2, "blue ", None, 2)]
    )
    assert [row.team_name for row in store["teams_without_key"].collect()] == ["Red"]


@pytest.mark.parametrize(
    ("usual_results", "changes"),
    [(4, [(9, "car_number", 31, 3), (9, "team_id", 1, 8)]), (3, [])],
)
def test_corrections_require_80_percent_majority_and_are_logged(
    spark, folder_of, out_dir, usual_results, changes
):
    results = [*((n, n, 8, 3) for n in range(usual_results)), (9, 9, 1, 31)]
    input_dir = folder_of(
        races=records("race_id track_id", *((n, n) for n in range(10)), season_id=1),
        race_results=records(
            "race_results_id race_id team_id car_number",
            *results,
            driver_id=4,
            quali_position=1,
            start_position=1,
        ),
    )
    repair.correct_mistyped_results(spark, input_dir, out_dir)
    assert to_multiset(TableStore(spark, out_dir)["result_corrections"]) == to_multiset(
        changes
    )


def test_ambiguous_name_corrections_are_reported_but_not_applied(
    spark, folder_of, out_dir
):
    drivers = [(1, "Ana", None), (2, "Anna", None), (3, "Anaa", 1), (4, "ANAA ", 2)]
    input_dir = folder_of(
        drivers=records("driver_id driver_full_name duplicate_of", *drivers)
    )
    assert (
        repair.standardize_driver_names(spark, input_dir, out_dir)
        .where("changed")
        .isEmpty()
    )
    ambiguous_df = TableStore(spark, out_dir)["ambiguous_name_corrections"]
    assert to_multiset(ambiguous_df) == to_multiset([("anaa", "Ana"), ("anaa", "Anna")])


def test_replacement_exceeding_max_name_length_is_rejected(spark, folder_of, out_dir):
    input_dir = folder_of(
        drivers=records("driver_id driver_full_name", (1, "Jon HOLME"), (2, "x" * 60))
    )
    with pytest.raises(IntegrityError):
        repair.replace_in_driver_names(
            spark, input_dir, out_dir, old="Holme", new="m" * 50
        )
    names = repair.replace_in_driver_names(
        spark, input_dir, out_dir, old="Holme", new="Holm"
    )
    assert to_multiset(names.where("changed")) == to_multiset(
        [(1, "Jon HOLME", "Jon Holm", True)]
    )


def test_merging_teams_resolves_ambiguous_constructors(spark, data_dirs, out_dir):
    def count_ambiguous_mappings(warehouse_dir):
        audit = quality.audit_crosswalks(spark, warehouse_dir)
        return audit.where("crosswalk = 'team' AND problem = 'ambiguous'").count()

    repair.repair_duplicate_teams(spark, data_dirs["odd"], out_dir)
    assert (
        count_ambiguous_mappings(data_dirs["odd"]) > 0
        and count_ambiguous_mappings(out_dir) == 0
    )


def test_deleted_and_remaining_results_reconcile_with_input(spark, data_dirs, out_dir):
    remaining_df = repair.delete_non_starters(spark, data_dirs["odd"], out_dir)
    store = TableStore(spark, out_dir)
    deleted_rows = to_multiset(store["deleted_results"])
    assert to_multiset(remaining_df) + deleted_rows == to_multiset(
        TableStore(spark, data_dirs["odd"])["race_results"]
    )
    assert store.notes["deleted_results"] == deleted_rows.total() > 0
    assert to_multiset(
        repair.delete_non_starters(spark, data_dirs["odd"], out_dir)
    ) == to_multiset(remaining_df)
