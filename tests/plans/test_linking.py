"""Tests for applying proposed links and repairing constraint violations. All names are fictional."""

from __future__ import annotations

from lapledger.plans import merging, quality, repair
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.sources.store import TableStore, publishing
from tests.support import to_multiset, read_rows, records


def test_only_unambiguous_track_matches_are_linked(spark, folder_of, out_dir):
    expected = [
        (1, "Árnno", "arno", 10, "linked"),
        (2, "brel", "brel", None, "undecided"),
        (3, "cavvo", "cavvo", None, "contested"),
        (4, "cavoo", "cavoo", None, "contested"),
        (5, "dunno", "dunno", None, "contested"),
        (6, "Old Ring", "Old Ring", 14, "kept"),
        (7, "eskarr", "eskarr", None, "undecided"),
        (8, "ESKAR ", "eskar", 15, "linked"),
        (9, "x" * 50, "x" * 50, None, "undecided"),
        (10, "", "", None, "undecided"),
    ]
    circuit_refs = ["arno", "brel", "brem", "cavo", "duno", "eskar", "x" * 51, None, ""]
    tracks = (
        (track_id, name, 14 if track_id == 6 else None)
        for track_id, name, *_ in expected
    )
    data = folder_of(
        tracks=records("track_id track_name temp_circuit_id", *tracks),
        src_circuits=records("circuit_id circuit_ref", *enumerate(circuit_refs, 10))
        * 2,
    )
    assert to_multiset(repair.link_tracks_by_name(spark, data, out_dir)) == to_multiset(
        expected
    )
    merged_df = merging.merge_tracks(spark, data, out_dir).where("temp_circuit_id = 10")
    assert to_multiset(merged_df.select("track_id", "action")) == to_multiset(
        [(1, "updated")]
    )


def test_unmarked_duplicate_drivers_are_flagged_then_deduplicated(
    spark, folder_of, out_dir
):
    drivers = records(
        "driver_id driver_full_name temp_driver_id duplicate_of",
        (1, "Ana Ruiz", 7, None),
        (2, "Ruíz  Ana", None, None),
        (3, "Ana Ruis", None, 2),
        (4, "Bo Holm", 8, None),
        (5, "Bo Holm", 9, None),
        (6, "Bo Holme", None, None),
        (7, "Li Wen", 10, 8),
        (8, "Wen Li", None, None),
        (9, "", None, None),
    )
    data = folder_of(drivers=drivers)
    duplicates_df = repair.note_duplicate_drivers(spark, data, out_dir).dropna(
        subset="duplicate_of"
    )
    assert to_multiset(duplicates_df.drop("driver_full_name")) == to_multiset(
        [(2, 1, True), (3, 2, False), (7, 8, False)]
    )

    repair.repair_duplicate_drivers(spark, data, out_dir)
    remaining_df = TableStore(spark, out_dir)["drivers"].select("driver_id")
    assert to_multiset(remaining_df) == to_multiset(zip([1, 4, 5, 6, 8, 9]))


def test_orphan_quarantine_preserves_rows_and_restores_referential_integrity(
    spark, data_dirs, out_dir
):
    data = data_dirs["odd"]
    assert not repair.quarantine_orphans(spark, data, out_dir).isEmpty()
    assert repair.quarantine_orphans(spark, data, out_dir).isEmpty()
    store = TableStore(spark, out_dir)
    for table in ("races", "race_results"):
        combined_df = store[table].union(
            store[f"{table}_orphans"].drop("missing_parent")
        )
        assert to_multiset(combined_df) == to_multiset(
            row.values() for row in read_rows(data, table)
        )
    report_df = quality.validate_warehouse(spark, out_dir).where(
        "rule_type = 'foreign_key'"
    )
    assert to_multiset(report_df.select("violations")) == to_multiset([(0,)] * 5)


def test_season_key_changes_cascade_to_engine_supplies(
    spark, frame, folder_of, out_dir
):
    data = folder_of(
        seasons=records("season_id calendar_year", (1, 2023), (2023, 2024))
    )
    table = "team_engine_by_season"
    with publishing(spark, data, out_dir) as store:
        supplies = [(1, 1, 5, 6), (2, 2023, 5, 6), (3, 2024, 5, 6)]
        store.stage(table, frame(INITIAL_SCHEMAS[table], supplies))
    repair.cascade_season_keys(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(store[table]) == to_multiset([(1, 2023, 5, 6), (2, 2024, 5, 6)])
    assert to_multiset(store[f"{table}_without_season_id"]) == to_multiset(
        [(3, None, 5, 6, 2024)]
    )
