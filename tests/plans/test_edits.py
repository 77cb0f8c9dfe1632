"""Tests for row-level edits that rewrite only the affected files. All names are fictional."""

from __future__ import annotations

import json

import pytest

from lapledger.errors import IntegrityError
from lapledger.operators.edits import Edit
from lapledger.plans import repair
from lapledger.plans.repair import manual
from lapledger.sources.store import TableStore, open_output
from tests.support import to_multiset, get_input_paths, records


@pytest.fixture
def data(folder_of):
    """Create a dataset where results 1 and 2 are duplicates and result 4 has an unknown team."""
    return folder_of(
        teams=records("team_id team_name", (1, "Red"), (2, "Blue")),
        race_results=records(
            "race_results_id driver_id team_id car_number",
            *[(1, 1, 1, 7), (2, 1, 1, 7), (3, 1, 1, None), (4, 2, 404, 300)],
            race_id=1,
            start_position=1,
        ),
    )


def test_edits_are_validated_in_order_and_logged(spark, data, out_dir, tmp_path):
    edits = {
        "set both of two equal results": Edit("car_number = 7", {"car_number": 8}),
        "Unique": Edit("car_number = 8", {"car_number": None}),
        "ForeignKey": Edit("driver_id = 2", {"team_id": 404}),
        "Range": Edit("race_results_id = 3", {"car_number": 256}),
        "type of car_number": Edit("race_results_id = 3", {"car_number": 70_000}),
        "NotNull": Edit("true", {"start_position": None}),
        "PrimaryKey": Edit("race_results_id = 4", {"race_results_id": 1}),
        "set beside old dirt": Edit("driver_id = 2", {"quali_position": 5}),
        "set nothing": Edit("car_number = NULL", {"car_number": 999}),
        "set aside": Edit("race_results_id = 3", None),
    }
    edits_file = tmp_path / "edits.json"
    edits_file.write_text(
        json.dumps([{"where": "car_number = 8", "values": {"car_number": None}}])
    )
    options = {"edits": list(edits.values()), "edits_file": str(edits_file)}
    results_df = repair.apply_result_edits(spark, data, out_dir, **options)
    assert to_multiset(
        results_df.select("race_results_id", "car_number", "edit_count")
    ) == to_multiset([(1, None, 2), (2, None, 2), (4, 300, 1)])
    store = TableStore(spark, out_dir)
    edit_log = store["result_edits"].orderBy("edit_number").collect()
    for expected, entry in zip([*edits, "set from the file"], edit_log, strict=True):
        assert entry.status == ("accepted" if expected.startswith("set") else "refused")
        assert entry.reason is None or expected in entry.reason
    assert to_multiset(
        store["result_edit_values"].where("edit_number = 1")
    ) == to_multiset([(1, 1, "car_number", "7", "8"), (1, 2, "car_number", "7", "8")])
    deleted_df = store["result_edit_values"].where(
        "edit_number = 10 AND column_name = 'driver_id'"
    )
    assert to_multiset(deleted_df) == to_multiset([(10, 3, "driver_id", "1", None)])


def test_single_row_edit_rewrites_one_file(spark, data_dirs, tmp_path):
    data = data_dirs["medium"]
    warehouse_dir = str(tmp_path / "100% a warehouse")
    original_df = repair.apply_result_edits(spark, data, warehouse_dir).drop(
        "edit_count"
    )
    min_id, max_id = original_df.selectExpr(
        "min(race_results_id)", "max(race_results_id)"
    ).first()
    store = open_output(spark, data, warehouse_dir)
    for apply_edit in (
        lambda: manual.update(
            store, "race_results", f"race_results_id = {max_id}", race_ms=1
        ),
        lambda: manual.update(
            store, "race_results", f"race_results_id = {max_id}", race_ms=2
        ),
        lambda: manual.delete(store, "race_results", f"race_results_id = {min_id}"),
    ):
        files_before = get_input_paths(store["race_results"])
        apply_edit()
        files_after = get_input_paths(store["race_results"])
        assert (
            len(files_before),
            len(files_before - files_after),
            len(files_after - files_before),
        ) == (8, 1, 1)
        assert all(file.exists() for file in files_before)
    changed_ids_df = original_df.subtract(store["race_results"]).select(
        "race_results_id"
    )
    assert to_multiset(changed_ids_df) == to_multiset([(min_id,), (max_id,)])
    assert to_multiset(
        store["race_results"].exceptAll(original_df).select("race_ms")
    ) == to_multiset([(2,)])


def test_update_rejects_referenced_key_change_duplicate_name_and_unknown_column(
    spark, data, out_dir
):
    store = open_output(spark, data, out_dir)
    with pytest.raises(IntegrityError, match="3 values of race_results.team_id"):
        manual.update(store, "teams", "team_id = 1", team_id=9)
    with pytest.raises(IntegrityError, match="UniqueName"):
        manual.update(store, "teams", "team_id = 2", team_name="RED ")
    with pytest.raises(ValueError, match="colour"):
        manual.update(store, "teams", "true", colour="red")
    assert "teams" not in store
