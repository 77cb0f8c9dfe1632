"""Tests for the warehouse tables written by the loading jobs. All names are fictional."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.types import StringType

from lapledger.errors import IntegrityError
from lapledger.plans import loading, merging
from lapledger.plans.loading.first_load import add_engine_makers
from lapledger.plans.loading.layout import (
    append_with_schema_evolution,
    rewrite_with_schema_changes,
)
from lapledger.plans.loading.releases import (
    RELEASED_RESULTS,
    apply_release,
    load_journal,
    split_into_releases,
)
from lapledger.schemas import INITIAL_SCHEMAS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from lapledger.sources.store import TableStore
from tests.support import to_multiset, records

SHEET_ROWS = records(
    "sheet_id track_name driver_full_name team_assoc points_awarded",
    (3, "arno", "Ana Ruiz", "Red", 0),
    (3, "Arno ", "", "Null", 15),
    (3, "arno", "x" * 51, "Red", 25),
    (3, None, "Bo Holm", "null ", 19),
    (4, "brel", "ana ruiz", "Blue", 9),
)


def test_create_warehouse_initializes_tables(spark, folder_of, out_dir):
    data = folder_of(race_sheets=SHEET_ROWS)
    loading.create_warehouse(spark, data, out_dir)
    store = TableStore(spark, out_dir)

    expected_counts = {
        "tracks": 2,
        "teams": 2,
        "drivers": 2,
        "positions": 3,
        "engine_manufacturers": 4,
    }
    for table, schema in INITIAL_SCHEMAS.items():
        assert store.schema(table) == schema and store[
            table
        ].count() == expected_counts.get(table, 0)
    assert to_multiset(store["positions"]) == to_multiset([(1, 25), (2, 18), (3, 15)])
    quarantined_df = store["race_sheets_quarantine"]
    assert to_multiset(quarantined_df) == to_multiset(
        [(3, "driver_full_name", "length", "x" * 51)]
    )

    with pytest.raises(IntegrityError, match="manufac_name"):
        add_engine_makers(store, ["Eskar", "AVREL "])
    add_engine_makers(store, ["Eskar"])
    assert to_multiset(
        store["engine_manufacturers"].where("engine_man_id > 4")
    ) == to_multiset([(5, "Eskar")])
    with pytest.raises(IntegrityError, match="already holds"):
        loading.create_warehouse(spark, data, out_dir)


def test_merge_evolves_initial_schema(spark, folder_of, out_dir):
    constructors = records(
        "constructor_id constructor_name nationality", (9, "RED", "Vel")
    )
    data = folder_of(race_sheets=SHEET_ROWS, src_constructors=constructors)
    loading.create_warehouse(spark, data, out_dir)
    merging.merge_teams(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    assert to_multiset(store["teams"]) == to_multiset(
        [(1, "Blue", None, None), (2, "Red", "Vel", 9)]
    )
    assert store.schema("teams") == WAREHOUSE_SCHEMAS["teams"]


def test_append_sheet_drivers_is_idempotent(spark, folder_of, out_dir):
    data = folder_of(
        race_sheets=SHEET_ROWS,
        drivers=[{"driver_id": 7, "driver_full_name": "ANA RUIZ"}],
    )
    for is_new in (True, False):
        drivers_df = loading.append_sheet_drivers(spark, data, out_dir)
        assert to_multiset(
            drivers_df.select("driver_id", "driver_full_name", "is_new")
        ) == to_multiset([(7, "ANA RUIZ", False), (8, "Bo Holm", is_new)])


def test_invalid_csv_rows_are_quarantined_with_reason(
    spark, folder_of, tmp_path, out_dir
):
    # Synthetic CSV lines; all but the first are deliberately invalid.
    lines = [
        '1,"Red, ""Ltd""",\\N',
        "two,Blue,Vel",
        "3,Green",
        "\\N,Grey,Vel",
        f"5,{'x' * 51},Vel",
    ]
    for table, schema in SOURCE_SCHEMAS.items():
        body = lines if table == "src_constructors" else []
        (tmp_path / f"{table}.csv").write_text(
            "\n".join([",".join(schema.names), *body]) + "\n"
        )

    report_df = loading.ingest_source_files(
        spark, folder_of(), out_dir, download_dir=str(tmp_path)
    )
    store = TableStore(spark, out_dir)
    assert to_multiset(store["src_constructors"]) == to_multiset(
        [(1, 'Red, "Ltd"', None)]
    )
    assert to_multiset(
        store["src_constructors_quarantine"].select("reason")
    ) == to_multiset(
        zip(
            [
                "unreadable",
                "unreadable",
                "not_null:constructor_id",
                "length:constructor_name",
            ]
        )
    )
    assert ("src_constructors", "nationality", 1, 4, 1, 0) in to_multiset(report_df)


def test_releases_apply_exactly_once_across_restart(spark, data_dirs, out_dir):
    data = data_dirs["small"]
    releases = split_into_releases(TableStore(spark, data)["src_results"])
    assert all(
        apply_release(TableStore(spark, out_dir), n, releases[n]) for n in range(4)
    )

    resumed_journal_df = loading.load_source_releases(spark, data, out_dir)
    assert to_multiset(resumed_journal_df) == to_multiset(
        loading.load_source_releases(spark, data)
    )
    store = TableStore(spark, out_dir)
    assert store.version == 6
    stored_row_count = max(row.stored_rows for row in resumed_journal_df.collect())
    assert RELEASED_RESULTS.read(store).count() == stored_row_count

    assert not apply_release(store, 1, TableStore(spark, data)["src_results"])
    assert to_multiset(load_journal(TableStore(spark, out_dir))) == to_multiset(
        resumed_journal_df
    )


def test_out_of_order_release_is_rejected(spark, folder_of, out_dir):
    data = folder_of(
        src_results=[{"result_id": 1, "published_at": datetime(2020, 1, 1)}]
    )
    store = TableStore(spark, out_dir)
    release_df = TableStore(spark, data)["src_results"]
    assert apply_release(store, 5, release_df)
    with pytest.raises(IntegrityError, match="later release 5"):
        apply_release(store, 4, release_df)


def test_only_columns_with_nulls_become_nullable(spark, folder_of, out_dir):
    key_values = dict.fromkeys(
        ["result_id", "src_race_id", "src_driver_id", "constructor_id"], 1
    )
    data = folder_of(src_results=[key_values | {"grid": 2, "car_number": 3}])
    loading.relax_nullability(spark, data, out_dir)
    schema = TableStore(spark, out_dir).schema("relaxed_race_results")
    assert [f.name for f in schema if f.nullable] == [
        "quali_position",
        "finish_position",
    ]


def test_schema_evolution_preserves_input_table_rows(spark, frame, folder_of, out_dir):
    store = TableStore(
        spark, out_dir, folder_of(seasons=[{"season_id": 1, "calendar_year": 2020}])
    )
    append_with_schema_evolution(
        store, "seasons", frame("season_id long, title string", [(2, "Winter")])
    )
    assert to_multiset(store["seasons"]) == to_multiset(
        [(1, 2020, None), (2, None, "Winter")]
    )


def test_files_with_old_and_new_schemas_are_read_together(spark, frame, out_dir):
    store = TableStore(spark, out_dir)
    original_df = store.stage(
        "t", frame("id long NOT NULL, quali int NOT NULL, car short", [(1, 3, 200)])
    )
    append_with_schema_evolution(
        store, "t", frame("id long, car short, laps int, ms int", [(2, None, 57, 9)])
    )
    assert set(original_df.inputFiles()) < set(store["t"].inputFiles())
    assert [field.name for field in store.schema("t") if not field.nullable] == ["id"]

    rewrite_with_schema_changes(store, "t", retype={"car": StringType()}, drop=["ms"])
    assert to_multiset(store["t"]) == to_multiset(
        [(1, 3, "200", None), (2, None, None, 57)]
    )
