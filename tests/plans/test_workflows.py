"""Tests for end-to-end loads, with helpers that run each stage's reference SQL in DuckDB."""

from __future__ import annotations

from threading import Event

import pytest

from lapledger.errors import IntegrityError
from lapledger.jobs import JOBS, load_equivalent_sql
from lapledger.plans.loading.workflows import REFRESH_STAGES, run_refresh
from lapledger.schemas import WAREHOUSE_SCHEMAS
from lapledger.sources.store import TableStore
from tests.support import connect_duckdb, records


def _replace_table_from_job(connection, job_name: str, table: str) -> None:
    """Replace a table with the result of a job's SQL, keeping the full result in ``outcome``."""
    connection.execute(
        f"CREATE OR REPLACE TABLE outcome AS {load_equivalent_sql(JOBS[job_name])}"
    )
    columns = ", ".join(WAREHOUSE_SCHEMAS[table].names)
    connection.execute(
        f"CREATE OR REPLACE TABLE {table} AS SELECT {columns} FROM outcome"
    )


def _merge_source_results(connection) -> None:
    for table in ("tracks", "drivers", "teams", "races"):
        _replace_table_from_job(connection, f"merge_{table}", table)
    connection.execute("""
        INSERT INTO tracks BY NAME
        SELECT DISTINCT track_id, track_name FROM outcome ANTI JOIN tracks USING (track_id)
        WHERE track_name IS NOT NULL""")
    _replace_table_from_job(connection, "merge_results", "race_results")


def _build_refreshed_database(data_dir):
    connection = connect_duckdb(data_dir)
    _merge_source_results(connection)
    _replace_table_from_job(connection, "repair_duplicate_drivers", "race_results")
    return connection


def test_resume_discards_failed_stage_output_and_skips_completed_stages(
    spark, data_dirs, out_dir, monkeypatch
):
    input_dir = data_dirs["small"]
    partial_write_done = Event()

    def fail_after_partial_write(store):
        store.stage("drivers", store["drivers"].limit(1))
        partial_write_done.set()
        raise ConnectionError

    def assert_all_drivers_present(store):
        assert (
            store["drivers"].count() == TableStore(spark, input_dir)["drivers"].count()
        )

    monkeypatch.setitem(
        REFRESH_STAGES, "merge_tracks", lambda store: partial_write_done.wait(60)
    )
    monkeypatch.setitem(REFRESH_STAGES, "merge_drivers", fail_after_partial_write)
    with pytest.raises(ConnectionError):
        run_refresh(spark, input_dir, out_dir, stop_after="merge_drivers")
    monkeypatch.setitem(REFRESH_STAGES, "merge_drivers", assert_all_drivers_present)
    assert run_refresh(spark, input_dir, out_dir, stop_after="merge_drivers") == [
        "merge_drivers"
    ]


def test_refresh_publishes_nothing_on_primary_key_violation(spark, folder_of, out_dir):
    input_dir = folder_of(
        seasons=records("season_id calendar_year", (1, 2020), (1, 2021))
    )
    with pytest.raises(IntegrityError, match="seasons"):
        run_refresh(spark, input_dir, out_dir)
    assert "tracks" not in TableStore(spark, out_dir)


def test_refresh_rejects_unknown_stage(spark, data_dirs, out_dir):
    with pytest.raises(ValueError, match="merge_cars"):
        run_refresh(spark, data_dirs["empty"], out_dir, stop_after="merge_cars")
