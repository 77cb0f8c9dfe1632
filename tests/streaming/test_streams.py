"""Tests for streaming queries that ingest one file at a time and restart after each."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapledger.operators.pruning import near_keys
from lapledger.sources import store as stores
from lapledger.sources import versioned
from lapledger.sources.store import TableStore, open_output
from lapledger.streaming import routing
from lapledger.streaming.current import (
    CURRENT_RESULTS,
    read_standings,
    start_result_upserts,
    start_team_standings,
)
from lapledger.streaming.feed import Feed
from lapledger.streaming.monitor import start_feed_monitor, stream_feed_monitor
from lapledger.streaming.routing import start_routing
from tests.support import to_multiset, records, sum_scan_metric, write_rows

FIRST, CORRECTED, OTHER = records(
    "result_id published_at src_race_id constructor_id finish_position laps",
    (1, datetime(2020, 6, 7, 23, 59), 10, 5, 1, 57),
    (1, datetime(2020, 6, 12), 11, 6, 2, None),
    (2, datetime(2020, 6, 8), 10, 5, 3, 300),
    src_driver_id=7,
    grid=1,
)


@pytest.fixture
def deliver(spark, folder_of, tmp_path, out_dir):
    """Land a file, run a stream until it has caught up, and return the published tables."""
    input_dir = folder_of(
        src_races=records(
            "src_race_id race_year race_date",
            (10, 2020, date(2020, 6, 5)),
            (11, 2021, None),
        ),
        drivers=records("driver_id driver_full_name temp_driver_id", (70, "Ana", 7)),
        teams=records(
            "team_id team_name constructor_id", (50, "Red", 5), (60, "Blue", 6)
        ),
        races=records("race_id season_id track_id temp_race_id", (100, 1, 1, 10)),
    )
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def run_stream(start_query, *rows):
        if rows:
            write_rows(
                landing_dir / f"{next(file_counter)}.parquet", "src_results", rows
            )
        start_query(
            Feed(str(landing_dir)), open_output(spark, input_dir, out_dir)
        ).awaitTermination()
        return TableStore(spark, out_dir)

    return run_stream


@pytest.fixture(params=["before_publishing", "after_publishing"])
def crashing(request, monkeypatch):
    """Return a context manager that fails a stream before Spark commits its micro-batch."""
    original_publish = TableStore.publish

    def fail_publish(store, **metadata):
        if request.param == "after_publishing":
            original_publish(store, **metadata)
        raise ConnectionError

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "publish", fail_publish)
            yield

    return inject_failure


def test_late_arriving_stale_version_is_ignored(deliver):
    deliver(start_result_upserts, CORRECTED, CORRECTED)
    current_df = CURRENT_RESULTS.read(deliver(start_result_upserts, FIRST, OTHER))
    assert to_multiset(current_df.select("result_id", "laps")) == to_multiset(
        [(1, None), (2, 300)]
    )


def test_correction_moves_points_to_another_team_and_year(deliver):
    assert to_multiset(
        read_standings(deliver(start_team_standings, FIRST))
    ) == to_multiset([(2020, 5, 1, 1, 25)])
    corrected_df = read_standings(deliver(start_team_standings, CORRECTED, FIRST))
    assert to_multiset(corrected_df) == to_multiset([(2021, 6, 1, 0, 18)])


def test_crash_recovery_applies_batch_exactly_once(deliver, crashing):
    deliver(start_team_standings, FIRST)
    with crashing():
        deliver(start_team_standings, OTHER)
    recovered_store = deliver(start_team_standings)
    assert to_multiset(read_standings(recovered_store)) == to_multiset(
        [(2020, 5, 2, 1, 40)]
    )
    assert recovered_store.version == 2


def test_routing_deduplicates_within_and_across_batches(deliver, crashing):
    with crashing():
        deliver(start_routing, FIRST, FIRST, OTHER)
    store = deliver(start_routing, FIRST, CORRECTED)
    accepted_rows, quarantined_rows = (
        to_multiset(store[table].select("result_id", "laps", "race_id", "route"))
        for table in ("results_to_load", "feed_quarantine")
    )
    assert accepted_rows == to_multiset([(1, 57, 100, "accepted")])
    assert quarantined_rows == to_multiset(
        [(1, None, None, "unmapped"), (2, 300, 100, "unfit")]
    )


def test_duplicate_only_batch_routes_no_rows(deliver):
    deliver(start_routing, FIRST, CORRECTED)
    store = deliver(start_routing, *[FIRST] * 1000)
    assert store["results_to_load"].count() == store["feed_quarantine"].count() == 1


@pytest.mark.parametrize(
    "start", [start_result_upserts, start_team_standings, start_routing]
)
def test_sparse_late_updates_have_low_write_amplification(deliver, out_dir, start):
    def count_rows_written():
        return sum(
            pq.read_metadata(file).num_rows for file in Path(out_dir).rglob("*.parquet")
        )

    ids = range(0, 10**9, 10**9 // 2000)
    deliver(start, *(FIRST | {"result_id": i, "constructor_id": i} for i in ids))
    initial_count = count_rows_written()
    deliver(start, *(CORRECTED | {"result_id": i} for i in ids[::200]))
    assert 10 <= count_rows_written() - initial_count <= 21


def test_compaction_between_batches_preserves_totals(deliver, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 1)
    for row in (FIRST, CORRECTED, OTHER, FIRST):
        store = deliver(start_team_standings, row)
    assert store["counted_results_changes"].count() == 2
    assert to_multiset(read_standings(store)) == to_multiset(
        [(2020, 5, 1, 0, 15), (2021, 6, 1, 0, 18)]
    )


def test_job_processes_new_feed_files_incrementally(
    spark, folder_of, tmp_path, out_dir
):
    input_dir = folder_of()
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for file_count in (1, 2):
        write_rows(feed_dir / f"{file_count}.parquet", "src_results", [FIRST])
        weekly_metrics = stream_feed_monitor(
            spark, input_dir, out_dir, feed_dir=str(feed_dir)
        )
        assert to_multiset(weekly_metrics.select("deliveries")) == to_multiset(
            [(file_count,)]
        )


def test_monitor_adds_late_records_to_their_event_time_week(deliver):
    assert (
        deliver(start_feed_monitor, FIRST, CORRECTED, OTHER)["feed_by_week"].count()
        == 2
    )
    assert to_multiset(
        deliver(start_feed_monitor, FIRST)["feed_by_week"]
    ) == to_multiset(
        [(date(2020, 6, 1), 2, 0, 0, 0, 2), (date(2020, 6, 8), 2, 0, 1, 1, 3)]
    )


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, data_dirs, out_dir):
    first_run, second_run = (
        to_multiset(stream_feed_monitor(spark, data_dirs["small"], out_dir))
        for _ in range(2)
    )
    assert first_run == second_run
    assert TableStore(spark, out_dir).notes["monitor_batch"] == 2


def test_stream_fails_when_checkpoint_is_lost(spark, deliver, out_dir):
    TableStore(spark, out_dir).publish(monitor_batch=7)
    with pytest.raises(StreamingQueryException, match="behind the published tables"):
        deliver(start_feed_monitor, FIRST)


@pytest.mark.parametrize(
    ("start", "module"), [(start_team_standings, versioned), (start_routing, routing)]
)
def test_small_batch_scan_stays_bounded_as_history_grows(
    deliver, monkeypatch, start, module
):
    def measure_rows_scanned(ids):
        lookups = []

        def spy_near_keys(*args):
            lookups.append(near_keys(*args))
            return lookups[-1]

        with monkeypatch.context() as patch:
            patch.setattr(module, "near_keys", spy_near_keys)
            deliver(start, *(CORRECTED | {"result_id": i} for i in ids))
        return sum(sum_scan_metric(df, "numOutputRows") for df in lookups)

    deliver(start, *(FIRST | {"result_id": i} for i in range(5_000)))
    baseline_count = measure_rows_scanned([1, 2500, 4999])
    deliver(start, *(FIRST | {"result_id": i} for i in range(5_000, 50_000)))
    assert 0 < measure_rows_scanned([2, 25_000, 49_999]) < 2 * baseline_count
