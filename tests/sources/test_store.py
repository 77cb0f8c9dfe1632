from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.errors import ConcurrentLoadError
from lapledger.session import session_settings, unsorted_split_writes
from lapledger.sources import scratch
from lapledger.sources.store import TableStore, publishing
from tests.support import to_multiset, records

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_publish_is_atomic_for_readers(spark, out_dir):
    store = TableStore(spark, out_dir)
    store.stage_all({"a": spark.range(1), "b": spark.range(1)})
    store.publish(load=1)
    store.stage("a", spark.range(2))
    store.append("b", spark.range(2))
    mid_load_reader = TableStore(spark, out_dir)
    store.publish(load=2)

    def summarize_snapshot(reader):
        return reader["a"].count(), reader["b"].count(), reader.notes["load"]

    assert (
        summarize_snapshot(mid_load_reader)
        == summarize_snapshot(TableStore(spark, out_dir, version=1))
        == (1, 1, 1)
    )
    assert summarize_snapshot(TableStore(spark, out_dir)) == (2, 3, 2)


def test_failed_job_publishes_nothing(spark, folder_of, out_dir):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, folder_of(), out_dir
    ) as store:
        store.stage("a", spark.range(1))
        raise ZeroDivisionError
    assert TableStore(spark, out_dir).version == 0


def test_second_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = TableStore(spark, out_dir)
    second_writer = TableStore(spark, out_dir)
    first_writer.publish(writer=1)
    with pytest.raises(ConcurrentLoadError):
        second_writer.publish(writer=2)
    assert TableStore(spark, out_dir).notes == {"writer": 1}


def test_copied_warehouse_reads_copied_tables_and_original_inputs(
    spark, folder_of, out_dir, tmp_path
):
    input_dir = folder_of(seasons=records("season_id calendar_year", (1, 2020)))
    with publishing(spark, input_dir, out_dir) as store:
        store.stage("a", spark.range(3))
    copied_store = TableStore(spark, shutil.copytree(out_dir, tmp_path / "a copy"))
    assert copied_store["a"].count() == 3 and all(
        "copy" in file for file in copied_store["a"].inputFiles()
    )
    assert to_multiset(copied_store["seasons"]) == to_multiset([(1, 2020)])


def test_declare_creates_empty_table_and_adds_columns_without_rewrite(spark, out_dir):
    store = TableStore(spark, out_dir)
    store.declare("a", StructType.fromDDL("id long NOT NULL"))
    assert store["a"].dtypes == [("id", "bigint")] and store["a"].isEmpty()
    files = store.append("a", spark.range(1)).inputFiles()
    store.declare("a", StructType.fromDDL("id long NOT NULL, name string"))
    assert (
        to_multiset(store["a"]) == to_multiset([(0, None)])
        and store["a"].inputFiles() == files
    )


def test_stage_split_preserves_all_rows(spark, frame, out_dir):
    store = TableStore(spark, out_dir)
    df = frame("id int, v int", [(1, 1), (2, 0), (3, None)])
    staged_df = store.stage_split(
        "a", df, df.drop("v").schema, keep=F.expr("v = 1"), others="b"
    )
    assert to_multiset(staged_df) == to_multiset(df)
    assert (to_multiset(store["a"]), to_multiset(store["b"])) == (
        to_multiset([(1,)]),
        to_multiset([(2, 0), (3, None)]),
    )


def test_stage_split_writes_without_sorting_regardless_of_session_config(
    spark, out_dir
):
    def generate_batches_with_file_count(_):
        for _ in range(200):
            file_count = len(list(Path(out_dir).rglob("part-*")))
            yield pa.record_batch({"id": range(10_000), "files": [file_count] * 10_000})

    df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches_with_file_count, "id long, files long"
    )
    store = TableStore(spark, out_dir)
    with session_settings(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        staged_df = store.stage_split(
            "a", df, df.schema, keep=F.expr("id > 0"), others="b"
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert staged_df.selectExpr("max(files)").first()[0] == 2
    assert (store["a"].count(), store["b"].count()) == (1_999_800, 200)


def test_overlapping_split_writes_restore_config_only_after_last_exit(spark):
    first_context = unsorted_split_writes(spark)
    second_context = unsorted_split_writes(spark)
    with session_settings(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_saved_progress_is_scoped_to_job_and_invalidated_by_publish(spark, out_dir):
    store = TableStore(spark, out_dir)
    store.stage("a", spark.range(1))
    store.save_progress("nightly", ["first"])

    resumed_store = TableStore(spark, out_dir)
    assert resumed_store.resume("weekly") == [] and "a" not in resumed_store
    assert resumed_store.resume("nightly") == ["first"] and "a" in resumed_store
    TableStore(spark, out_dir).publish()
    assert TableStore(spark, out_dir).resume("nightly") == []


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_block_cleans_up_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.scratch_block(spark):
        scratch_dir = Path(scratch.scratch_folder(spark).removeprefix("file:"))
        assert scratch.materialize(existing_df).count() == 3 and any(
            scratch_dir.iterdir()
        )
    assert not scratch_dir.exists() and scratch.materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
