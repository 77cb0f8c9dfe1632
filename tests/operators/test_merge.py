from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.functions.text import name_key
from lapledger.operators.merge import merge
from lapledger.session import session_settings
from tests.support import CLUSTER_LIKE_CONF, to_multiset, count_shuffled_rows


@pytest.fixture(scope="module")
def upsert(frame):
    def run_merge(target, source, **options):
        merged = merge(
            frame("id long, name string, value int, note string", target),
            frame("name string, value int, reason string", source),
            on=[name_key("name")],
            update=["value"],
            key="id",
            key_order=["name", "value"],
            **options,
        )
        return merged.rows.collect(), merged.refused.collect()

    return run_merge


def test_updates_matched_inserts_new_and_keeps_unmatched_rows(upsert):
    target = [
        (1, "Ana", 18, "x"),
        (2, "ANA", 5, "y"),
        (7, "Bo", 2, "z"),
        (4, None, 1, "n"),
    ]
    rows, rejected = upsert(
        target, [("ana ", None, None), ("Cy", 3, None), (None, 9, None)]
    )
    assert not rejected
    assert to_multiset(rows) == to_multiset(
        [
            (1, "Ana", None, "x", "updated"),
            (2, "ANA", None, "y", "updated"),
            (7, "Bo", 2, "z", "kept"),
            (4, None, 1, "n", "kept"),
            (8, None, 9, None, "inserted"),
            (9, "Cy", 3, None, "inserted"),
        ]
    )


@pytest.mark.parametrize(
    ("insert_repeats", "ambiguous", "inserted"),
    [(False, [1, 2, 3, 4], []), (True, [1, 2], [3, 4])],
)
def test_source_rows_with_duplicate_merge_keys(
    upsert, insert_repeats, ambiguous, inserted
):
    source = [("Ana", 1, None), ("ana", 2, None), ("Bo", 3, None), ("Bo", 4, None)]
    rows, rejected = upsert(
        [(1, "Ana", 0, None)], source, insert_repeats=insert_repeats
    )
    assert to_multiset(row[1:] for row in rejected) == to_multiset(
        (value, "ambiguous") for value in ambiguous
    )
    assert to_multiset((row.value, row.action) for row in rows) == to_multiset(
        [(0, "kept"), *((value, "inserted") for value in inserted)]
    )


def test_invalid_row_does_not_make_merge_key_ambiguous(upsert):
    rows, rejected = upsert(
        [(1, "Ana", 0, None)], [("Ana", 1, "range:value"), ("Ana", 2, None)]
    )
    assert to_multiset(rows) == to_multiset([(1, "Ana", 2, None, "updated")])
    assert to_multiset(rejected) == to_multiset([("Ana", 1, "range:value")])


def test_hot_key_stays_distributed_across_partitions(spark):
    target_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k", "0 AS v"
    )
    source_df = spark.range(-1, 2).selectExpr("id AS k", "1 AS v")
    merged = merge(
        target_df, source_df, on=["k"], update=["v"], key="id", key_order=["k"]
    )
    assert to_multiset(merged.rows.groupBy("action", "v").count()) == to_multiset(
        [("updated", 1, 30_001), ("kept", 0, 59_999), ("inserted", 1, 1)]
    )
    assert merged.sharing.count() == 30_000
    assert merged.sharing.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(("race", "together"), [("id % 50", True), ("0L", False)])
def test_rows_with_same_clustering_key_share_one_file_unless_skewed(
    spark, race, together
):
    target_df = spark.range(40_000).selectExpr(
        "id", "id AS car", f"{race} AS race", "0 AS v"
    )
    source_df = target_df.where("id < 100").selectExpr("car", "race", "1 AS v")
    merge_keys = ["car", "race"]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        merged = merge(
            target_df,
            source_df,
            on=merge_keys,
            update=["v"],
            key="id",
            key_order=merge_keys,
            cluster_by="race",
        )
    assert to_multiset(merged.rows.groupBy("action", "v").count()) == to_multiset(
        [("updated", 1, 100), ("kept", 0, 39_900)]
    )
    files_df = merged.existing.where("race = 0").select(F.input_file_name()).distinct()
    assert (files_df.count() == 1) == together


def test_initial_load_shuffles_rows_only_to_assign_surrogate_keys(
    frame, parquet_writes
):
    source = [
        ("Bo", 3, None),
        ("bo ", 4, None),
        ("Ana", 1, "range:value"),
        ("Ana", 2, None),
    ]
    merged = merge(
        frame("id long, name string, value int", []),
        frame("name string, value int, reason string", source),
        on=[name_key("name")],
        update=["value"],
        key="id",
        key_order=["value"],
        used_keys=frame("id long", [(7,)]),
        insert_repeats=True,
    )
    duplicate_key_rows = [(9, "Bo", 3, "inserted"), (10, "bo ", 4, "inserted")]
    assert to_multiset(merged.rows) == to_multiset(
        [(8, "Ana", 2, "inserted"), *duplicate_key_rows]
    )
    assert to_multiset(merged.sharing) == to_multiset(duplicate_key_rows)
    assert to_multiset(merged.refused) == to_multiset([("Ana", 1, "range:value")])
    assert (
        sum(count_shuffled_rows(written_df, "value") for written_df in parquet_writes)
        == 3
    )


NAMED_VALUES = st.lists(
    st.tuples(st.sampled_from("aAbcde"), st.none() | st.integers(0, 3))
)


@settings(max_examples=4)
@given(NAMED_VALUES, NAMED_VALUES)
def test_merge_is_idempotent(upsert, existing_rows, incoming_rows):
    source = [(*row, None) for row in incoming_rows]
    first_result, _ = upsert(
        [(key, *row, None) for key, row in enumerate(existing_rows)], source
    )
    second_result, _ = upsert([row[:-1] for row in first_result], source)
    assert to_multiset(row[:-1] for row in second_result) == to_multiset(
        row[:-1] for row in first_result
    )
