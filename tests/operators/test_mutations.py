from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lapledger.operators import evolution, mutations
from lapledger.operators.combine import join_summary
from lapledger.session import session_settings
from tests.support import to_multiset, get_physical_plan


def test_insert_matches_columns_by_name_or_position(frame):
    target_df = frame("a long, b string", [(1, "x")])
    source_df = frame("b int, c int", [(2, 3)])
    assert to_multiset(mutations.insert_rows(target_df, source_df)) == to_multiset(
        [(1, "x"), (None, "2")]
    )
    assert to_multiset(
        mutations.insert_rows(target_df, source_df, by_position=True)
    ) == to_multiset([(1, "x"), (2, "3")])


def test_update_evaluates_assignments_against_original_values(frame):
    df = frame("a short, b short", [(1, 2), (5, 6), (None, 7)])
    swapped_df = mutations.update_where(
        df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a") + 0}
    )
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (5, 6), (None, 7)])
    assert swapped_df.dtypes == df.dtypes


def test_delete_keeps_rows_when_condition_is_null(frame):
    df = frame("a int", [(1,), (2,), (None,)])
    assert to_multiset(
        df.where(mutations.survives_delete(F.col("a") == 1))
    ) == to_multiset([(2,), (None,)])


def test_update_from_copies_null_values_but_does_not_match_null_keys(frame):
    target_df = frame("k int, v int", [(1, 10), (2, 20), (None, 30)])
    source_df = frame("k int, v int", [(1, None), (None, 99), (5, 1), (5, 2)])
    updated_df = mutations.update_from(target_df, source_df, ["k"], ["v"])
    assert to_multiset(updated_df) == to_multiset([(1, None), (2, 20), (None, 30)])


@pytest.mark.parametrize(("keep_unmapped", "unmapped"), [(False, None), (True, 9)])
def test_overlapping_keys_are_remapped_once(frame, keep_unmapped, unmapped):
    df = frame("k int", [(1,), (2,), (3,), (9,)])
    mapping_df = frame("old int, new int", [(1, 2), (2, 3), (3, None)])
    remapped_df = mutations.remap_key(
        df, "k", mapping_df, keep_unmapped=keep_unmapped, found="found"
    )
    assert to_multiset(remapped_df) == to_multiset(
        [(2, True), (3, True), (None, True), (unmapped, False)]
    )


def test_remap_key_raises_on_ambiguous_mapping(frame):
    mapping_df = frame("old int, new int", [(1, 2), (1, 3)])
    with pytest.raises(Exception, match="Several source rows match on k"):
        mutations.remap_key(frame("k int", [(1,)]), "k", mapping_df).collect()


def test_join_summary_allows_aqe_skew_join_optimization(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS k", "id"
    )
    summary_df = df.groupBy("k").count()
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        summary_join_df = join_summary(df, summary_df, ["k"])
        plain_join_df = df.join(summary_df, "k", "left")
        assert to_multiset(summary_join_df) == to_multiset(plain_join_df)
        assert "skew=true" in get_physical_plan(summary_join_df)
        assert "skew=true" not in get_physical_plan(plain_join_df)


def test_schema_evolution(frame):
    initial_schema = StructType.fromDDL("id long NOT NULL, car short NOT NULL, old int")
    schema = evolution.add_columns(
        initial_schema, StructType.fromDDL("id int, laps short NOT NULL")
    )
    schema = evolution.retype_columns(
        evolution.allow_nulls(schema, ["car"]), {"car": StringType()}
    )
    schema = evolution.drop_columns(schema, ["old"])
    assert schema == StructType.fromDDL("id long NOT NULL, car string, laps short")
    assert to_multiset(
        evolution.conform_to_schema(frame(initial_schema, [(1, 200, 5)]), schema)
    ) == to_multiset([(1, "200", None)])
    with pytest.raises(ValueError, match="old"):
        evolution.drop_columns(schema, ["old"])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_remap_key_distributes_hot_key_across_partitions(spark, hot_key):
    row_count = 24_000
    df = spark.range(row_count).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS k", "1 AS v"
    )
    mapping_df = spark.range(0, row_count, 7).selectExpr("id", "id + 1 AS new")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        remapped_df = mutations.remap_key(
            df, "k", mapping_df, keep_unmapped=True, spread_by="id"
        )
        rows_with_partition_id = remapped_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
    assert remapped_df.columns == df.columns
    assert (
        max(to_multiset([row.task] for row in rows_with_partition_id).values())
        < row_count / 3
    )
    assert to_multiset(row[:3] for row in rows_with_partition_id) == to_multiset(
        (i, k + 1 if k is not None and k % 7 == 0 else k, v) for i, k, v in df.collect()
    )


def test_salted_remap_raises_only_when_duplicate_key_is_referenced(frame):
    mapping_df = frame("old int, new int", [(1, 5), (1, 6), (2, 7), (None, 8)])

    def remap_keys(*keys):
        df = frame("id int, k int", list(enumerate(keys)))
        return to_multiset(mutations.remap_key(df, "k", mapping_df, spread_by="id"))

    assert remap_keys(2, 3, None) == to_multiset([(0, 7), (1, None), (2, None)])
    with pytest.raises(Exception, match="Several source rows"):
        remap_keys(1)
