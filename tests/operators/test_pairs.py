from __future__ import annotations

from pyspark.sql import functions as F

from lapledger.operators.pairs import tiled_join
from lapledger.session import session_settings
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_physical_plan


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(900).selectExpr("if(id < 600, 0, id) AS key", "id AS a")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = tiled_join(left_df, left_df.toDF("key", "b"), ["key"])
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600 * 600 + 300
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(300).selectExpr(
        "nullif(id % 3, 2) AS key", "id % 2 AS lane", "id % 70 AS a"
    )
    right_df = left_df.where("a < 60").toDF("key", "lane", "b")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = tiled_join(left_df, right_df, ["key", "lane"])
        assert "_left_band" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(
            left_df.join(right_df, ["key", "lane"])
        )


def test_tiled_join_handles_keys_with_few_or_no_matches(spark):
    large_df = spark.range(1500).selectExpr("id % 2 AS key", "id AS a")
    single_row_df = spark.range(1).selectExpr("id AS key", "id AS b")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        actual = (
            tiled_join(large_df, single_row_df, ["key"])
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        (0, a, 0) for a in range(0, 1500, 2)
    )
    assert len({row[-1] for row in actual}) > 4


def test_uniform_keys_and_null_keys_are_not_tiled(spark):
    left_df = spark.range(6000).selectExpr(
        "if(id < 2000, NULL, id div 40) AS key", "id AS a"
    )
    assert "_left_band" not in get_physical_plan(
        tiled_join(left_df, left_df.toDF("key", "b"), ["key"])
    )
    assert tiled_join(left_df, left_df.limit(0).toDF("key", "b"), ["key"]).isEmpty()
