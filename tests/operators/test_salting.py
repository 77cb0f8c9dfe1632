from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary
from lapledger.operators.salting import join_summary_salted, look_up
from lapledger.session import session_settings
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_physical_plan

ROWS = 24_000
AQE_DISABLED_SETTINGS = {**CLUSTER_LIKE_CONF, "spark.sql.adaptive.enabled": "false"}


def max_partition_rows(df):
    return max(
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count("v")).collect()
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(ROWS).selectExpr("id", f"if(id % 2 = 0, {hot_key}, id) AS key")
    summary_df = df.groupBy("key").agg(F.max("id").alias("v"))
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        assert (
            max_partition_rows(join_summary(df, summary_df, ["key"], "inner"))
            >= ROWS / 2
        )
        salted_df = join_summary_salted(
            df, summary_df, ["key"], "inner", spread_by="id"
        )
        assert max_partition_rows(salted_df) < ROWS / 4


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    df = spark.range(ROWS).selectExpr(
        "nullif(id % 5000, 0) AS id", "nullif(id % 4, 3) AS key"
    )
    summary_df = frame(
        "key int, v string", [(0, "zero"), (1, None), (None, "null"), (9, "unused")]
    )
    salted_df = join_summary_salted(
        df, summary_df, ["key"], how, spread_by="id", large_summary=True
    )
    assert salted_df.columns == ["id", "key", "v"]
    assert to_multiset(salted_df) == to_multiset(
        join_summary(df, summary_df, ["key"], how)
    )
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" in get_physical_plan(salted_df)


@pytest.mark.parametrize("size", [0, ROWS])
def test_uniform_keys_are_not_salted(spark, size):
    df = spark.range(size)
    joined_df = join_summary_salted(
        df, df.selectExpr("id", "1 AS v"), ["id"], spread_by="id"
    )
    assert "_salt" not in get_physical_plan(joined_df) and joined_df.count() == size


def test_rejects_join_types_that_would_duplicate_summary_rows(spark):
    with pytest.raises(ValueError):
        join_summary_salted(
            spark.range(1), spark.range(1), ["id"], "full", spread_by="id"
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, frame, how):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key"
    )
    lookup_df = frame(
        "name string, key long", [("a", 1), ("b", 1), ("c", 2), ("none", None)]
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = look_up(df, lookup_df, "key", how, spread_by="id")
        assert "_salt" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
