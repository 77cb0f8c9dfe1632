"""Test that heavily duplicated records are partially deduplicated before the shuffle."""

from __future__ import annotations

import pytest

from lapledger.operators import pruning
from lapledger.operators.duplicates import (
    collapse_duplicates,
    get_latest_versions,
    deduplicate_by_keys,
    filter_duplicate_rows,
)
from lapledger.plans.common import current_source_results
from tests.support import to_multiset, get_physical_plan, count_shuffled_rows


@pytest.mark.parametrize(
    "reduce",
    [
        lambda df: deduplicate_by_keys(df, ["k", "v"]),
        lambda df: get_latest_versions(df, "k", "v"),
    ],
)
def test_deduplicates_before_and_after_shuffle(spark, reduce):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "id % 3 AS v"
    )
    deduplicated_df = reduce(df)
    _, pre_shuffle_plan = get_physical_plan(deduplicated_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert to_multiset(deduplicated_df) == to_multiset(set(df.collect()))


def test_null_keys_are_treated_as_equal(frame):
    duplicates = [(1, 7, None), (2, 7, None), (3, None, None), (4, None, None)]
    df = frame("id int, a int, b int", [*duplicates, (5, None, 7), (6, 7, 7)])
    assert to_multiset(filter_duplicate_rows(df, ["a", "b"])) == to_multiset(duplicates)


def test_shuffles_only_duplicates_until_filter_is_saturated(spark, monkeypatch):
    df = spark.range(1200).selectExpr("id", "nullif(id % 1000, 0) AS k", "id % 7 AS v")
    expected = to_multiset(
        (i, i % 1000 or None, i % 7, 1 + i // 1000) for i in range(200, 1200)
    )
    collapsed_df = collapse_duplicates(df, ["k"], "id")
    assert (
        to_multiset(collapsed_df) == expected
        and 200 <= count_shuffled_rows(collapsed_df, "k") <= 410
    )

    monkeypatch.setattr(pruning, "FILTER_WORDS", 1)
    collapsed_df = collapse_duplicates(df, ["k"], "id")
    assert (
        to_multiset(collapsed_df) == expected
        and count_shuffled_rows(collapsed_df, "k") >= 1000
    )


def test_single_version_results_are_not_shuffled(spark):
    df = spark.range(1010).selectExpr(
        "nullif(id % 1000, 0) AS result_id", "id AS published_at"
    )
    current_df = current_source_results({"src_results": df})
    assert to_multiset(current_df) == to_multiset(
        (i % 1000 or None, i) for i in range(10, 1010)
    )
    assert 10 <= count_shuffled_rows(current_df, "published_at") <= 30
