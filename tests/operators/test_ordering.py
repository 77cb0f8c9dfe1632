from __future__ import annotations

import statistics

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.operators import keys, ordering
from lapledger.operators.ordering import OrderedGroups
from tests.support import to_multiset

GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 2, 2, 3]), st.none() | st.integers(-5, 5)),
    max_size=40,
)
HOT_GROUPS = [None, "NOT g <=> 3", "true"]
ONE_HOT_GROUP = [
    (1, 4),
    *((2, None if 8 < i < 30 else i % 7) for i in range(40)),
    (None, 1),
]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_input_partitioning(spark, partitions):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS value").repartition(partitions)
    numbered_df = ordering.number_rows(df, [F.desc("value")], "n", first=10, step=5)
    assert to_multiset(numbered_df) == to_multiset(
        (999 - i, 10 + 5 * i) for i in range(1000)
    )


def test_surrogate_keys_start_after_max_existing_key(frame):
    new_df = frame("name string", [("b",), ("a",)])
    for existing_keys, first_key in (([(3,), (40,)], 41), ([], 1)):
        keyed_df = keys.assign_surrogate_keys(
            new_df, "id", ["name"], after=frame("id long", existing_keys)
        )
        assert to_multiset(keyed_df) == to_multiset(
            [("a", first_key), ("b", first_key + 1)]
        )


@pytest.mark.parametrize("hot", HOT_GROUPS)
@given(GROUPED_VALUES)
@example(ONE_HOT_GROUP)
def test_running_values_match_brute_force(frame, hot, pairs):
    rows = [(group, position, value) for position, (group, value) in enumerate(pairs)]
    df = frame("g int, place int, v int", rows)
    actual = OrderedGroups.of(
        df, ["g"], ["place"], hot=hot and F.expr(hot)
    ).with_running(
        before=ordering.sum_before("v"),
        after=ordering.sum_after("v"),
        highest=ordering.max_before("v"),
        previous=ordering.previous_row("v"),
        following=ordering.next_row("v"),
    )

    def aggregate_non_null(agg_func, values):
        non_null_values = [value for value in values if value is not None]
        return agg_func(non_null_values) if non_null_values else None

    expected = []
    for group, position, value in rows:
        preceding = [v for g, p, v in rows if g == group and p < position]
        following = [v for g, p, v in rows if g == group and p > position]
        aggregates = (
            aggregate_non_null(sum, preceding),
            aggregate_non_null(sum, following),
            aggregate_non_null(max, preceding),
        )
        adjacent_rows = (tuple(preceding[-1:]) or None, tuple(following[:1]) or None)
        expected.append((group, position, value, *aggregates, *adjacent_rows))
    assert to_multiset(actual.rows) == to_multiset(expected)


def test_running_values_carry_across_slices_emptied_by_filter(spark):
    df = spark.range(500).selectExpr("1 AS g", "id")
    groups = OrderedGroups.of(df, ["g"], ["id"], hot=F.lit(True))
    endpoints = groups.where("id IN (0, 499)").with_running(
        following=ordering.next_row("id")
    )
    assert to_multiset(endpoints.rows) == to_multiset([(1, 0, (499,)), (1, 499, None)])


def test_hot_group_is_distributed_across_partitions(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS g", "id")
    assert ordering.hot_group_condition(df, "id") is None
    assert ordering.hot_group_condition(df.limit(300), "g") is None
    hot_condition = ordering.hot_group_condition(df, "g")
    assert df.where(hot_condition).count() == 30_000

    groups = OrderedGroups.of(df, ["g"], ["id"], hot=hot_condition).where("g = 0")
    running_count_df = groups.with_running(before=ordering.sum_before("1")).rows
    partition_counts = (
        running_count_df.groupBy(F.spark_partition_id())
        .agg(F.count("before"))
        .collect()
    )
    assert (
        len(partition_counts) > 1 and sum(row[1] for row in partition_counts) == 29_999
    )


@pytest.mark.parametrize("hot", HOT_GROUPS)
@given(GROUPED_VALUES)
@example(ONE_HOT_GROUP)
def test_exact_median(frame, hot, pairs):
    df = frame("g int, v int", pairs)
    medians_df = ordering.exact_median(df, ["g"], "v", "m", hot=hot and F.expr(hot))
    non_null_pairs = [(group, value) for group, value in pairs if value is not None]
    expected = {
        group: statistics.median(v for g, v in non_null_pairs if g == group)
        for group, _ in non_null_pairs
    }
    assert dict(medians_df.collect()) == expected


def test_ties_share_a_rank_and_leave_a_gap(frame):
    expected = [
        (1, 30, 0, 1),
        (1, 20, 1, 2),
        (1, 20, 1, 2),
        (1, 20, 0, 4),
        (2, 0, 0, 1),
    ]
    df = frame("year int, points int, wins int", [row[:3] for row in expected])
    assert to_multiset(
        ordering.rank_by_score(df, ["year"], ["points", "wins"], "rank")
    ) == to_multiset(expected)


def test_long_runs_of_equal_values_are_numbered_in_chunks(frame, monkeypatch):
    monkeypatch.setattr(keys, "RUN_LENGTH", 3)
    df = frame("sheet int, points short", [(1, 5)] * 7 + [(1, 9), (2, 5)])
    expected = [(1, 1, 9), *((1, place, 5) for place in range(2, 9)), (2, 1, 5)]
    assert to_multiset(
        keys.number_by_value(df, "sheet", "points", "place")
    ) == to_multiset(expected)


def test_find_new_names_skips_placeholders_and_known_names(frame):
    raw_names = ["red ", "Red", " Red", "NULL ", "", "  ", None, "Blue", "Blüe"]
    new_names_df = keys.find_new_names(
        frame("name string", zip(raw_names)),
        "name",
        known=frame("name string", [("BLUE ",)]),
        placeholders=["Null", ""],
    )
    assert to_multiset(new_names_df) == to_multiset(zip(["Red", " Red", "Blüe"]))
