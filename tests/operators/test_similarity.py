from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.operators import similarity
from lapledger.operators.pairs import tiled_join
from tests import brute_force
from tests.support import to_multiset


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left_df = spark.range(90).selectExpr(
        "if(id < 60, 0, nullif(id % 9, 8)) AS k", "id AS a"
    )
    right_df = spark.range(70).selectExpr(
        "if(id < 40, 0, nullif(id % 11, 8)) AS k", "id % 65 AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["k"], tile_rows=10)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "k"))
    key_partitions = joined_df.select("k", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


@given(st.sets(st.text("abд🏁 ", min_size=1, max_size=4), min_size=20, max_size=60))
@example({"a" * 300 + "b", "a" * 301, "a" * 300, "b" + "a" * 300, "ab", "ba", "é", "e"})
def test_join_within_one_edit_matches_brute_force(frame, names):
    pairs = product(names, repeat=2)
    expected = [(a, b) for a, b in pairs if a == b or brute_force.one_edit_apart(a, b)]
    names_df = frame("name string", zip(names))
    assert to_multiset(
        similarity.join_within_one_edit(names_df, names_df)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_names_matches_brute_force(frame, threshold):
    # Generate names from a three-letter alphabet so that many pairs score at or near the threshold.
    rng = random.Random(3)
    names = {"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(400)}
    trigrams = {name: brute_force.trigram_set(name) for name in names}
    expected = [
        (a, b, jaccard)
        for a, b in product(names, repeat=2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= threshold
    ]
    unrelated_names = map(str, range(2000 if threshold == 0.6 else 0))
    left_df = frame("name string", zip(names))
    right_df = frame("name string", zip([*names, *unrelated_names]))
    assert to_multiset(
        similarity.similar_names(left_df, right_df, threshold)
    ) == to_multiset(expected)


@pytest.mark.parametrize("others", [0, 20_000])
def test_trigram_pair_count_per_name_is_independent_of_table_size(frame, others):
    names_df = frame("name string", zip(["abcdefghijkl", *map(str, range(others))]))
    pairs_df = similarity.rare_trigram_pairs(names_df, 0.6).where(
        "name = 'abcdefghijkl'"
    )
    assert pairs_df.count() == 6 * 5 // 2
