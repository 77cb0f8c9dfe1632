from __future__ import annotations

import random
from itertools import pairwise

import pytest

from lapledger.operators import graph, salting
from lapledger.operators.membership import Membership
from lapledger.operators.ratings import rate_members
from lapledger.session import session_settings
from tests import brute_force
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_physical_plan


def test_resolves_long_chains_cycles_and_dangling_references(frame):
    chain = [(0, None), *((n, n - 1) for n in range(1, 70))]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    dangling_chain = [(200, 999), (201, 200), (202, 201)]
    df = frame("id long, link long", chain + cycles + dangling_chain)
    assert to_multiset(graph.resolve_chains(df, "id", "link")) == to_multiset(
        [
            (0, 0, 0, "survivor"),
            *((n, 0, n, "merged") for n in range(1, 70)),
            *((n, None, None, "loop") for n, _ in cycles),
            *((n, None, None, "dangling") for n, _ in dangling_chain),
        ]
    )


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 160)),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)),
        (400, 400),
    ]
    neighbours = brute_force.neighbours_of(edges)
    root_by_node = {
        node: min(brute_force.distances([node], neighbours))
        for node in list(neighbours)
    }
    components_df = graph.connected_components(frame("a long, b long", edges))
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in root_by_node.items() if node != root
    )


@pytest.mark.parametrize("hub", [1, 20_000], ids=["parent_of_all", "child_of_all"])
def test_edges_of_high_degree_node_are_salted(spark, frame, monkeypatch, hub):
    plans, materialize = [], graph.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    leaves = range(2, 10 * salting.SMALL_KEY_ROWS)
    hub_edges_df = spark.range(leaves.start, leaves.stop).selectExpr("id", f"{hub}L")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        components_df = graph.connected_components(
            hub_edges_df.union(frame("a long, b long", [(hub, 0)]))
        )
    assert to_multiset(components_df) == to_multiset(
        (node, 0) for node in (*leaves, hub)
    )
    assert any("_salt" in plan for plan in plans)


def _entries():
    """Return a long chain of pairs plus overlapping groups of varied sizes with many tied ranks."""
    rng = random.Random(2)
    groups = [*pairwise(range(14)), [90], [91, 92]]
    groups += [
        rng.sample(range(13, 60), size) for size in (2, 2, 3, 3, 4, 4, 5, 9, 20, 21)
    ]
    ranked_entries = [
        (g, m, rng.randint(1, 6)) for g, members in enumerate(groups) for m in members
    ]
    return [*ranked_entries, *((99, member, 1) for member in range(70, 80))]


@pytest.fixture(scope="module", params=[100, 4], ids=["all_small", "some_large"])
def membership(request, frame):
    df = frame("g long, member long, place int", _entries())
    return Membership.of(df, ["g"], "member", pairwise_members=request.param)


def test_neighbours_and_distances_are_independent_of_pairwise_threshold(
    membership, frame
):
    entries = _entries()
    neighbours = brute_force.neighbours_of(
        brute_force.pairs_within_groups(e[:2] for e in entries)
    )
    counts = {member: len(neighbours[member]) for _, member, _ in entries}
    assert to_multiset(membership.count_neighbours("n")) == to_multiset(counts.items())
    distances_df = graph.shortest_distances(
        frame("member long", [(0,), (0,), (3,)]), membership.neighbours
    )
    assert to_multiset(distances_df) == to_multiset(
        brute_force.distances([0, 3], neighbours).items()
    )


def test_ratings_match_brute_force_for_small_and_large_groups(frame):
    entries = [*_entries(), *((500, member, member % 150) for member in range(200))]
    expected = sorted(brute_force.strength_ratings(entries, iterations=20))
    df = frame("g long, member long, place int", entries)
    actual = sorted(
        map(tuple, rate_members(df, ["g"], "member", "place", 20).collect())
    )
    assert actual == [pytest.approx(row, rel=1e-13) for row in expected]


def test_ratings_are_not_broadcast_in_any_iteration(frame, parquet_writes):
    df = frame(
        "g int, member int, place int", [(1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 3, 2)]
    )
    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        assert rate_members(df, ["g"], "member", "place", 2).count() == 3
        plans = [
            get_physical_plan(written_df)
            for written_df in parquet_writes
            if "rating" in written_df.columns
        ]
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)
