"""Graph algorithms: chain resolution, connected components and shortest distances.

Every iteration is materialized to a scratch table. This truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.operators.salting import join_summary_salted, sample_keys, look_up
from lapledger.sources.scratch import materialize

# Number of joins a traversal performs between materializations.
HOPS_PER_PASS = 4


def resolve_chains(rows: DataFrame, key: str, link_col: str) -> DataFrame:
    """Follow ``link_col`` from each row to its survivor, the row whose link is null.

    Returns ``key``, ``survivor_id``, ``hops`` and a ``status`` of 'survivor', 'merged',
    'dangling' (the chain reaches a missing key) or 'loop'. Uses pointer jumping, so the number
    of iterations is logarithmic in the length of the longest chain.
    """
    links = rows.where(f"{link_col} IS NOT NULL").selectExpr(
        f"{key} AS node", f"{link_col} AS target"
    )
    targets = rows.selectExpr(
        f"{key} AS target", f"if({link_col} IS NULL, 'merged', 'open') AS found"
    )
    chains = materialize(
        links.join(targets, "target", "left").selectExpr(
            "node", "target", "1L AS hops", "nvl(found, 'dangling') AS status"
        )
    )
    # Every open acyclic chain runs through one that resolves in the next iteration. Once an
    # iteration resolves nothing, only cycles remain.
    prev_open_count = None
    while (open_count := chains.where("status = 'open'").count()) not in (
        0,
        prev_open_count,
    ):
        chains = materialize(_jump_pointers(chains))
        prev_open_count = open_count

    resolved = chains.selectExpr(
        f"node AS {key}",
        "if(status = 'merged', target, NULL) AS survivor_id",
        "int(if(status = 'merged', hops, NULL)) AS hops",
        "if(status = 'open', 'loop', status) AS status",
    )
    survivors = rows.where(f"{link_col} IS NULL").selectExpr(
        key, f"{key} AS survivor_id", "0 AS hops", "'survivor' AS status"
    )
    return resolved.unionByName(survivors)


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Repeatedly extend each open chain with the chain that starts at its current target."""
    successors = chains.toDF("via", "far_target", "far_hops", "far_status")
    for _ in range(HOPS_PER_PASS):
        chains = chains.join(
            successors, F.expr("target = via AND status = 'open'"), "left"
        ).selectExpr(
            "node",
            "nvl(far_target, target) AS target",
            "hops + nvl(far_hops, 0) AS hops",
            "if(far_target = node, 'loop', nvl(far_status, status)) AS status",
        )
    return chains


def find_reachable_nodes(start: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ids in ``start``, which must be distinct, and all ids reachable from them.

    ``links`` holds (id, target) pairs, one per id. Each iteration doubles the distance covered.
    Traversal stops at cycles and at links to missing ids.
    """
    (node_col,) = start.columns
    pointers = links.toDF(node_col, "_target").dropna()
    visited = materialize(start)
    while True:
        targets = (
            pointers.join(visited, node_col, "left_semi")
            .selectExpr(f"_target AS {node_col}")
            .distinct()
        )
        new_nodes = materialize(targets.join(visited, node_col, "left_anti"))
        if new_nodes.isEmpty():
            return visited
        visited = visited.union(new_nodes)
        successors = pointers.toDF("_via", "_target")
        doubled = look_up(
            pointers.toDF(node_col, "_via"), successors, "_via", spread_by=node_col
        )
        pointers = materialize(doubled.select(node_col, "_target"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the minimum node id in its component.

    Returns ``node`` and ``component``, omitting the minimum node itself. Implements the
    alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). It converges in few iterations and never collects a component or an adjacency list:
    the edges of a high-degree node are salted across many tasks.
    """
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    links = materialize(oriented.where("node != parent").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links), sample_keys(links)))
    return links.selectExpr("node", "parent AS component")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, keeping the old parent as ``former``."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return join_summary_salted(
        links, grandparents, ["parent"], spread_by="node"
    ).selectExpr("node", "nvl(lowest, parent) AS parent", "parent AS former")


def _small_star(links: DataFrame, sample: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    min_parents = _min_parents(links)
    return (
        join_summary_salted(
            links, min_parents, ["node"], "inner", spread_by="former", sample=sample
        )
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def shortest_distances(
    start: DataFrame, neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each reachable node with its ``distance`` in hops from the nearest start node.

    Runs a breadth-first search. ``start`` has a single id column. ``neighbours`` maps such a
    DataFrame to the adjacent ids and may return duplicates. The graph must be undirected.
    """
    (node_col,) = start.columns
    batches = [materialize(start.distinct().selectExpr(node_col, "0 AS distance"))]
    depth = 0
    while not (
        frontier := batches[-1].where(f"distance = {depth}").select(node_col)
    ).isEmpty():
        # Only nodes from the last two batches can be revisited from the frontier.
        visited = batches[-2:]
        for distance in range(depth + 1, depth + HOPS_PER_PASS + 1):
            frontier = neighbours(frontier).distinct()
            visited.append(frontier.selectExpr(node_col, f"{distance} AS distance"))
        min_distances = (
            union_all(visited)
            .groupBy(node_col)
            .agg(F.expr("min(distance) AS distance"))
        )
        batches.append(materialize(min_distances.where(f"distance > {depth}")))
        depth += HOPS_PER_PASS
    return union_all(batches)
