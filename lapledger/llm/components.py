"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from lapledger.llm.tasks import Batches, Columns, map_batches
from lapledger.operators.graph import connected_components

# Number of edges a task buffers at once, about 100 MB including working arrays.
LINKS_PER_TASK = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the lowest id it is connected to.

    ``links`` is a materialised edge list with two id columns. Each task first contracts its edges
    into star graphs, which saves most iterations of the distributed algorithm. The lowest node of
    each component is omitted from the result.
    """
    num_partitions = links.count() // LINKS_PER_TASK + 1
    return connected_components(
        map_batches(links.coalesce(num_partitions), _contract_edges, "a long, b long")
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array ``roots``, mapping each index to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        if sum(map(len, edge_buffer)) >= LINKS_PER_TASK:
            yield _to_star_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _to_star_edges(links: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, endpoints[0::2], endpoints[1::2])
    return nodes, nodes[roots]
