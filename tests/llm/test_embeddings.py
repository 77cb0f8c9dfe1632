from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import inf, isfinite, nan

import numpy as np
import pytest

from lapledger.llm.embeddings import QuantisedTile, link_similar_vectors
from lapledger.llm.queries import link_near_embeddings
from tests.llm.corpora import connected_component_ids
from tests.support import to_multiset, read_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors):
    unit_vectors = {
        i: np.array(v) / np.linalg.norm(v)
        for i, v in vectors.items()
        if v and all(x is not None and isfinite(x) for x in v) and any(v)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [(a, b) for (a, u), (b, v) in pairs if len(u) == len(v) and u @ v >= 0.95]
    degrees = Counter(i for edge in edges for i in edge)
    component_ids = connected_component_ids(vectors, edges)
    return [(i, degrees[i], component_ids[i], component_ids[i] == i) for i in vectors]


def vectors_near_threshold(num_rows, dim):
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(5, dim))
    return centroids[rng.integers(5, size=num_rows)] + 0.23 * rng.normal(
        size=(num_rows, dim)
    )


@pytest.mark.parametrize("length", [2, 64, 1500])
def test_candidates_have_full_recall_and_exclude_dissimilar_pairs(length):
    matrix = vectors_near_threshold(300, length)
    matrix[::7, 0] *= 20
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors[:150] @ unit_vectors[150:].T
    left, right = (
        QuantisedTile.of(half, np.arange(150)) for half in (matrix[:150], matrix[150:])
    )
    candidate_mask = np.zeros(cosines.shape, bool)
    candidate_mask[left.candidates(right, 0.95)] = True
    assert left.codes.dtype == np.int8
    assert (cosines >= 0.95).any() and candidate_mask[cosines >= 0.95].all()
    assert cosines[candidate_mask].min() > 0.7


@pytest.mark.parametrize(("rows", "block_values"), [(300, 150), (1100, 1 << 19)])
def test_matches_brute_force(cluttered, rows, block_values):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 2.0],
        [2.0, 4.0],
        [3.0],
    ]
    base_vectors = vectors_near_threshold(rows, 16).tolist()
    vectors = dict(
        enumerate(base_vectors + edge_cases * 2 + [base_vectors[0]] * 100, -5)
    )
    df = cluttered(SCHEMA, [*vectors.items(), (0, vectors[0]), (None, base_vectors[1])])
    assert to_multiset(
        link_similar_vectors(df, block_values=block_values)
    ) == to_multiset(brute_force(vectors))


def test_extreme_values_do_not_overflow_or_underflow(cluttered):
    df = cluttered(
        SCHEMA, [(1, [1e300, 2e300]), (2, [1e-300, 2e-300]), (3, [-1e300, 1.0])]
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert to_multiset(link_similar_vectors(df)) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(cluttered):
    df = cluttered(SCHEMA, [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.0 - 1e-12])])
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert to_multiset(link_similar_vectors(df, threshold=0.8)) == to_multiset(expected)


def test_empty_input(cluttered):
    assert link_similar_vectors(cluttered(SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, sample_corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_corpus, "embeddings")
    }
    assert to_multiset(link_near_embeddings(spark, sample_corpus)) == to_multiset(
        brute_force(vectors)
    )
