from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from lapledger.llm import components
from lapledger.llm.jaccard import JaccardJoin
from lapledger.llm.queries import group_near_copies
from lapledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    connected_component_ids,
    random_text,
)
from tests.support import CLUSTER_LIKE_CONF, to_multiset, read_rows


def brute_force(texts, shingle_words, threshold):
    """Return the expected ``groups`` rows and the shared shingle count of each matching pair."""
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = {
            words[i : i + shingle_words]
            for i in range(max(len(words) - shingle_words + 1, 1))
        } - {()}
    edges = {}
    min_similarity = Fraction(str(threshold))
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if 2 * min(len(left), len(right)) >= max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and overlap >= min_similarity * (
                len(left) + len(right) - overlap
            ):
                edges[a, b] = overlap
    component_ids = connected_component_ids(shingle_sets, edges)
    return [
        (i, len(shingles), component_ids[i]) for i, shingles in shingle_sets.items()
    ], edges


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(1, 0.5, 1), (2, 0.8, 7), (4, 0.85, 4)]
)
def test_groups_and_pairs_match_brute_force(
    spark, documents, width, threshold, fragments
):
    variants = [
        apply_random_edits(random_text(i % 6, 20 + 25 * (i % 6), 200), i, i % 7)
        for i in range(240)
    ]
    texts = dict(enumerate(variants + EDGE_CASE_TEXTS * 2, -20))
    groups, edges = brute_force(texts, width, threshold)
    with session_settings(spark, CLUSTER_LIKE_CONF if width == 2 else {}):
        join = JaccardJoin.of(
            documents(texts),
            shingle_words=width,
            threshold=threshold,
            fragments=fragments,
        )
        assert to_multiset(join.groups()) == to_multiset(groups)
        set_ids = {row.set_id for row in join.members.collect()}
        expected = [
            (*pair, overlap)
            for pair, overlap in edges.items()
            if set_ids.issuperset(pair)
        ]
        assert to_multiset(join.pairs().drop("similarity")) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(20)]
    texts = {1: " ".join(words), 2: " ".join(words[:17]), 3: " ".join(words[4:])}
    join = JaccardJoin.of(documents(texts), shingle_words=1, threshold=0.85)
    assert to_multiset(join.groups()) == to_multiset(
        [(1, 20, 1), (2, 17, 1), (3, 16, 3)]
    )


def test_handles_long_texts_and_duplicate_ids(documents):
    long_text = random_text(1, 200_000)
    texts = {
        1: long_text,
        2: apply_random_edits(long_text, 2, 500),
        3: f"{long_text[:600_000]} {random_text(3, 90_000)}",
        4: "b",
    }
    rows = [*texts.items(), (1, long_text), (4, "a"), (None, long_text)]
    assert to_multiset(JaccardJoin.of(documents(rows)).groups()) == to_multiset(
        brute_force(texts, 5, 0.8)[0]
    )


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    documents, monkeypatch
):
    texts = {i: f"{random_text(1, 150)} own{i}" for i in range(1000)}
    texts |= {
        i: f"{random_text(2, 60)} {random_text(i, 10)}" for i in range(1000, 2000)
    }
    # These variants are all similar to the same base text, but rarely to each other.
    for i in range(2000, 2600):
        words = random_text(3, 300).split()
        for position in Random(i).sample(range(5, 295, 5), 6):
            words[position] = f"own{i}"
        texts[i] = " ".join(words)
    candidate_counts = []
    original_count_overlaps = JaccardJoin._count_overlaps

    def spy_count_overlaps(join, candidates_df):
        candidate_counts.append(
            candidates_df.select("set_id", "other_id").distinct().count()
        )
        return original_count_overlaps(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_count_overlaps", spy_count_overlaps)
    result_df = JaccardJoin.of(documents(texts)).groups().drop("n_shingles")
    variant_groups, _ = brute_force({i: texts[i] for i in range(2000, 2600)}, 5, 0.8)
    expected = [(i, i if i >= 1000 else 0) for i in range(2000)] + [
        row[::2] for row in variant_groups
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert sum(candidate_counts) <= 3 * len(texts)


def test_connected_components_merge_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    edges_df = frame("a long, b long", [(i, i + 2) for i in range(40)]).repartition(5)
    assert to_multiset(components.components(edges_df)) == to_multiset(
        (i, i % 2) for i in range(2, 42)
    )


def test_empty_input(documents):
    assert JaccardJoin.of(documents({})).groups().collect() == []


def test_query_matches_brute_force(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_corpus, "documents")
    }
    assert to_multiset(group_near_copies(spark, sample_corpus)) == to_multiset(
        brute_force(texts, 4, 0.85)[0]
    )
