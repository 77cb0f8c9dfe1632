from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from lapledger.llm.mixing import mix_sources, repeat_rows
from lapledger.llm.queries import mix_documents, build_default_mix
from lapledger.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support import CLUSTER_LIKE_CONF, to_multiset, read_rows

SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_capped_targets(sizes):
    """Allocate the budget by weight, repeatedly redistributing the excess from capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_is_the_standard_mix(mix_rows, input_rows):
    assert to_multiset((r.doc_id, r.size) for r in mix_rows) == to_multiset(
        (i, len(split_words(t))) for i, _, t in input_rows
    )
    source_by_id = {i: source for i, source, _ in input_rows}
    rows_by_source = defaultdict(list)
    for row in mix_rows:
        rows_by_source[source_by_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in redistribute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, cluttered):
    rng = Random(1)
    sources = ["hot"] * 6 + ["", "B", "a", "\uffff", "😀", None]
    rows = [
        (i, rng.choice(sources), "w " * rng.choice([1, 5, 5, 90])) for i in range(400)
    ]
    rows += [(-i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [
        (500, "blank", None),
        (501, "long", "w " * 600_000),
        (None, "B", "w w"),
        *rows[:30],
    ]
    mix_rows = build_default_mix(cluttered(SCHEMA, rows)).collect()
    assert_is_the_standard_mix(mix_rows, rows)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert to_multiset(
            build_default_mix(cluttered(SCHEMA, rows[::-1]))
        ) == to_multiset(mix_rows)


def test_sampling_rates_match_reported_probabilities(cluttered, frame):
    rows = [(i, "s", "w " * (1, 3, 30)[i % 3]) for i in range(6000)] + [
        (-1, "unweighted", "w")
    ]
    mix_rows = mix_sources(
        cluttered(SCHEMA, rows), frame(WEIGHTS_SCHEMA, [("s", 1)]), budget=33 / 17
    ).collect()
    assert [row.copies for row in mix_rows if row.source == "unweighted"] == [0]
    for size, probability in ((1, 0.2), (3, 0.6), (30, 1)):
        size_group = [row for row in mix_rows if (row.source, row.size) == ("s", size)]
        assert size_group[0].probability == pytest.approx(probability, abs=1e-3)
        assert sum(row.copies - 1 for row in size_group) / len(
            size_group
        ) == pytest.approx(probability, abs=0.03)
        assert min(row.copies for row in size_group) == (2 if probability == 1 else 1)


def test_sample_is_prefix_of_documents_sorted_by_odds_ratio(cluttered, frame):
    sizes = {i: 1 + i % 7 for i in range(300)}
    docs_df = cluttered(SCHEMA, [(i, "s", "w " * size) for i, size in sizes.items()])
    mix_df = mix_sources(
        docs_df, frame(WEIGHTS_SCHEMA, [("s", 1)]), budget=1.25, seed=3
    )

    hashed_df = frame("id long, size long", sizes.items()).selectExpr(
        "id", "xxhash64(3L, id, size)"
    )
    draws = {i: hash_value % 2**64 / 2**64 for i, hash_value in hashed_df.collect()}
    target_size = sum(sizes.values()) / 4
    probabilities = {
        i: target_size * size / sum(s * s for s in sizes.values())
        for i, size in sizes.items()
    }
    ranked_ids = sorted(
        sizes,
        key=lambda i: draws[i]
        / (1 - draws[i])
        * (1 - probabilities[i])
        / probabilities[i],
    )
    prefixes = [ranked_ids[:length] for length in range(len(ranked_ids), -1, -1)]
    sampled_ids = min(
        prefixes, key=lambda prefix: abs(sum(map(sizes.get, prefix)) - target_size)
    )
    assert to_multiset(mix_df.select("doc_id", "copies")) == to_multiset(
        (i, 1 + (i in sampled_ids)) for i in sizes
    )


def test_repeat_rows_preserves_all_columns(cluttered, frame):
    docs_df = cluttered(SCHEMA, [(1, "s", "a"), (2, "s", "b"), (3, None, None)])
    mixed_df = repeat_rows(
        docs_df, frame("doc_id long, copies int", [(1, 0), (2, 2), (3, 1)])
    )
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id", "copies")) == to_multiset(
        [(2, "x"), (2, "x"), (3, "x")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text(cluttered, rows):
    assert_is_the_standard_mix(
        build_default_mix(cluttered(SCHEMA, rows)).collect(), rows
    )


def test_query_meets_source_targets(spark, sample_corpus):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_rows(sample_corpus, "documents")
    ]
    assert_is_the_standard_mix(mix_documents(spark, sample_corpus).collect(), rows)
