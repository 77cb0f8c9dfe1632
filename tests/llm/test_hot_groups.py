"""Test each operator with shuffle joins on a skewed corpus where one group holds a third of the rows."""

from __future__ import annotations

import numpy as np
import pytest

from lapledger.llm import sanitising
from lapledger.llm.embeddings import link_similar_vectors
from lapledger.llm.exact_dedup import find_duplicates
from lapledger.llm.jaccard import JaccardJoin
from lapledger.llm.queries import archive_pages, build_default_mix
from lapledger.llm.substrings import remove_repeated_substrings
from lapledger.llm.tables import read_table
from lapledger.operators import salting
from lapledger.session import session_settings
from tests.llm.corpora import random_text
from tests.support import CLUSTER_LIKE_CONF, to_multiset

GROUP_SIZE = 2000
COPIES, NEAR_COPIES, OTHERS = (
    range(i * GROUP_SIZE, (i + 1) * GROUP_SIZE) for i in range(3)
)
TEXTS = {
    **dict.fromkeys(COPIES, random_text(1, 30)),
    **{i: f"{random_text(2, 30)} own{i}" for i in NEAR_COPIES},
    **{i: random_text(i, 30) for i in OTHERS},
}


@pytest.fixture(autouse=True)
def some_key_is_salted(spark, monkeypatch):
    results = []
    original_pieces_by_hash = salting._pieces_by_hash

    def spy_pieces_by_hash(*args):
        results.append(original_pieces_by_hash(*args))
        return results[-1]

    monkeypatch.setattr(salting, "_pieces_by_hash", spy_pieces_by_hash)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield
    assert any(results)


@pytest.fixture
def corpus(spark, corpus_folder):
    rows = [
        {"doc_id": i, "text": text, "source": None if i in COPIES else f"s{i % 8}"}
        for i, text in TEXTS.items()
    ]
    return read_table(spark, corpus_folder(documents=rows), "documents")


def test_exact_dedup(corpus):
    expected = (
        (i, COPIES[-1], GROUP_SIZE) if i in COPIES else (i, i, 1) for i in TEXTS
    )
    assert to_multiset(
        find_duplicates(corpus).select("doc_id", "keep_id", "group_size")
    ) == to_multiset(expected)


def test_near_dedup(corpus):
    expected = ((i, i if i in OTHERS else i - i % GROUP_SIZE) for i in TEXTS)
    assert to_multiset(
        JaccardJoin.of(corpus).groups().select("doc_id", "component_id")
    ) == to_multiset(expected)


def test_substring_dedup(corpus):
    expected = ((i, 0 if i in OTHERS or i % GROUP_SIZE == 0 else 30) for i in TEXTS)
    assert to_multiset(
        remove_repeated_substrings(corpus).select("doc_id", "n_removed")
    ) == to_multiset(expected)


def test_mixing(corpus):
    mix_rows = build_default_mix(corpus).collect()
    assert sorted(row.doc_id for row in mix_rows) == list(TEXTS)
    hot_key_rows = [row for row in mix_rows if row.source is None]
    assert sum(row.taken for row in hot_key_rows) == pytest.approx(
        hot_key_rows[0].target, abs=15
    )


def test_revisit_records(spark, corpus_folder):
    pages = [{"page_id": i, "html": text.ljust(1000)} for i, text in TEXTS.items()]
    records_df = archive_pages(spark, corpus_folder(pages=pages)).select(
        "page_id", "refers_to"
    )
    assert to_multiset(records_df) == to_multiset(
        (i, COPIES[-1] if i in COPIES[:-1] else None) for i in TEXTS
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_redacts_email_in_shared_footer(
    spark, corpus_folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitising, "BROADCAST_BYTES", broadcast_bytes)
    # The name and email address are synthetic test data.
    subjects = {i: f"ticket{i // 2} case{i // 2} note{i}" for i in COPIES}
    texts = {
        **TEXTS,
        **{i: f"{subject} Quillon desk@example.org" for i, subject in subjects.items()},
    }
    rows = [{"doc_id": i, "text": text} for i, text in texts.items()]
    result_df = sanitising.sanitise(
        read_table(spark, corpus_folder(documents=rows), "documents")
    )
    expected = {
        **TEXTS,
        **{i: f"{subject} [REMOVED] [EMAIL]" for i, subject in subjects.items()},
    }
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        expected.items()
    )


def test_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(len(TEXTS), 48))
    vectors[COPIES] = vectors[0]
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    result_df = link_similar_vectors(df).select("vec_id", "n_links", "component_id")
    assert to_multiset(result_df) == to_multiset(
        (i, GROUP_SIZE - 1, 0) if i in COPIES else (i, 0, i) for i in TEXTS
    )
