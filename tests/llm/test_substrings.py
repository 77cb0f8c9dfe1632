from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import substrings
from lapledger.llm.queries import remove_repeated_passages
from lapledger.llm.substrings import find_long_factors, remove_repeated_substrings
from lapledger.llm.words import Words
from lapledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_equivalent_sql,
    random_text,
    split_words,
)
from tests.support import CLUSTER_LIKE_CONF, to_multiset


def duplicate_positions(tokenised_texts, window):
    """Yield, for each word list in order, the positions covered by a previously seen window."""
    seen = set()
    for words in tokenised_texts:
        positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                positions.update(range(start, start + window))
            seen.add(ngram)
        yield positions


def assert_matches_brute_force(result_df, texts, window):
    doc_ids = sorted(texts)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert sorted(rows_by_id) == doc_ids
    tokenised_texts = [split_words(texts[doc_id]) for doc_id in doc_ids]
    for doc_id, words, removed in zip(
        doc_ids,
        tokenised_texts,
        duplicate_positions(tokenised_texts, window),
        strict=True,
    ):
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        expected_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        assert rows_by_id[doc_id] == (
            doc_id,
            len(words),
            len(removed),
            [(r[0], r[-1] + 1) for r in runs],
            expected_text,
        )


WORDS = st.lists(st.sampled_from("ab"), min_size=4, max_size=30)


@settings(max_examples=500)
@given(WORDS, st.lists(WORDS, max_size=3))
def test_factors_cover_exactly_the_repeated_windows(target, references):
    *_, expected = duplicate_positions([*references, target], 4)
    assert {
        p for span in find_long_factors(target, references, 4) for p in range(*span)
    } == expected


def test_finds_longest_factor_and_repeat_overlapping_its_end():
    references = [list("abcx"), list("abcde"), list("def")]
    assert list(find_long_factors(list("abcdefg"), references, 3)) == [(0, 5), (3, 6)]


@pytest.mark.parametrize(("window", "block_windows"), [(2, 1), (7, 5), (8, 256)])
def test_matches_brute_force_on_a_tiny_vocabulary(
    spark, documents, window, block_windows
):
    rng = Random(window)
    texts = (
        [random_text(i, rng.randrange(80), 3) for i in range(60)]
        + EDGE_CASE_TEXTS
        + ["x " * 9]
    )
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    with session_settings(spark, CLUSTER_LIKE_CONF if window == 7 else {}):
        result_df = remove_repeated_substrings(
            documents(texts), window=window, block_windows=block_windows
        )
        assert_matches_brute_force(result_df, texts, window)


def test_handles_long_texts_frequent_passages_and_duplicate_rows(documents):
    long_text = random_text(1, 250_000)
    passage = random_text(2, 60)
    texts = {
        i: f"{random_text(i, 30)}\n{passage}\t{random_text(-i, 5)}"
        for i in range(10, 200)
    }
    texts |= {
        1: long_text,
        2: long_text[900_000:],
        3: "ho " * 50_000,
        4: " ".join(passage.split()[:19]),
    }
    rows = [*texts.items(), (3, texts[3]), (4, "a lesser text"), (None, passage)]
    assert_matches_brute_force(remove_repeated_substrings(documents(rows)), texts, 20)


def test_finds_all_repeats_despite_64_bit_hash_collisions(documents, monkeypatch):
    class CollidingWords(Words):
        def hashes(self, seed=0):
            return Words.hashes(self, seed) * bool(seed)

    monkeypatch.setattr(substrings, "Words", CollidingWords)
    texts = {i: random_text(i % 3, 40) for i in range(6)}
    assert_matches_brute_force(remove_repeated_substrings(documents(texts)), texts, 20)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents({})).collect() == []


def test_query_matches_equivalent_sql(spark, sample_corpus):
    expected = run_equivalent_sql(remove_repeated_passages, sample_corpus)
    assert to_multiset(remove_repeated_passages(spark, sample_corpus)) == to_multiset(
        expected
    )
