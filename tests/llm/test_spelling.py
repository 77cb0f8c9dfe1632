from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lapledger.llm.queries import group_spellings
from lapledger.llm.spelling import (
    group_variants,
    extract_words,
    find_near_pairs,
    assign_word_blocks,
)
from lapledger.session import session_settings
from tests.llm.corpora import spelling_groups
from tests.support import CLUSTER_LIKE_CONF, to_multiset, records

SCHEMA = "word string, n long"


@pytest.mark.parametrize("block_words", [3, 2048])
def test_variant_groups_match_brute_force(spark, cluttered, block_words):
    rng = Random(block_words)
    words = (
        "".join(rng.choices("abé😀\x00", k=rng.randint(1, 7))) for _ in range(3000)
    )
    counts = {word: rng.choice([1, 2, 3, 4, 8, 8, 50, 100]) for word in words}
    small_batch_conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_settings(spark, small_batch_conf):
        actual = to_multiset(
            group_variants(cluttered(SCHEMA, counts.items()), block_words=block_words)
        )
    assert actual == to_multiset(spelling_groups(counts))


def test_variants_ties_and_roots_match_hand_computed_values(cluttered):
    long_word = "xy" * 50_000
    rows = [
        *[
            ("house", 30),
            ("house", 10),
            ("mouse", 40),
            ("louse", 20),
            ("lose", 10),
            ("hoarse", 21),
        ],
        *[
            ("huose", None),
            (None, 5),
            ("", 5),
            (long_word, 1),
            (f"{long_word}z", 2),
            (f"yx{long_word[2:]}", 9),
        ],
    ]
    assert to_multiset(group_variants(cluttered(SCHEMA, rows))) == to_multiset(
        [
            ("house", None, "house", 40, 2, None),
            ("mouse", None, "mouse", 40, 2, None),
            ("louse", "house", "house", 20, 3, 40),
            ("lose", "louse", "house", 10, 1, 20),
            ("hoarse", None, "hoarse", 21, 0, None),
            ("huose", None, "huose", 0, 0, None),
            (long_word, f"{long_word}z", f"{long_word}z", 1, 1, 2),
            (f"{long_word}z", None, f"{long_word}z", 2, 1, None),
            (f"yx{long_word[2:]}", None, f"yx{long_word[2:]}", 9, 0, None),
        ]
    )


def test_words_with_long_common_prefix_are_split_into_small_blocks(frame):
    words_df = frame(SCHEMA, [(f"internationalis{i:04d}", 1) for i in range(3000)])
    block_sizes_df = assign_word_blocks(words_df, 100).groupBy("block").count()
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 100
    assert find_near_pairs(words_df, 100).count() == 3000 * (2 + 9 + 9 + 9) // 2


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(documents):
    docs_df = documents(
        [(1, "ÉCOLE d'été2x"), (None, "Żal"), (2, None), (3, ""), (3, "a"), (3, "a")]
    )
    word_counts = Counter(row.word for row in extract_words(docs_df).collect())
    assert word_counts == Counter(["École", "d", "été", "x", "al", "a", "a"])


def test_excludes_rare_and_short_words(spark, corpus_folder):
    text = "Colour " * 6 + "color " * 3 + "colours " * 2 + "colo " * 9
    folder = corpus_folder(documents=records("doc_id text", (1, text), (2, None)))
    assert to_multiset(group_spellings(spark, folder)) == to_multiset(
        [("colour", None, "colour", 6, 1, None), ("color", "colour", "colour", 3, 1, 6)]
    )
    assert group_spellings(spark, corpus_folder()).collect() == []
