"""Small synthetic corpora and reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from random import Random

import duckdb
import pyarrow as pa

from lapledger.jobs import load_equivalent_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    " one\x0b",
    "a\u00a0b c\x1cd",
    "ÉCOLE 😀",
    "éCOLE 😀",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        end = start + rng.randrange(2)
        words[start:end] = [f"e{rng.randrange(30)}"][: rng.randrange(3)]
    return " ".join(words)


def connected_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows by trying every single-character edit."""
    alphabet = {"", *(char for word in counts for char in word)}
    neighbours, corrections = {}, {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        neighbours[word] = {
            a + c + b for a, b in splits for c in alphabet if a + c + b in counts
        } - {word}
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 2 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def run_equivalent_sql(query: Callable, folder: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(load_equivalent_sql(query)).fetchall()
