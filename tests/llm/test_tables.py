from __future__ import annotations

import pyarrow as pa
import pytest

from lapledger.llm import tables, tasks
from lapledger.llm.language import LanguageModel
from lapledger.llm.tables import deduplicate_by_id, select_texts
from lapledger.llm.toxicity import Lexicon
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("listed_ids", [1, 2])
def test_deduplication_keeps_one_row_per_id(documents, monkeypatch, listed_ids):
    monkeypatch.setattr(tables, "LISTED_IDS", listed_ids)
    docs_df = documents(
        [(1, "b"), (1, "a"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    )
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "b", "x"), (2, None, "x"), (3, "d", "x")]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "place")
    ) == to_multiset(expected)


def test_unique_ids_are_not_shuffled(frame):
    unique_df = frame("id long, text string", [(1, "a"), (2, "a")])
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_id(unique_df, "id", "text")
    )


def test_invalid_utf8_does_not_crash_workers(frame):
    # The malformed text is synthetic test data.
    raw_df = frame("doc_id long, content binary", [(1, b"caf\xe9 trash")])
    docs_df = raw_df.selectExpr("doc_id", "string(content) AS text")
    assert to_multiset(select_texts(docs_df, "doc_id", "text")) == to_multiset(
        [(1, "caf� trash")]
    )
    model = LanguageModel.fit(docs_df.selectExpr("*", "'en' AS lang"))
    scored_df = docs_df.select(
        model.predict("text").language, Lexicon({"trash": 102}).density("text")
    )
    assert to_multiset(scored_df) == to_multiset([("en", 1.0)])


def test_chunks_are_split_by_size_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 4)
    rows = ["ab", "", "cd", "a very long one", "e", "f"]
    chunks = [rows[chunk_slice] for chunk_slice in tasks.chunk_slices(pa.array(rows))]
    assert chunks == [["ab", "", "cd"], ["a very long one"], ["e"], ["f"]]
