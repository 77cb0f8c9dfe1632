from __future__ import annotations

import runpy
import sys

import pytest

from lapledger.llm.queries import QUERIES
from tests.support import to_multiset, records


def run(monkeypatch, *args):
    monkeypatch.setattr(sys, "argv", ["lapledger.llm", *args])
    with pytest.raises(SystemExit) as exc_info:
        runpy.run_module("lapledger.llm", run_name="__main__")
    assert exc_info.value.code == 0


def test_help_lists_every_query(monkeypatch, capsys):
    run(monkeypatch, "--help")
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_command_writes_results_to_parquet(spark, monkeypatch, corpus_folder, out_dir):
    corpus_dir = corpus_folder(
        documents=records("doc_id text", (1, "Same"), (2, "same"))
    )
    run(monkeypatch, "find_exact_copies", corpus_dir, "--save-to", out_dir)
    assert to_multiset(
        spark.read.parquet(out_dir).select("doc_id", "keep_id")
    ) == to_multiset([(1, 2), (2, 2)])
