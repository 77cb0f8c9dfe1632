from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from lapledger.llm.queries import build_default_mix
from lapledger.llm.tables import read_table, write_scratch_table
from lapledger.session import session_settings
from tests.llm.corpora import random_text
from tests.support import CLUSTER_LIKE_CONF, to_multiset, records

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, cluttered, corpus_folder):
    clean = {i: random_text(i, 100) for i in range(200)} | {
        200: random_text(200, 100_000),
        202: None,
    }
    # The toxic term is synthetic test data.
    toxic = {
        i: f"{random_text(i, 30)} snork {random_text(i + 99, 30)}"
        for i in range(300, 330)
    }
    exact_duplicates = {-1: clean[7].upper(), -2: clean[7], 201: ""}
    near_duplicates = {400: f"{clean[8]} more", 401: f"less {clean[8]}"}
    texts = clean | toxic | exact_duplicates | near_duplicates
    rows = [(i, text, ["a", "b", None][i % 3]) for i, text in texts.items()]
    corpus_dir = corpus_folder(
        documents=records("doc_id text source", *rows),
        labels=records("doc_id toxic", *((i, int(i in toxic)) for i in range(320))),
    )
    docs_df = cluttered(DOCUMENTS_SCHEMA, [*rows, rows[0], (None, "x", "a")])
    columns = docs_df.columns
    id_counts = {}
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage_outputs[name] = write_scratch_table(
            stage(spark, docs_df, corpus_dir)
        )
        id_counts[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    assert id_counts["toxicity"] == Counter(
        [*clean, *exact_duplicates, *near_duplicates, 0, None]
    )
    assert id_counts["exact_dedup"] == Counter([*clean, *near_duplicates])
    assert id_counts["near_dedup"] == Counter([*clean])
    expected_copies = (
        build_default_mix(stage_outputs["near_dedup"])
        .select("doc_id", "copies")
        .collect()
    )
    assert (
        id_counts["mixing"] == Counter(dict(expected_copies)) != id_counts["near_dedup"]
    )
    assert (
        Counter(row.doc_id for row in docs_df.where("start = 0").collect())
        == id_counts["mixing"]
    )


def test_handles_empty_input_and_skips_completed_stages_on_rerun(
    spark, corpus_folder, out_dir, monkeypatch
):
    corpus_dir = corpus_folder()
    assert corpus_pipeline.run_pipeline(spark, corpus_dir, out_dir).collect() == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert (
        "token_ids" in corpus_pipeline.run_pipeline(spark, corpus_dir, out_dir).columns
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, cluttered, corpus_folder, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    corpus_dir = corpus_folder()
    long_text = random_text(1, 50_000)
    rows = [
        (None, "no id"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, long_text),
        (3, long_text),
    ]
    docs_df = cluttered(DOCUMENTS_SCHEMA, [(*row, None) for row in rows])
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "packing":
        assert to_multiset(
            result_df.where("start = 0").select("doc_id")
        ) == to_multiset(row[:1] for row in rows)
        return
    deduplicated = {(1, "b"), (2, None), (3, long_text)}
    expected = {"toxicity": set(rows), "mixing": deduplicated - {(2, None)}}.get(
        name, deduplicated
    )
    assert result_df.columns == docs_df.columns
    assert set(to_multiset(result_df.select("doc_id", "text"))) == expected


def test_filters_common_insults_without_labels(spark, documents, corpus_folder, caplog):
    # The toxic text is synthetic test data.
    docs_df = documents({1: "You stup1d idiot", 2: "An idiot proof plan"})
    filtered_df = corpus_pipeline.drop_toxic(spark, docs_df, corpus_folder())
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert "no toxic term" in caplog.text


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_upsampled_copies_rarely_share_a_batch(spark, sample_corpus, settings):
    docs_df = read_table(spark, sample_corpus, "documents")
    with session_settings(spark, settings):
        mixed_df = write_scratch_table(
            corpus_pipeline.mix(spark, docs_df, sample_corpus)
        )
    chunks = (
        corpus_pipeline.pack(spark, mixed_df, sample_corpus).drop("token_ids").collect()
    )
    batch_sizes, bucket_sizes = (
        Counter(row[column] for row in chunks) for column in ("batch_id", "bucket")
    )
    copies = defaultdict(list)
    for row in chunks:
        copies[row.doc_id, row.start].append(row)
    duplicate_pairs = [pair for pair in copies.values() if len(pair) == 2]
    expected_collisions = sum(
        (batch_sizes[a.batch_id] - 1) / (bucket_sizes[a.bucket] - 1)
        for a, _ in duplicate_pairs
    )
    assert len(duplicate_pairs) > 1000
    assert (
        sum(a.batch_id == b.batch_id for a, b in duplicate_pairs) <= expected_collisions
    )
