from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lapledger.llm import exact_dedup
from lapledger.llm.exact_dedup import DedupLedger, find_duplicates
from lapledger.llm.queries import find_exact_copies
from lapledger.operators.pruning import near_keys
from tests.llm.corpora import EDGE_CASE_TEXTS, run_equivalent_sql, random_text
from tests.support import to_multiset, sum_scan_metric


def brute_force(rows):
    normalised_docs = {
        (i, (text or "").encode().lower()) for i, text in rows if i is not None
    }
    for doc_id, normalised_text in normalised_docs:
        matching_ids = [
            i for i, other_text in normalised_docs if other_text == normalised_text
        ]
        yield doc_id, max(matching_ids), len(matching_ids), doc_id == max(
            matching_ids
        ), sha256(normalised_text).hexdigest()


def test_matches_brute_force(documents):
    long_text = random_text(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "École 😀",
        "K",
        "\u212a",
        long_text,
        long_text.upper(),
        f"{long_text}.",
        *["hot"] * 300,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "one")]
    assert to_multiset(find_duplicates(documents(rows))) == to_multiset(
        brute_force(rows)
    )


@pytest.mark.parametrize("masks", [0, exact_dedup.BROADCAST_MASKS])
def test_hash_collisions_do_not_merge_distinct_texts(documents, monkeypatch, masks):
    monkeypatch.setattr(exact_dedup, "BROADCAST_MASKS", masks)
    rows = list(enumerate(["ab", "AB", "ac", "aC", "ad", "b", "", None]))
    result_df = find_duplicates(
        documents(rows), digest=lambda text: F.substring(text, 1, 1)
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        row[:-1] for row in brute_force(rows)
    )


def test_rocksdb_state_persists_across_runs_and_crashes(
    spark, documents, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing zone")
    first_batch = [(5, "Old"), (6, "single")]
    second_batch = [(1, "old"), (9, "OLD"), (7, "new")]
    ledger = DedupLedger(spark, landing_dir, str(tmp_path / "copies"))
    documents(first_batch).write.parquet(landing_dir)
    assert to_multiset(ledger.catch_up()) == to_multiset(brute_force(first_batch))

    documents(second_batch).write.parquet(landing_dir, mode="append")
    original_record = DedupLedger._record

    def crash_after_writing(*args):
        original_record(*args)
        raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupLedger, "_record", crash_after_writing)
        ledger.catch_up()
    query = ledger.start(availableNow=True)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert to_multiset(ledger.decisions()) == to_multiset(
        brute_force(first_batch + second_batch)
    )


def test_small_batch_scans_only_matching_parquet_pages(spark, tmp_path, monkeypatch):
    landing_dir = str(tmp_path / "landing")
    pruned_dfs = []

    def append_batch(ids_df, text_expr):
        writer = ids_df.selectExpr("id AS doc_id", f"{text_expr} AS text").write.mode(
            "append"
        )
        writer.option("parquet.page.row.count.limit", 100).parquet(landing_dir)

    def spy_near_keys(*args):
        pruned_dfs.append(near_keys(*args))
        return pruned_dfs[-1]

    monkeypatch.setattr(exact_dedup, "near_keys", spy_near_keys)
    ledger = DedupLedger(spark, landing_dir, str(tmp_path / "copies"))
    append_batch(spark.range(0, 50_000, 1, 10), "'text ' || id")
    ledger.catch_up()
    append_batch(spark.range(50_000, 50_010, 1, 1), "'TEXT ' || (id % 10 * 5000 + 7)")
    assert ledger.catch_up().where("NOT kept").count() == 10
    assert 20 <= sum(sum_scan_metric(df, "numOutputRows") for df in pruned_dfs) <= 1010


def test_empty_input(documents):
    assert find_duplicates(documents({})).collect() == []


def test_query_matches_equivalent_sql(spark, sample_corpus):
    expected = run_equivalent_sql(find_exact_copies, sample_corpus)
    assert to_multiset(find_exact_copies(spark, sample_corpus)) == to_multiset(expected)
