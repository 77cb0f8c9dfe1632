from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapledger.llm import tokens
from lapledger.llm.packing import split_power_of_two, decompose_documents, write_buckets
from lapledger.llm.queries import TOKENIZER_FILE, pack_documents
from lapledger.llm.tokens import Encoder, pack_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import to_multiset, get_physical_plan, read_rows

TEXT_FRAGMENTS = [*"aZÉß.,!'s \n\x0b\x1c\x85\u00a0\u0301İΣ1é語😀"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "The", "'RE"]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_the_whole_text(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    plain = reference_encoder(name)
    encode = Encoder.from_file(tokenizer_file(name)).encode
    assert (encode.__name__ == "by_word") == (name == TOKENIZER_FILE)

    @settings(max_examples=1000)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
    )
    def check(text):
        assert encode(text.encode()) == pack_ids(plain(text))

    check()


def test_pieces_follow_the_binary_digits():
    assert list(split_power_of_two(21, 8)) == [(0, 8), (8, 8), (16, 4), (20, 1)]
    assert list(split_power_of_two(8, 8)) == [(0, 8)]


def test_buckets_round_trip(spark, documents, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 50), random_text(2, 200_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    sequences = decompose_documents(
        documents(rows), tokenizer_file(), end_id=7, max_length=256
    )
    write_buckets(sequences, str(tmp_path / "buckets"))
    read = spark.read.parquet(str(tmp_path / "buckets")).collect()

    encode = reference_encoder()
    expected = (
        (doc_id, start, len(ids), pack_ids(ids[start : start + length]))
        for doc_id, ids in ((doc_id, [*encode(text), 7]) for doc_id, text in rows)
        for start, length in split_power_of_two(len(ids), 256)
    )
    assert to_multiset(
        (r.doc_id, r.start, r.doc_tokens, r.token_ids) for r in read
    ) == to_multiset(expected)
    assert len({row.sequence_id for row in read}) == len(read)
    assert all(row.length == 2**row.bucket == len(row.token_ids) // 4 for row in read)
    batches = Counter((row.batch_id, row.length) for row in read)
    assert len(batches) == len({row.batch_id for row in read}) < len(read)
    assert all(count * length <= 256 for (_, length), count in batches.items())


def test_no_rows_and_a_wrong_length(documents):
    assert (
        decompose_documents(documents({}), tokenizer_file(), end_id=2).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents({}), tokenizer_file(), end_id=2, max_length=1000)


def test_the_query_covers_every_id_once_without_a_shuffle(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    result = pack_documents(spark, folder)
    pieces = defaultdict(list)
    encode = reference_encoder()
    for row in sorted(result.collect()):
        pieces[row.doc_id].append(row)
    assert "Exchange" not in get_physical_plan(result)
    for doc in read_rows(folder, "documents"):
        ids, reached = [*encode(doc["text"]), 2], 0
        for row in pieces[doc["doc_id"]]:
            assert (row.start, row.doc_tokens, row.offset) == (reached, len(ids), 0)
            reached += row.length
            assert (
                row.ids_crc32 == crc32(pack_ids(ids[row.start : reached]))
                and row.length <= 4096
            )
        assert reached == len(ids)
