"""Queries that run each operator on its full input table and return easily audited results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.chat import format_conversations
from lapledger.llm.embeddings import link_similar_vectors
from lapledger.llm.entities import DEFAULT_ENTITY_TYPES
from lapledger.llm.exact_dedup import find_duplicates_in_files
from lapledger.llm.jaccard import JaccardJoin
from lapledger.llm.language import LanguageModel
from lapledger.llm.mixing import assign_cyclic_weights, mix_sources
from lapledger.llm.packing import decompose_documents
from lapledger.llm.sanitising import TERM_KIND, sanitise
from lapledger.llm.spelling import count_words, group_variants, extract_words
from lapledger.llm.substrings import remove_repeated_substrings
from lapledger.llm.tables import read_table
from lapledger.llm.toxicity import (
    COMMON_INSULTS,
    TOXICITY_THRESHOLD,
    Lexicon,
    learn_lexicon,
)
from lapledger.llm.warc import read_archives, write_archives
from lapledger.llm.whitening import WhiteningModel
from lapledger.sources.scratch import new_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of the documents held out from training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def build_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Build a lexicon of common insults plus terms learned from the training split's labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    docs = read_table(spark, data_dir, "documents")
    return learn_lexicon(docs, labels, known=Lexicon(COMMON_INSULTS))


def build_default_mix(docs: DataFrame) -> DataFrame:
    """Build a mix with a 1.5x word budget, at most two copies, and cyclic weights 5, 2, 1."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def build_default_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build sequences of up to 4096 tokens, each with a checksum.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = decompose_documents(
        docs, tokenizer_file, end_id=END_ID, max_length=4096
    )
    return sequences.selectExpr("*", "crc32(token_ids) AS ids_crc32", "0L AS offset")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    archive_dir = out_dir or new_output_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return word counts and each cleaned text's hash."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    mix = build_default_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "probability"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split only."""
    docs = read_table(spark, data_dir, "documents")
    prediction = LanguageModel.fit(docs.where(~held_out())).predict("text")
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from the training split only."""
    score = build_corpus_lexicon(spark, data_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the largest id with the same text, ignoring ASCII case."""
    # A streaming file source only accepts a single file when it is given as a glob.
    dedup_results = find_duplicates_in_files(spark, f"{data_dir}/{{documents}}.parquet")
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, shingle_words=4, threshold=0.85).groups()


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document segment with its sequence id and a checksum of its token ids."""
    sequences = build_default_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return sequences.select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "bucket", "batch_id"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's PII (emails, IPs, card and phone numbers) and terms that disclose it."""

    def serialise_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    entity_spans_expr = serialise_spans(f"filter(spans, s -> s.kind != '{TERM_KIND}')")
    return sanitise(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in DEFAULT_ENTITY_TYPES
        ),
        f"sha2({entity_spans_expr}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
        "sha2(text, 256) AS sanitised_sha256",
    )


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its cluster, and its keep flag."""
    return link_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Project each vector onto the top principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    whitened = WhiteningModel.fit(vectors, components).transform("embedding")
    return vectors.select("vec_id", whitened.alias("whitened"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's training text and the spans of its assistant turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of five or more letters to its more frequent spelling, if any."""
    words = extract_words(read_table(spark, data_dir, "documents"), min_length=5)
    return group_variants(count_words(words, min_length=5, min_count=3))


QUERIES = (
    archive_pages,
    remove_repeated_passages,
    mix_documents,
    identify_languages,
    score_toxicity,
    find_exact_copies,
    group_near_copies,
    pack_documents,
    find_personal_data,
    link_near_embeddings,
    whiten_embeddings,
    format_chats,
    group_spellings,
)
