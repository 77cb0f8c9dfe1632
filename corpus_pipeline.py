"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input columns, and unused columns may have any name. Every stage treats null
text as empty, never truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.llm.exact_dedup import find_duplicates
from lapledger.llm.jaccard import JaccardJoin
from lapledger.llm.mixing import repeat_rows
from lapledger.llm.queries import (
    build_corpus_lexicon,
    build_default_mix,
    build_default_sequences,
)
from lapledger.llm.tables import (
    shuffle_cleanup,
    deduplicate_by_id,
    read_table,
    write_scratch_table,
)
from lapledger.llm.toxicity import TOXICITY_THRESHOLD
from lapledger.sources.scratch import scratch_block
from lapledger.sources.store import open_output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in ``sf_dir``.

    Rows are scored independently, regardless of id, and empty texts are kept. If no terms are
    learned from the labels, a warning is logged and only common insults are scored.
    """
    return docs.where(
        build_corpus_lexicon(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id.

    Empty texts are duplicates of each other. Rows with a null id are dropped, and for duplicate
    ids only the row with the maximum text is considered.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return _exclude_docs(docs, find_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by 80% Jaccard similarity on five-word shingles and keep each cluster's lowest id.

    Texts with no words never match and are kept. Rows with a null id are dropped, and for
    duplicate ids only the row with the maximum text is considered.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    clusters = JaccardJoin.of(docs, shingle_words=5, threshold=0.8).groups()
    return _exclude_docs(docs, clusters.where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight.

    Repeated rows keep their id and are placed in different partitions from the original. A null
    source is treated as its own source. Texts with no words and rows with a null id are dropped,
    and for duplicate ids the row with the maximum text is used.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return repeat_rows(docs, build_default_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats, into sequences of token ids.

    An empty text produces only the end token. Rows with null or duplicate ids are also packed.
    """
    return build_default_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences.

    Each stage's output is published under the stage name in ``out_dir``, which defaults to a new
    shared directory. If some outputs already exist, the run resumes from the first missing stage.
    """
    tables = open_output(spark, sf_dir, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in tables:
            with scratch_block(spark), shuffle_cleanup(spark):
                tables.stage(name, stage(spark, docs, sf_dir))
            tables.publish()
        docs = tables[name]
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = write_scratch_table(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
