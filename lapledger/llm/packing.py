"""Sequence packing by power-of-two decomposition.

Each document is split according to the binary representation of its length, and sequences of equal
length form a bucket (Pouransari et al., "Dataset Decomposition", 2024). Each sequence comes from a
single document, so no padding is needed and attention never crosses document boundaries. A training
step samples from one bucket. The job runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lapledger.llm.tables import select_texts
from lapledger.llm.tasks import (
    Batches,
    Columns,
    chunk_slices,
    rows_to_columns,
    map_batches,
)
from lapledger.llm.tokens import ID_BYTES, Encoder, pack_ids

# Id layout, from high bits to low: partition id, bucket, counter within that partition and bucket.
_BUCKET_BITS = 5
_COUNT_BITS = 33

_SEQUENCE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, token_ids binary,
    bucket int, sequence_id long, batch_id long
"""


def decompose_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split it into sequences of power-of-two lengths.

    Returns one row per sequence with ``doc_id``, ``start`` and ``length`` within a document of
    ``doc_tokens`` tokens, ``token_ids`` as little-endian uint32 values, ``bucket`` (log2 of the
    length), a unique ``sequence_id``, and a ``batch_id``. A batch holds ``max_length`` tokens from
    one bucket; only a partition's last batch in each bucket may be smaller. Ids are not contiguous
    and depend on the input partitioning. ``tokenizer_file`` is read only on the driver.

    A null or empty text yields just ``end_id``, and a long text yields multiple full-length
    sequences. Every row is packed, including duplicates (e.g. after mixing) and rows with a null
    id. Empty input returns an empty result.
    """
    if not 0 < max_length < 2**32 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_file)
    )
    eos_bytes = pack_ids([end_id])

    def decompose_chunk(
        chunk: pa.RecordBatch, bucket_counts: Counter
    ) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), texts, strict=True):
            encoded = encoder.value.encode(text) + eos_bytes
            doc_tokens = len(encoded) // ID_BYTES
            for start, length in split_power_of_two(doc_tokens, max_length):
                bucket = length.bit_length() - 1
                base_id = (partition_id << _BUCKET_BITS | bucket) << _COUNT_BITS
                count = bucket_counts[bucket]
                bucket_counts[bucket] += 1
                token_ids = encoded[start * ID_BYTES : (start + length) * ID_BYTES]
                id_fields = (
                    bucket,
                    base_id + count,
                    base_id + count * length // max_length,
                )
                yield doc_id, start, length, doc_tokens, token_ids, *id_fields

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bucket_counts: Counter = Counter()
        for batch in batches:
            yield from (
                rows_to_columns(decompose_chunk(batch[row_slice], bucket_counts))
                for row_slice in chunk_slices(batch["text"])
            )

    return map_batches(
        select_texts(docs, id_column, text_column), pack_partition, _SEQUENCE_SCHEMA
    )


def split_power_of_two(total_length: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Split a length into the fewest power-of-two ``(start, length)`` segments, longest first."""
    start = 0
    while start < total_length:
        length = min(1 << (total_length - start).bit_length() - 1, max_length)
        yield start, length
        start += length


def write_buckets(sequences: DataFrame, out_dir: str) -> None:
    """Write the output of :func:`decompose_documents` to a new directory, partitioned by bucket."""
    ordered = sequences.sortWithinPartitions("bucket", "sequence_id")
    ordered.write.parquet(out_dir, partitionBy="bucket")
