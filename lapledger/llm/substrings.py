"""Substring deduplication using relative Lempel-Ziv parsing.

Text is greedily factorised against all preceding text in the corpus (Kuruppu, Puglisi and Zobel,
"Relative Lempel-Ziv Compression of Genomes", 2010), and long factors are treated as duplicates.
That reference is too large for one task, so it is split into blocks, and a global index pairs each
block with only the blocks in which one of its long factors begins:

1. Use anchors to filter out text that is guaranteed to be unique, and split the rest into blocks.
2. Build an index from each window of words to the first block that contains it.
3. Parse each block against the reference blocks found in the index, and against its own prefix.

Hashes are only used to select references. The parser compares the actual words, so there are no
false positives. A hash collision in the index could hide a duplicate, so it uses 96-bit
fingerprints: for ten trillion windows, the probability of any collision is below 0.1%.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.tables import select_texts_by_id, write_scratch_table
from lapledger.llm.tasks import Columns, rows_to_columns, map_chunks
from lapledger.llm.words import (
    Words,
    fingerprints,
    join_words,
    counts_to_offsets,
    concat_ranges,
    window_starts,
)
from lapledger.operators.combine import disable_broadcast
from lapledger.operators.ordering import number_rows
from lapledger.operators.salting import join_summary_salted, sample_keys

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 20,
    block_windows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the same
    document. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` as word positions (end exclusive), and ``text``: the remaining words, joined by single
    spaces.

    Null text is treated as empty, and texts shorter than the window keep all their words. Long
    texts are parsed in blocks of ``block_windows`` windows, each compared with at most that many
    references; this setting does not affect the result. Rows with a null id are dropped, and
    duplicate ids resolve to the text that sorts last. Empty input returns an empty DataFrame.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    docs = select_texts_by_id(docs, id_column, text_column)
    blocks = _build_candidate_blocks(docs, window, block_windows)
    index = _build_reference_index(blocks, window)
    reference_blocks = blocks.selectExpr("block_id AS reference_id", "text")
    references = (
        join_summary_salted(
            index, reference_blocks, ["reference_id"], "inner", spread_by="block_id"
        )
        .groupBy("block_id")
        .agg(F.collect_list("text").alias("references"))
    )
    factors = map_chunks(
        blocks.join(references, "block_id", "left"),
        partial(_parse_blocks, window=window),
        "doc_id long, start long, end long",
    )
    doc_factors = (
        write_scratch_table(factors)
        .groupBy("doc_id")
        .agg(F.expr("collect_list((start, end)) AS factors"))
    )
    return map_chunks(
        docs.join(doc_factors, "doc_id", "left"),
        _cut,
        f"doc_id long, n_words long, n_removed long, spans {_SPANS_TYPE}, text string",
    )


def _build_candidate_blocks(
    docs: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Split potentially duplicated text into blocks, numbered in corpus order."""
    anchors = map_chunks(
        docs,
        partial(_extract_anchors, window=window),
        "anchor long, doc_id long, position long",
    )
    # The aggregate of a unique anchor already holds its location, so hot keys never enter a join.
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n", "min(doc_id) AS doc_id", "min(position) AS position"),
            )
        )
        .where("n = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("lone_anchors"))
    )
    blocks = map_chunks(
        docs.join(disable_broadcast(unique_anchors), "doc_id", "left"),
        partial(_split_into_blocks, window=window, block_windows=block_windows),
        "doc_id long, start long, text string",
    )
    return number_rows(write_scratch_table(blocks), ["doc_id", "start"], "block_id")


def _anchor_windows(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Return each window's document index, start, anchor position and anchor fingerprint.

    The anchor (minimizer) is the half-window n-gram with the smallest fingerprint. Identical
    windows have identical anchors, and adjacent windows usually share one.
    """
    doc_idx, start = window_starts(words.offsets, window)
    if not len(start):
        return doc_idx, start, start, start
    ngram_hashes = fingerprints(words.hashes(), window // 2)
    candidates = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, window - window // 2 + 1
    )
    position = start + candidates.argmin(axis=1)[start]
    return doc_idx, start, position, ngram_hashes[position]


def _extract_anchors(docs: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(docs["text"])
    doc_idx, _, position, anchor = _anchor_windows(words, window)
    is_new = np.diff(position, prepend=-1) != 0
    doc_idx = doc_idx[is_new]
    return (
        anchor[is_new],
        docs["doc_id"].take(doc_idx),
        position[is_new] - words.offsets[doc_idx],
    )


def _split_into_blocks(
    docs: pa.RecordBatch, window: int, block_windows: int
) -> Columns:
    words = Words.of(docs["text"])
    doc_idx, start, position, _ = _anchor_windows(words, window)
    anchors = docs["lone_anchors"]
    is_unique = np.zeros(len(words.values), bool)
    is_unique[
        words.offsets[pc.list_parent_indices(anchors)] + anchors.flatten().to_numpy()
    ] = True
    doc_idx = doc_idx[~is_unique[position]]
    start = start[~is_unique[position]]

    run_starts = np.flatnonzero(np.diff(start, prepend=-2) != 1)
    offset_in_run = concat_ranges(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(start))
    )
    block_starts = np.flatnonzero(offset_in_run % block_windows == 0)
    lengths = np.diff(block_starts, append=len(start)) + window - 1
    doc_idx = doc_idx[block_starts]
    start = start[block_starts]
    return (
        docs["doc_id"].take(doc_idx),
        start - words.offsets[doc_idx],
        words.join(start, lengths),
    )


def _build_reference_index(blocks: DataFrame, window: int) -> DataFrame:
    """Map each block to the earlier blocks that hold the first occurrence of one of its windows."""

    def fingerprint_windows(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        block_idx, start = window_starts(words.offsets, window)
        high, low = (fingerprints(words.hashes(seed), window)[start] for seed in (0, 1))
        return high, (low >> 32).astype(np.int32), chunk["block_id"].take(block_idx)

    join_keys = ["high", "low"]
    schema = "high long, low int, block_id long"
    windows, sample = (
        map_chunks(df.select("block_id", "text"), fingerprint_windows, schema)
        for df in (blocks, sample_keys(blocks))
    )
    index = (
        windows.groupBy(*join_keys)
        .agg(
            F.min("block_id").alias("reference_id"), F.max("block_id").alias("last_id")
        )
        .where("reference_id < last_id")
    )
    matches = join_summary_salted(
        windows,
        index,
        join_keys,
        "inner",
        spread_by="block_id",
        sample=sample,
        large_summary=True,
    )
    reference_pairs = matches.where("reference_id < block_id").select(
        "block_id", "reference_id"
    )
    return write_scratch_table(reference_pairs.distinct())


def _parse_blocks(blocks: pa.RecordBatch, window: int) -> Columns:
    rows = []
    columns = (blocks[name].to_pylist() for name in ("doc_id", "start", "text"))
    for doc_id, block_start, text, ref_texts in zip(
        *columns, blocks["references"], strict=True
    ):
        references = [reference.split(" ") for reference in ref_texts.as_py() or ()]
        for start, end in find_long_factors(text.split(" "), references, window):
            rows.append((doc_id, block_start + start, block_start + end))
    return rows_to_columns(rows)


def find_long_factors(
    target: list[str], references: Sequence[list[str]], window: int
) -> Iterator[tuple[int, int]]:
    """Parse greedily and yield ``(start, end)`` for each factor of at least ``window`` words.

    A factor is the longest word sequence that occurs in a reference or starts earlier in the
    target. A duplicate can span the boundary between two factors, so parsing resumes at the first
    window that extends past a factor's end, rather than at the end itself.
    """
    if target in references:
        yield 0, len(target)
        return
    words = [word for reference in references for word in (*reference, None)]
    target_start = position = len(words)
    words += target
    windows = list(zip(*(words[shift:] for shift in range(window)), strict=False))
    index: dict[tuple, list[int]] = {}
    for offset, ngram in enumerate(windows):
        index.setdefault(ngram, []).append(offset)

    while position < len(windows):
        end = position
        for source in index[windows[position]]:
            if source == position or end == len(words):
                break
            cursor = position + window
            while (
                cursor < len(words)
                and words[cursor] == words[cursor - position + source]
            ):
                cursor += 1
            end = max(end, cursor)
        if end > position:
            yield position - target_start, end - target_start
        position = max(position, end - window) + 1


def _cut(docs: pa.RecordBatch) -> Columns:
    """Merge each document's factors into spans and remove the words they cover."""
    words = Words.of(docs["text"])
    factor_start, factor_end = (
        field.to_numpy() for field in docs["factors"].flatten().flatten()
    )
    doc_offset = words.offsets[pc.list_parent_indices(docs["factors"])]
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[concat_ranges(doc_offset + factor_start, factor_end - factor_start)] = (
        False
    )
    n_kept = np.diff(counts_to_offsets(keep_mask)[words.offsets])

    removed_positions = np.flatnonzero(~keep_mask)
    doc_idx = np.repeat(np.arange(len(docs)), words.counts - n_kept)
    first_in_span = np.flatnonzero(
        np.diff(removed_positions + doc_idx, prepend=-2) != 1
    )
    span_start = (
        removed_positions[first_in_span] - words.offsets[doc_idx[first_in_span]]
    )
    bounds = [
        span_start,
        span_start + np.diff(first_in_span, append=len(removed_positions)),
    ]
    spans = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(doc_idx[first_in_span], minlength=len(docs))),
        pa.StructArray.from_arrays(bounds, names=["start", "end"]),
    )
    remaining_text = join_words(words.values.filter(keep_mask), n_kept)
    return docs["doc_id"], words.counts, words.counts - n_kept, spans, remaining_text
