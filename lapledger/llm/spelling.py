"""Group rare spelling variants under a more frequent word at edit distance 1.

A single edit changes at most two letter counts by one, so the count vectors of neighbouring words
have a squared distance of at most 2. These distances are computed from Gram matrices over blocks of
words with equal or adjacent lengths, and the few candidate pairs are verified letter by letter.

Blocking on length alone would produce oversized blocks. An edit falls in one half of a word and
leaves the rest unchanged, so a block contains only words that match outside a *window*. If a block
is still too large, its window is halved again. No pairs are missed, and the work per word is
bounded by the block size rather than the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.tables import write_scratch_table, select_texts
from lapledger.llm.tasks import (
    Batches,
    Columns,
    group_starts,
    map_batches,
    rebatch_by_group,
)
from lapledger.operators.combine import union_all
from lapledger.operators.graph import resolve_chains
from lapledger.operators.salting import join_summary_salted

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# Letters are hashed into this many buckets. An edit still changes at most two counts by one.
_LETTER_BUCKETS = 53
# Rows per Gram matrix tile, and letters compared per batch when verifying candidates.
_TILE_ROWS, _COMPARED_LETTERS = 64, 1 << 20
_END_SENTINEL = -1


def extract_words(
    docs: DataFrame,
    *,
    letter_pattern: str = LATIN_LETTERS,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters in each full text.

    Only ASCII letters are lowercased. Null and empty texts yield no words; duplicate rows and rows
    with a null id are processed like any other.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(
        lowercased, F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    return select_texts(docs, id_column, text_column).select(
        "doc_id", F.explode(words).alias("word")
    )


def count_words(
    words: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    word_column: str = "word",
) -> DataFrame:
    """Count each ``word`` as ``n``, filtering by ``min_length`` (code points) and ``min_count``."""
    long_words = words.select(F.col(word_column).alias("word")).where(
        F.length("word") >= min_length
    )
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    *,
    min_count_ratio: float = 2,
    block_words: int = 2048,
    word_column: str = "word",
    count_column: str = "n",
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one code point insertion, deletion or substitution.
    ``form`` is the most frequent neighbour (ties broken by code point order) if it is at least
    ``min_count_ratio`` times as frequent as the word itself, and null otherwise. ``root`` is the
    end of the chain of forms.

    Null and empty words are dropped, null counts are treated as 0, and counts of duplicate words
    are summed. Words may have any length. Empty input returns an empty result. ``block_words``
    bounds the work per word and does not affect the result.
    """
    if min_count_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, or forms could go in circles"
        )
    normalised = vocabulary.select(
        F.make_valid_utf8(word_column).alias("word"),
        F.col(count_column).cast("long").alias("n"),
    )
    words = write_scratch_table(
        normalised.where("word != ''")
        .groupBy("word")
        .agg(F.expr("nvl(sum(n), 0) AS n"))
    )
    neighbours = find_near_pairs(words, block_words).selectExpr(
        "stack(2, a, n_a, b, n_b, b, n_b, a, n_a) AS (word, n, near, near_n)"
    )
    best_form_template = "min(struct(-near_n AS minus_n, near)) FILTER (WHERE near_n > n AND near_n >= {} * n)"
    with_forms = write_scratch_table(
        union_all([neighbours, words])
        .groupBy("word", "n")
        .agg(
            F.count("near").alias("n_near"),
            F.expr(best_form_template.format(min_count_ratio)).alias("best"),
        )
        .selectExpr(
            "word", "best.near AS form", "n", "n_near", "-best.minus_n AS form_n"
        )
    )
    roots = resolve_chains(with_forms, "word", "form").selectExpr(
        "word", "survivor_id AS root"
    )
    return with_forms.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_pairs(words: DataFrame, block_words: int = 2048) -> DataFrame:
    """Return each word pair at edit distance 1 once, as ``a``, ``n_a``, ``b`` and ``n_b``.

    ``b`` is at least as long as ``a``. ``words`` must be a materialised table with one row per
    non-empty ``word`` and its count ``n``.
    """
    entries = assign_word_blocks(words, block_words).repartition("block")
    ordered = entries.sortWithinPartitions("size", "block", "extra")
    return map_batches(
        ordered, _pairs_in_blocks, "a string, n_a long, b string, n_b long"
    )


def assign_word_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every ``block`` that could contain one of its neighbours.

    A block contains words of length ``size`` and words with one ``extra`` letter. Its window spans
    ``low`` to ``high`` in the shorter words. It has at most ``block_words`` entries, unless the
    window is one letter wide, in which case the alphabet size bounds it.
    """
    pending = (
        words.selectExpr("word", "n", "explode(array(0, 1)) AS extra")
        .selectExpr(
            "*",
            "length(word) - extra AS size",
            "0 AS low",
            "length(word) - extra AS high",
        )
        .where("size > 0")
    )
    finished = []
    while True:
        entries = _halve_windows(pending)
        block_sizes = entries.where("high - low > 1").groupBy("block").count()
        oversized_blocks = write_scratch_table(
            block_sizes.where(F.col("count") > block_words)
        )
        if oversized_blocks.isEmpty():
            return union_all([*finished, entries])
        flagged = join_summary_salted(
            entries, oversized_blocks, ["block"], spread_by="word"
        )
        finished.append(flagged.where("count IS NULL").drop("count"))
        pending = write_scratch_table(flagged.where("count IS NOT NULL"))


def _halve_windows(entries: DataFrame) -> DataFrame:
    midpoint_expr = "int((low + high) div 2)"
    halves_expr = (
        f"stack(2, low, {midpoint_expr}, {midpoint_expr}, high) AS (low, high)"
    )
    prefix_suffix_expr = "left(word, low), substr(word, high + extra + 1)"
    return (
        entries.selectExpr("word", "n", "extra", "size", halves_expr)
        .where("low < high")
        .selectExpr("*", f"xxhash64(size, low, high, {prefix_suffix_expr}) AS block")
    )


def _pairs_in_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["size", "block"]):
        for start, end in pairwise([*group_starts(batch, ["size"]), len(batch)]):
            entries = batch[start:end]
            a, b = _find_near_pair_indices(entries)
            yield [
                entries[name].take(indices)
                for indices in (a, b)
                for name in ("word", "n")
            ]


def _find_near_pair_indices(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of all pairs at edit distance 1, given sorted entries of one ``size``."""
    block, extra, low, high = (
        entries[c].to_numpy() for c in ("block", "extra", "low", "high")
    )
    size = entries["size"][0].as_py()
    code_points = np.full((len(entries), size + 1), _END_SENTINEL, np.int32)
    encoded = "".join(entries["word"].to_pylist()).encode("utf-32-le")
    code_points[np.arange(size + 1) < (size + extra)[:, None]] = np.frombuffer(
        encoded, "<i4"
    )

    a, b = _find_candidates_by_counts(
        _letter_counts(code_points), block, np.flatnonzero(extra == 0)
    )
    edit_pos = np.empty(len(a), np.int64)
    chunk_size = max(_COMPARED_LETTERS // size, 1)
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        edit_pos[chunk] = _find_edit_position(
            code_points[a[chunk]], code_points[b[chunk]]
        )
    # Deduplicate: a pair can share several blocks, but only one window contains its edit position.
    in_window = (low[a] <= edit_pos) & (edit_pos < high[a])
    return a[in_window], b[in_window]


def _letter_counts(code_points: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(code_points != _END_SENTINEL)
    flat_indices = rows * _LETTER_BUCKETS + code_points[rows, columns] % _LETTER_BUCKETS
    return (
        np.bincount(flat_indices, minlength=len(code_points) * _LETTER_BUCKETS).reshape(
            -1, _LETTER_BUCKETS
        )
        * 1.0
    )


def _find_candidates_by_counts(
    counts: np.ndarray, block: np.ndarray, shorter_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``shorter_rows`` with later rows in its block at a squared distance <= 2.

    Small blocks share a Gram matrix tile, while a large block spans several.
    """
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    block_end = np.searchsorted(block, block, side="right")
    shorter_rows = shorter_rows[shorter_rows + 1 < block_end[shorter_rows]]
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(shorter_rows), _TILE_ROWS):
        rows = shorter_rows[start : start + _TILE_ROWS]
        cols = slice(rows[0] + 1, block_end[rows[-1]])
        distances = (
            squared_norms[rows, None]
            + squared_norms[cols]
            - 2 * (counts[rows] @ counts[cols].T)
        )
        row_idx, col_idx = np.nonzero(distances <= 2)
        a, b = rows[row_idx], col_idx + cols.start
        pairs.append(np.stack([a, b])[:, (a < b) & (b < block_end[a])])
    return tuple(np.hstack(pairs))


def _find_edit_position(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each word pair's first mismatch position, or -1 if its edit distance is not 1.

    Appending a letter counts as an edit at the last position of the shorter word.
    """
    mismatches, size = a != b, a.shape[1] - 1
    edit_pos = mismatches.argmax(axis=1)
    is_substitution = mismatches.sum(axis=1) == 1
    is_insertion = (
        (a[:, :-1] == b[:, 1:]) | (np.arange(size) < edit_pos[:, None])
    ).all(axis=1)
    return np.where(is_substitution | is_insertion, np.minimum(edit_pos, size - 1), -1)
