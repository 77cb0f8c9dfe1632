"""Tokenize a batch of texts into flat arrays of words, splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Any large odd number works; this one is 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A flat array of words, where text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(non_empty),
            counts_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashed = map(xxh3_64_intdigest, vocabulary, repeat(seed))
        return np.fromiter(hashed, np.uint64, len(vocabulary))[
            encoded.indices.to_numpy()
        ]

    def join(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        return join_words(self.values.take(concat_ranges(starts, counts)), counts)


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive words with spaces, putting ``counts[i]`` words in the i-th string."""
    word_lists = pa.LargeListArray.from_arrays(counts_to_offsets(counts), words)
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert span lengths to start offsets, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and flat offset of each ``width``-word window within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        offsets[:-1], counts
    )


def fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit fingerprint for each sliding window of ``width`` words."""
    result = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        result *= _HASH_MULTIPLIER
        result += hashes[shift : shift + len(result)]
    return result.view(np.int64)
