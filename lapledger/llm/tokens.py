"""Encode text to token ids using a ``tokenizers`` file, with a per-word cache."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4

# These limits keep each worker's word cache at around 100 MB.
REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 64

# Latin-1 words with optional trailing punctuation skip the expensive normalizer and pre-tokenizer.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,:;!?)*#$%&]*)")

# Detects tokenizers that are case- or whitespace-sensitive, or merge across words or punctuation.
_PROBE_TEXT = (
    f"The  cat's\tHAT, the hat?!\nÉtés été, x2 10.5 a,b. (so)... ΟΔΟΣ 語 {_LETTERS} "
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that can be broadcast. It adds no special tokens."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Load an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def encode(self) -> Callable[[bytes], bytes]:
        """A function that encodes UTF-8 text to packed token ids.

        Uses the per-word cache if it produces the same ids as full-text encoding on a probe text.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordIdCache(tokenizer)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = (_PROBE_TEXT + " ".join(added_tokens)).encode()
        return (
            cache.by_word
            if cache.by_word(probe) == cache.at_once(probe)
            else cache.at_once
        )


def _normalise_letter(letter: str, tokenizer: Tokenizer) -> str:
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


class _WordIdCache(dict):
    """Cache of packed ids per word, for lowercasing tokenizers whose tokens never span words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.encode_batch_fast
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): _normalise_letter(letter, tokenizer) for letter in _LETTERS
        }

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def at_once(self, text: bytes) -> bytes:
        (encoding,) = self._encode(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def __missing__(self, word: bytes) -> bytes:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))):
            ids = self.at_once(word)
        elif match[2]:
            ids = self[match[1].lower().encode()] + self[match[2].encode()]
        elif not match[1].islower():
            ids = self[match[1].lower().encode()]
        else:
            ids = pack_ids(
                [token.id for token in self._merge(match[1].translate(self._spelling))]
            )
        if len(self) >= REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            oldest_entries = dict(islice(self.items(), REMEMBERED_WORDS * 3 // 4))
            self.clear()
            self.update(oldest_entries)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
