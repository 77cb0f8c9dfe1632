"""Normalisation of obfuscated spellings, such as homoglyphs and leetspeak, that evade filters."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to its upper- and lowercase Cyrillic, Greek and other homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьЬβΒ",
    "c": "сСϲ",
    "d": "ԁđĐ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏłŁ",
    "m": "мМΜ",
    "n": "пПηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols. "1" is omitted as it can mean "i" or "l"; see ``to_skeleton``.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_LEET_PATTERN = re.compile("[0-9@$!][0-9@$!]*")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if character.isalnum() or character in LEET_SUBSTITUTIONS:
            lowered = character.lower()[0]
            self[code_point] = _HOMOGLYPH_TO_LATIN.get(
                character
            ) or _HOMOGLYPH_TO_LATIN.get(lowered, lowered)
        else:
            self[code_point] = (
                ""
                if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf")
                else " "
            )
        return self[code_point]


_NORMALISATION_TABLE = _LazyTranslationTable()


def normalise_words(text: str) -> list[str]:
    """Split a text into lowercase words, replacing homoglyphs and decoding leetspeak.

    Leftover combining marks and invisible format characters are removed. Accented letters are
    preserved because they distinguish words in many languages.
    """
    normalised = unicodedata.normalize("NFKC", text).translate(_NORMALISATION_TABLE)
    return _LEET_PATTERN.sub(_decode_leet, normalised).split()


def to_skeleton(normalised_text: str) -> str:
    """Map "l" and "1" to "i", so that a single search finds any combination of the three."""
    return normalised_text.replace("l", "i").replace("1", "i")


def matches_phrase(candidate: str, phrase: str) -> bool:
    """Check whether a candidate with the same skeleton equals ``phrase``, with "1" as wildcard."""
    return all(
        actual in (expected, "1")
        for actual, expected in zip(candidate, phrase, strict=True)
    )


def _decode_leet(run: re.Match) -> str:
    """Decode leetspeak adjacent to a letter, treating symbols that end a word as punctuation."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    chars = run[0] if follows_letter else run[0].replace("!", " ")
    if not precedes_letter:
        chars = chars.translate(_SYMBOLS_TO_SPACES)
    return (
        chars.translate(_LEET_TO_LETTERS)
        if follows_letter or precedes_letter
        else chars
    )
