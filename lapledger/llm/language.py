"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's reference text. Fewer
phrases mean lower cross entropy (Ziv and Merhav, "A Measure of Relative Entropy between Individual
Sequences", 1993). A suffix automaton matches each phrase with one transition per byte, vectorised
across thousands of fixed-length text chunks (lanes).
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from math import log2
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.llm.tables import to_valid_utf8, write_scratch_table
from lapledger.llm.tasks import chunk_slices, prepare_workers
from lapledger.llm.words import counts_to_offsets

UNDETERMINED = "und"

# Texts up to this size have equal sampling priority; longer ones produce larger automata.
_HANDY_BYTES = 4096
_CHUNKS_PER_TEXT = 4
# Each lane's start state is predicted from the ``_RUN_UP_BYTES`` bytes that precede it.
_LANE_BYTES, _RUN_UP_BYTES = 256, 64
# Approximate cost of encoding a phrase's length, in addition to its offset in the reference.
_LENGTH_BITS = 8
_PADDING, _UNSEEN = 0, 1
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one reference text per language, sorted by language name."""

    languages: tuple[str, ...]
    references: tuple[bytes, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        texts_per_language: int = 48,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageModel:
        """Build each language's reference from at most ``texts_per_language`` texts.

        Texts are sampled by hash, so duplicates count once. Texts over 4 KB are ranked last,
        shortest first, because a worker needs about 300 bytes of memory per reference byte. Texts
        are never truncated. Rows with a null language or no letters are ignored.
        """
        rows = examples.select(
            F.make_valid_utf8(F.col(language_column).cast("string")).alias("language"),
            to_valid_utf8(text_column).alias("text"),
        )
        rows = rows.where(F.col("text").rlike(r"\p{L}")).withColumn(
            "lot", F.xxhash64("text")
        )
        size_key = F.greatest(F.octet_length("text"), F.lit(_HANDY_BYTES)).alias("bulk")
        # Rank only one text per hash bucket, so the window stays small even for large languages.
        buckets = rows.groupBy(
            "language", F.pmod("lot", F.lit(_CHUNKS_PER_TEXT * texts_per_language))
        )
        candidates = buckets.agg(F.min(F.struct(size_key, "lot")).alias("best")).dropna(
            subset="language"
        )
        rank = F.row_number().over(Window.partitionBy("language").orderBy("best"))
        ranked_hashes = candidates.select("language", "best.lot", rank.alias("place"))
        sampled_hashes = write_scratch_table(
            ranked_hashes.where(F.col("place") <= texts_per_language)
        )
        sampled_rows = rows.join(sampled_hashes, ["language", "lot"])
        sampled_texts = sampled_rows.select("language", "place", "text").distinct()
        references = {
            language: normalise_to_bytes(" ".join(row.text for row in texts))
            for language, texts in groupby(
                sorted(sampled_texts.collect()), attrgetter("language")
            )
        }
        return cls(tuple(references), tuple(references.values()))

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, ``score`` and ``entropy`` per full text.

        Entropy is in bits per byte. The score is the relative entropy margin over the runner-up,
        from 0 for a tie (broken by language name) to 1 if the model has only one language. Null
        texts and texts without letters get 'und' with score 0, as do all texts if the model is
        empty. Rows are scored independently, so duplicate rows get the same result.
        """
        prepare_workers(SparkSession.active())

        @F.arrow_udf("language string, score double, entropy double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[chunk]) for chunk in chunk_slices(texts)]
            )

        return identify(to_valid_utf8(text))

    def entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Return the cross entropy in bits per byte for each language (row) and text (column)."""
        normalised = [normalise_to_bytes(text) for text in texts]
        lanes = TextLanes.of(normalised)
        bits = [
            a.count_phrases(lanes) * a.phrase_bits
            for a in _get_automata(self.references)
        ]
        return np.array(bits) / [len(text) for text in normalised]

    def _identify(self, texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        if self.languages and has_letters.any():
            entropies = self.entropies(texts.filter(has_letters).to_pylist())
            min_entropy, *other_entropies = np.sort(entropies, axis=0)
            language[has_letters] = np.array(self.languages, object)[
                entropies.argmin(axis=0)
            ]
            score[has_letters] = (
                1 - min_entropy / other_entropies[0] if other_entropies else 1
            )
            entropy[has_letters] = min_entropy
        fields = (
            pa.array(language, pa.string()),
            score,
            pa.array(entropy, from_pandas=True),
        )
        return pa.StructArray.from_arrays(
            fields, names=["language", "score", "entropy"]
        )


def normalise_to_bytes(text: str) -> bytes:
    """Encode as lowercase UTF-8, with one space per run of ASCII non-letters and at each end."""
    return (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        + b" "
    )


@dataclass(frozen=True)
class TextLanes:
    """Texts split into fixed-length lanes, stored as the columns of ``steps``.

    ``first`` holds the index of each text's first lane. Each text's last lane is zero-padded.
    """

    steps: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextLanes:
        """Split texts into lanes. Each text must be non-empty and contain no zero bytes."""
        padded = [text + bytes(-len(text) % _LANE_BYTES) for text in texts]
        steps = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        )
        return cls(
            steps, counts_to_offsets([len(text) // _LANE_BYTES for text in padded])[:-1]
        )


class PhraseAutomaton:
    """A table-driven suffix automaton that starts a new phrase when a byte has no transition.

    Such a byte leads to a copy of the state it would reach from the root. These copies are stored
    last, so a phrase is counted whenever the state index is at least ``_first_copy``.
    """

    def __init__(self, reference: bytes) -> None:
        self.phrase_bits = log2(len(reference)) + _LENGTH_BITS
        alphabet = sorted(set(reference))
        self._columns = np.full(256, _UNSEEN, np.uint8)
        self._columns[[0, *alphabet]] = [_PADDING, *range(2, len(alphabet) + 2)]
        self._width = n_symbols = len(alphabet) + 2

        transitions = build_suffix_automaton(
            self._columns[np.frombuffer(reference, np.uint8)].tobytes(), n_symbols
        )
        self._first_copy = len(transitions) // n_symbols
        for target in transitions[:n_symbols]:
            transitions.extend(
                transitions[target * n_symbols : (target + 1) * n_symbols]
                if target
                else [0] * n_symbols
            )
        table = np.frombuffer(transitions, np.intc).reshape(-1, n_symbols)
        table[0] = 0
        restart_states = np.arange(self._first_copy, len(table), dtype=np.intc)
        restart_states[_PADDING] = 0
        np.copyto(table, restart_states, where=table == 0)
        self._table = table.ravel()

    def count_phrases(self, lanes: TextLanes) -> np.ndarray:
        """Count the phrases in the greedy parse of each full text.

        Parses that start at different offsets synchronise quickly, so all lanes run speculatively
        from a predicted state. The few whose start state differs from the previous lane's end
        state are reparsed sequentially, which makes the count exact.
        """
        n_lanes = lanes.steps.shape[1]
        is_continuation = np.ones(n_lanes + 1, bool)
        is_continuation[[*lanes.first, n_lanes]] = False
        predicted_states, _ = self._run(
            lanes.steps[-_RUN_UP_BYTES:], np.zeros(n_lanes, np.intc)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation[:-1]
        end_states, phrase_counts = self._run(lanes.steps, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ):
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._walk(
                    lanes.steps[:, lane], int(start_states[lane])
                )
                lane += 1
        return np.add.reduceat(phrase_counts, lanes.first)

    def _run(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int64)
        for step in steps:
            table_indices = states.astype(np.intp) * self._width + self._columns.take(
                step
            )
            states = self._table.take(table_indices)
            phrase_counts += states >= self._first_copy
        return states, phrase_counts

    def _walk(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for column in self._columns[lane].tolist():
            state = table[state * self._width + column]
            phrase_count += state >= self._first_copy
        return state, phrase_count


def build_suffix_automaton(text: bytes, n_symbols: int) -> array:
    """Build the suffix automaton of ``text``, whose paths from state 0 match its substrings.

    Returns a flat transition table with ``n_symbols`` entries per state; 0 means no transition.
    """
    empty_row = array("i", [0] * n_symbols)
    transitions = empty_row[:]
    suffix_links = array("i", [-1])
    lengths = array("i", [0])
    last = 0

    def add_state(transition_row: array, suffix_link: int, length: int) -> int:
        transitions.extend(transition_row)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(suffix_links) - 1

    for symbol in text:
        state = last
        last = add_state(empty_row, 0, lengths[last] + 1)
        while state >= 0 and not transitions[state * n_symbols + symbol]:
            transitions[state * n_symbols + symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state * n_symbols + symbol]
        if lengths[target] > lengths[state] + 1:
            transition_row = transitions[target * n_symbols : (target + 1) * n_symbols]
            clone = add_state(transition_row, suffix_links[target], lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state * n_symbols + symbol] == target:
                transitions[state * n_symbols + symbol], state = (
                    clone,
                    suffix_links[state],
                )
    return transitions


@lru_cache(maxsize=1)
def _get_automata(references: tuple[bytes, ...]) -> list[PhraseAutomaton]:
    """Build and cache the automata on each worker, as the references are much cheaper to ship."""
    return [PhraseAutomaton(reference) for reference in references]
