"""Toxicity scoring with a weighted lexicon.

Texts are normalised and matched against all terms in a single pass with an Aho-Corasick automaton.
Matches inside an exception phrase are ignored, and the total weight of the rest is divided by the
text length. A lexicon can be written by hand, learned from labelled texts, or both.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.folding import normalise_words, to_skeleton, matches_phrase
from lapledger.llm.tables import to_valid_utf8, write_scratch_table, select_texts
from lapledger.llm.tasks import Columns, map_chunks, prepare_workers
from lapledger.llm.words import Words, fingerprints, window_starts
from lapledger.operators.combine import union_all
from lapledger.session import shuffle_partitions

# Texts that score at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Seed lexicon of English insults for when labels are scarce. Ambiguous words have lower weights.
COMMON_INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 1.0,
    "dumb": 0.5,
    "fuck*": 1.0,
    "idiot*": 1.0,
    "imbecil*": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser": 0.6,
    "moron*": 1.0,
    "scum*": 0.9,
    "shut up": 0.6,
    "stupid*": 0.7,
}

# Common English phrases in which an otherwise insulting word is harmless.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "lab rat",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Smoothing added to each word count, so one match in a short text does not give an extreme density.
_PRIOR_WORDS = 100
# Minimum lift (toxic-to-clean frequency ratio) for a term, and maximum lift for an exception.
_MIN_LIFT, _INNOCENT_LIFT = 20, 3
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_STEMS = f"""transform(
    filter(sequence({_SHORTEST_STEM}, {_LONGEST_STEM}), n -> n <= length(word)),
    n -> left(word, n) || '*'
)"""


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights. A term ending in ``*`` is matched as a prefix.

    ``toxic_density`` is the weight per word at which the score reaches ``TOXICITY_THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    toxic_density: float = 0.005

    def density(self, text: Column | str) -> Column:
        """Return the total weight of each text's matches, divided by its smoothed word count."""
        prepare_workers(SparkSession.active())

        @F.arrow_udf("double")
        def lexicon_density(batch: pa.Array) -> pa.Array:
            automaton = self._automaton()
            return pa.array(
                [_compute_density(automaton, text.as_py()) for text in batch],
                pa.float64(),
            )

        return lexicon_density(to_valid_utf8(text))

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 that increases with the density.

        The score is 0 if the text is null or empty, or if the lexicon is empty. Long texts are not
        truncated. Rows are scored independently, so duplicate rows get the same score.
        """
        return 1 - F.pow(
            F.lit(1 - TOXICITY_THRESHOLD), self.density(text) / self.toxic_density
        )

    def _automaton(self) -> Automaton:
        """Build an automaton mapping each skeleton to its space-padded phrases and their weights.

        Exception phrases have a weight of ``None``.
        """
        automaton = Automaton()
        for phrase, weight in {
            **dict.fromkeys(self.exceptions),
            **self.weights,
        }.items():
            if normalised := " ".join(normalise_words(phrase)):
                padded = f" {normalised}" if phrase.endswith("*") else f" {normalised} "
                key = to_skeleton(padded)
                automaton.add_word(key, {**automaton.get(key, {}), padded: weight})
        automaton.make_automaton()
        return automaton


def _compute_density(automaton: Automaton, text: str) -> float:
    if not len(automaton):
        return 0.0
    words = normalise_words(text)
    padded = f" {' '.join(words)} "
    matches: dict[int, float] = {}
    exempt_offsets: set[int] = set()
    for end, phrases in automaton.iter(to_skeleton(padded)):
        for phrase, weight in phrases.items():
            start = end - len(phrase) + 1
            if not matches_phrase(padded[start : end + 1], phrase):
                continue
            if weight is None:
                exempt_offsets.update(range(start, end))
            else:
                matches[start] = max(weight, matches.get(start, 0.0))
    total_weight = sum(
        weight for start, weight in matches.items() if start not in exempt_offsets
    )
    return total_weight / (len(words) + _PRIOR_WORDS)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known: Lexicon = Lexicon({}),
    examples_per_class: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend a lexicon with toxic words and stems, and calibrate its density threshold.

    ``labels`` assigns 1 or 0 to a subset of ids. Benign words that start with a learned stem become
    exceptions. At most ``examples_per_class`` texts are sampled per label, and every term supported
    by the sample is kept. If several thresholds separate the classes equally well, the lowest is
    used.

    Null labels and ids are ignored, an id with both labels counts as toxic, and duplicate ids
    resolve to the text that sorts last. If either class has no words, ``known`` is returned
    unchanged. A warning is logged whenever no term is learned.
    """
    labels = labels.groupBy(F.col(id_column).cast("long").alias("doc_id")).agg(
        (F.max(F.col(label_column).cast("int")) == 1).alias("toxic")
    )
    examples = _sample_examples(
        select_texts(docs, id_column, text_column), labels, examples_per_class
    )
    counts = _count_word_contexts(examples, known.exceptions)
    n_toxic, n_clean, vocab_size = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    terms = (
        _find_discriminative_terms(counts, n_toxic, n_clean, vocab_size).collect()
        if n_toxic and n_clean
        else []
    )
    if not terms:
        message = (
            "The labels teach no toxic term; only the %d known ones will be matched"
        )
        logging.getLogger(__name__).warning(message, len(known.weights))
    if not n_toxic or not n_clean:
        return known
    learned_weights = _drop_overlapping_terms(terms)
    stem_exceptions = [
        word
        for (word,) in _find_stem_exceptions(
            counts, learned_weights, n_toxic / n_clean
        ).collect()
    ]
    lexicon = Lexicon(
        {**learned_weights, **known.weights}, [*known.exceptions, *stem_exceptions]
    )
    labelled_densities = examples.select(lexicon.density("text"), "toxic").collect()
    return replace(
        lexicon,
        toxic_density=_find_best_threshold(labelled_densities) or known.toxic_density,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Draw a deterministic stratified sample, broadcasting at most ``2 * max_per_class`` rows."""
    labels = write_scratch_table(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    grouped = docs.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    n_partitions = shuffle_partitions(docs.sparkSession)
    return write_scratch_table(
        grouped.agg(F.max("text").alias("text")).repartition(n_partitions, "doc_id")
    )


def _count_word_contexts(examples: DataFrame, exceptions: Sequence[str]) -> DataFrame:
    """Count the distinct trigram contexts of each word, separately for toxic and clean texts.

    Duplicates and boilerplate repeat the same contexts, so they are counted only once.
    """
    harmless = [f" {' '.join(normalise_words(phrase))} " for phrase in exceptions]
    schema = "word string, context long, toxic boolean, doc_id long"
    contexts = map_chunks(
        examples, partial(_extract_contexts, harmless=harmless), schema
    )
    return write_scratch_table(
        contexts.groupBy("word", "context", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("word")
        .agg(
            F.expr("count_if(toxic) AS toxic"),
            F.expr("count_if(NOT toxic) AS clean"),
            F.expr("min(if(toxic, doc_id, NULL)) AS first_doc"),
            F.expr("max(if(toxic, doc_id, NULL)) AS last_doc"),
        )
    )


def _extract_contexts(examples: pa.RecordBatch, harmless: Sequence[str]) -> Columns:
    normalised_texts = []
    for text in examples["text"].to_pylist():
        padded = f"^ {' '.join(normalise_words(text))} $"
        for phrase in harmless:
            padded = padded.replace(phrase, " ")
        normalised_texts.append(padded)
    words = Words.of(pa.array(normalised_texts, pa.string()))
    example_idx, start = window_starts(words.offsets, 3)
    label_columns = (examples[name].take(example_idx) for name in ("toxic", "doc_id"))
    return (
        words.values.take(start + 1),
        fingerprints(words.hashes(), 3)[start],
        *label_columns,
    )


def _find_discriminative_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, vocab_size: int
) -> DataFrame:
    """Return toxic terms and their weights, ordered by descending log-likelihood ratio.

    A term must occur in multiple toxic texts and have a lift of at least ``_MIN_LIFT``. Its
    likelihood ratio must also be at least ``vocab_size``, to correct for multiple comparisons.
    """
    toxic_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = f"""
        toxic * ln(toxic / ((toxic + clean) * {toxic_rate}d))
        + nvl(clean * ln(clean / ((toxic + clean) * {1 - toxic_rate}d)), 0)
    """
    return (
        counts.withColumn("term", F.explode(F.expr(f"array_append({_STEMS}, word)")))
        .groupBy("term")
        .agg(
            F.expr("sum(toxic) AS toxic"),
            F.expr("sum(clean) AS clean"),
            F.expr("min(first_doc) < max(last_doc) AS widespread"),
        )
        .where(f"widespread AND toxic / {n_toxic} >= {_MIN_LIFT} * clean / {n_clean}")
        .withColumn("evidence", F.expr(log_likelihood_ratio))
        .where(F.col("evidence") >= log(vocab_size))
        .orderBy(F.desc("evidence"), F.expr("-length(rtrim('*', term))"), "term")
        .selectExpr(
            "term", f"toxic / (toxic + (clean + 0.5d) * {n_toxic / n_clean}d) AS weight"
        )
    )


def _find_stem_exceptions(
    counts: DataFrame, terms: Mapping[str, float], prior_odds: float
) -> DataFrame:
    """Return words that match a stem but are about as common in clean text as in toxic text."""
    stems = F.lit([term for term in terms if term.endswith("*")]).cast("array<string>")
    stem_matches = counts.where(F.arrays_overlap(F.expr(_STEMS), stems))
    benign_words = stem_matches.where(
        F.col("toxic") < F.col("clean") * prior_odds * _INNOCENT_LIFT
    )
    return benign_words.orderBy(F.desc("clean"), "word").select("word")


def _drop_overlapping_terms(terms: Sequence[tuple[str, float]]) -> dict[str, float]:
    """Drop each term that can match the same word as a previously selected term."""
    selected: dict[str, float] = {}
    seen_stems: set[str] = set()
    for term, weight in terms:
        bare_term = term.removesuffix("*")
        stems = {f"{bare_term[:n]}*" for n in range(1, _LONGEST_STEM + 1)}
        if term not in seen_stems and selected.keys().isdisjoint(stems):
            selected[term] = weight
            seen_stems |= stems
    return selected


def _find_best_threshold(
    labelled_densities: Sequence[tuple[float, bool]],
) -> float | None:
    """Return the midpoint between adjacent densities that best separates the two classes."""
    densities, labels = np.array(sorted(labelled_densities), float).T
    youden_j = np.cumsum(1 - labels) / np.sum(1 - labels) - np.cumsum(labels) / np.sum(
        labels
    )
    candidate_splits = np.flatnonzero(np.diff(densities))
    if not len(candidate_splits):
        return None
    best_split = candidate_splits[youden_j[candidate_splits].argmax()]
    return float(densities[best_split] + densities[best_split + 1]) / 2
