from __future__ import annotations

import re
from random import Random

import pytest

from lapledger.llm.folding import normalise_words
from lapledger.llm.queries import score_toxicity
from lapledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    _find_best_threshold,
    learn_lexicon,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import to_multiset, read_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def evaluate(column, documents, texts):
    rows = documents(enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


# All insults in this file, including their obfuscated forms, are synthetic test data.
@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("M0R0N!!! l0$3r, tr@sh; id!ot$$$", "moron loser trash idiot"),
        (
            "mоrоn ΜΟRΟΝ ｍｏｒｏｎ 𝐦𝐨𝐫𝐨𝐧 mo\u200br\u0336on",
            "moron moron moron moron moron",
        ),
        ("!Call 455 for $5!", "call 455 for 5"),
        ("AÑO an\u0303o ano", "año año ano"),
        ("", ""),
    ],
)
def test_word_normalisation(text, folded):
    assert normalise_words(text) == folded.split()


def test_density_applies_weights_exceptions_and_length_normalisation(documents):
    lexicon = Lexicon({"trash": 1, "idiot*": 2, "idiot": 3, "loser": 4, "shut up": 5})
    cases = {
        "trash trash": 2 / 102,
        "Idiot, idiotic 1d10ts": 7 / 103,
        "1oser, SHUT\nup": 9 / 103,
        "a trash can, you trash": 1 / 105,
        "closer trashy shut": 0,
        "word " * 299_899 + "loser": 4 / 300_000,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0),
    }
    assert evaluate(lexicon.density("text"), documents, cases) == pytest.approx(
        [*cases.values()]
    )


def test_density_matches_regex_search_when_digit_one_replaces_i_or_l(documents):
    long_phrase = "silly little illiterate imbecilic villain"
    weights = {
        long_phrase: 7,
        "little": 1,
        "vill*": 2,
        "villain": 3,
        "ail": 4,
        "all": 5,
    }
    exceptions = ["little village", "all in"]
    rng = Random(0)
    phrases = [*weights, *exceptions, "ali", "iittle", "villas", "word"]
    texts = [
        long_phrase[:i] + "1" + long_phrase[i + 1 :]
        for i, letter in enumerate(long_phrase)
        if letter in "il"
    ]
    for _ in range(300):
        text = " ".join(rng.choices(phrases, k=8)).replace("*", "")
        texts.append(
            re.sub("[il]", lambda match: rng.choice([match[0]] * 3 + ["1"]), text)
        )

    def find_spans(phrase, text):
        pattern = re.sub("[il]", r"[\g<0>1]", phrase).replace("*", r"\w*")
        return [match.span(1) for match in re.finditer(rf"\b(?=({pattern})\b)", text)]

    def compute_density(text):
        exception_spans = [
            range(*span) for phrase in exceptions for span in find_spans(phrase, text)
        ]
        terms_by_weight = sorted(weights, key=weights.get)
        match_weights = {
            start: weights[term]
            for term in terms_by_weight
            for start, _ in find_spans(term, text)
        }
        total = sum(
            w
            for start, w in match_weights.items()
            if not any(start in span for span in exception_spans)
        )
        return total / (len(text.split()) + 100)

    actual = evaluate(Lexicon(weights, exceptions).density("text"), documents, texts)
    assert actual == pytest.approx([compute_density(text) for text in texts])
    assert actual[0] == pytest.approx(11 / 105)


def test_selects_lowest_threshold_on_ties():
    assert (
        _find_best_threshold([(0.0, False), (1.0, True), (2.0, False), (3.0, True)])
        == 0.5
    )
    assert _find_best_threshold([(1.0, False), (1.0, True)]) is None


def test_score_equals_threshold_at_toxic_density(documents):
    score = Lexicon({"trash": 1}, toxic_density=1 / 101).score("text")
    texts = [None, "trash", "trash", "trash " * 1000]
    assert evaluate(score, documents, texts) == pytest.approx(
        [0, TOXICITY_THRESHOLD, TOXICITY_THRESHOLD, 1]
    )
    assert evaluate(score, documents, []) == []


def test_learns_words_and_stems_without_overfitting_to_near_duplicates(
    documents, cluttered
):
    insults = ["snork", "blarghy", "blarghed", "blarghing"]
    toxic_texts = [
        f"{random_text(i, 20, 50)} {insults[i % 4]} {random_text(i + 500, 20, 50)}"
        for i in range(40)
    ]
    near_duplicates = [f"a zebra called me snork {i}" for i in range(30)]
    clean_texts = [random_text(i, 40, 50) for i in range(100, 400)] + [
        *EDGE_CASE_TEXTS,
        "Visit Blarghton",
    ]
    rows = list(enumerate(toxic_texts + near_duplicates + clean_texts))
    labels = [(i, int(i < 70)) for i, _ in rows] + [
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents([*rows, rows[0], (None, "snork")])
    lexicon = learn_lexicon(
        docs_df, cluttered(LABELS_SCHEMA, labels), known=Lexicon({"oaf": 2})
    )
    assert lexicon.weights.keys() == {"snork", "blargh*", "oaf"}
    texts = ["You BL4RGHER", "a zebra", "Blarghton"]
    assert evaluate(lexicon.score("text") >= TOXICITY_THRESHOLD, documents, texts) == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_learns_no_terms_from_too_few_labels(documents, cluttered, labels, caplog):
    lexicon = learn_lexicon(
        documents({0: "some words", 1: "others"}), cluttered(LABELS_SCHEMA, labels)
    )
    assert evaluate(lexicon.score("text"), documents, ["some words"]) == [0]
    assert "no toxic term" in caplog.text


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_corpus, corpus_folder
):
    labels = read_rows(sample_corpus, "labels")
    ground_truth = {row["doc_id"]: row["toxic"] for row in labels}
    rows = score_toxicity(spark, sample_corpus).collect()
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    }
    flagged_ids = {i for i, predicted in held_out_predictions.items() if predicted}
    assert all(ground_truth[i] for i in flagged_ids)
    # Some garbled sample texts are labelled toxic but no longer contain any toxic words.
    intact_toxic_ids = held_out_predictions.keys() & {
        row["doc_id"] for row in labels if row["toxic"] and row["quality"]
    }
    assert len(intact_toxic_ids) >= 10 and intact_toxic_ids <= flagged_ids

    flipped_labels = [
        {"doc_id": i, "toxic": label ^ (i in held_out_predictions)}
        for i, label in ground_truth.items()
    ]
    folder = corpus_folder(
        documents=read_rows(sample_corpus, "documents"), labels=flipped_labels
    )
    assert to_multiset(score_toxicity(spark, folder)) == to_multiset(rows)
