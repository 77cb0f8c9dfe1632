from __future__ import annotations

from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.language import TextLanes, LanguageModel, PhraseAutomaton
from lapledger.llm.queries import identify_languages
from tests.llm.corpora import random_text
from tests.support import read_rows

SCHEMA = "lang string, text string"
EXAMPLES = [
    (
        "en",
        "The weather was fine, and the children went down to the river with their mother.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder gingen mit ihrer Mutter hinunter zum Fluss.",
    ),
    ("ru", "Погода была хорошая, и дети пошли с матерью к реке."),
    ("tiny", "q" + " 1" * 500),
    ("digits", "123"),
    ("fr", None),
    (None, "Nobody labelled this."),
]


def predictions(model, documents, texts):
    rows = documents(enumerate(texts)).select("doc_id", model.predict("text")).collect()
    return [prediction for _, prediction in sorted(rows)]


def greedy_phrases(reference, text):
    phrase_count = 0
    phrase = None
    reference_bytes = reference.encode()
    for symbol in (bytes([byte]) for byte in text.encode()):
        if phrase is not None and phrase + symbol in reference_bytes:
            phrase += symbol
        else:
            phrase_count, phrase = phrase_count + 1, symbol
    return phrase_count


def assert_parses_greedily(reference, texts):
    lanes = TextLanes.of([text.encode() for text in texts])
    phrase_counts = PhraseAutomaton(reference.encode()).count_phrases(lanes)
    assert phrase_counts.tolist() == [greedy_phrases(reference, text) for text in texts]


@settings(max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_phrase_count_matches_greedy_parse(reference, text):
    assert_parses_greedily(reference, [text, text * 60, reference * 30])


def test_phrase_count_matches_greedy_parse_on_long_texts():
    reference = f"{random_text(1, 3000, 40)} {'a' * 700}"
    excerpt = reference[500:4500]
    assert greedy_phrases(reference, excerpt) == 1
    mixed_text = f"{random_text(3, 99)} {excerpt} é {excerpt}"
    assert_parses_greedily(
        reference,
        [excerpt, "a" * 9000, "w" * 256, random_text(2, 2000, 40), mixed_text],
    )


def test_classifies_edge_case_and_long_texts(cluttered, documents):
    model = LanguageModel.fit(cluttered(SCHEMA, EXAMPLES))
    assert model.languages == ("de", "en", "ru", "tiny")
    assert LanguageModel.fit(cluttered(SCHEMA, EXAMPLES[::-1] * 50)) == model
    cases = [
        ("THE MOTHER WENT WITH THE CHILD!", "en"),
        ("Дети были на реке", "ru"),
        (
            "the children went down " * 5000 + "die Kinder gingen hinunter " * 60_000,
            "de",
        ),
        *[("die Mutter\0war schön", "de")] * 2,
        *((text, "und") for text in (None, "", " 12 … 😀 ²")),
    ]
    results = predictions(model, documents, [text for text, _ in cases])
    assert [row.language for row in results] == [language for _, language in cases]
    assert all(
        row.score == 0 if row.language == "und" else 0 < row.score <= 1
        for row in results
    )


def test_ties_resolve_to_first_language(documents):
    model = LanguageModel(("a", "b"), (b" same ", b" same "))
    assert predictions(model, documents, ["same"])[0][:2] == ("a", 0)


def test_empty_input(cluttered, documents):
    model = LanguageModel.fit(cluttered(SCHEMA, []))
    assert predictions(model, documents, ["text"]) == [("und", 0, None)]
    assert predictions(model, documents, []) == []


def test_fit_limits_texts_per_language_without_truncation(cluttered):
    long_text = "lorem ipsum " * 5000
    rows = [
        ("long", long_text),
        ("many", long_text),
        *(("many", "x" * n) for n in range(1, 30)),
    ]
    model = LanguageModel.fit(cluttered(SCHEMA, rows), texts_per_language=5)
    assert model.references[0] == f" {long_text}".encode()
    assert len(model.references[1].split()) == 5


def test_held_out_accuracy(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_corpus, "documents")
    }
    rows = identify_languages(spark, sample_corpus).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: crc32(b"%d" % i) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
