from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import inf, log
from random import Random

import pytest

from lapledger.llm import sanitising
from lapledger.llm.entities import DEFAULT_ENTITY_TYPES, entity_type_from_phrases
from lapledger.llm.queries import find_personal_data
from lapledger.llm.sanitising import TERM_CLASS_PATTERNS, SanitisationPolicy, sanitise
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import to_multiset, read_rows, records

# All names, addresses, card numbers and phone numbers in this module are synthetic test data.
TEXT_FRAGMENTS = [
    *"0123456789 .-+@()_a\n😀é",
    *(
        "ann.lee@mail.example.org",
        "b@c.d",
        "10.0.0.255",
        "1.2.3.256",
        "000000000000255.1.1.1",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "+1 (555) 010-0199",
    ),
]


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_card(text):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(text)[::-1])
    )
    return 12 <= len(digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def brute_force(text):
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("corpus", ["sample", "jumbled", "empty"])
def test_pii_query_matches_regex_reference(spark, sample_corpus, corpus_folder, corpus):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    rows = records("doc_id text", *enumerate(texts)) if corpus == "jumbled" else []
    corpus_dir = sample_corpus if corpus == "sample" else corpus_folder(documents=rows)
    expected = {
        doc["doc_id"]: brute_force(doc["text"])
        for doc in read_rows(corpus_dir, "documents")
    }
    results = find_personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(expected)
    for row in results:
        spans = expected[row.doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == entity_type for span in spans) for entity_type in RULES
        ]
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised_spans
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_quasi_identifiers_are_removed_or_generalised(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitising, "BROADCAST_BYTES", broadcast_bytes)
    cases = {
        "😀 Ask Zoltán in Marlow: z@example.org": "😀 Ask [REMOVED] in [NAME]: [EMAIL]",
        "z@example.org is ZOLTÁN of Marlow.": "[EMAIL] is [REMOVED] of [NAME].",
        "Marlow is not Marlowe": "[NAME] is not Marlowe",
        "Yves Quentin is on 10.0.0.1": "Yves Quentin is on [IP]",
        "Forward the invoice to a@example.org": "Forward the invoice to [EMAIL]",
    }
    filler_texts = [
        f"Ask in the market of example org if n{i} is on" for i in range(94)
    ]
    texts = [*cases, "Yves Quentin is on 10.0.0.1", "Ask Yves", *filler_texts]
    # Marlow appears in three documents and co-occurs with the address in two, for a disclosure score of
    # 1 + ln(2/3.5) / ln(102/2) = 0.858. Yves has the same counts, but co-occurs only in duplicate texts.
    rows = sanitise(documents(enumerate(texts))).collect()
    assert [row.text for row in sorted(rows)] == [
        cases.get(text, text) for text in texts
    ]
    spans = [span[:3] for span in min(rows).spans]
    assert spans == [("term", 6, 12), ("term", 16, 22), ("email", 24, 37)]


def reference_replacements(texts, policy):
    """Yield expected (term, replacement) pairs, assuming each text fits in the co-occurrence window."""
    class_patterns = {**policy.classes, "NUMBER": r"\d+", "NAME": r"[A-Z]\w*"}

    def get_labels(term):
        return [
            f"[{label}]"
            for label, pattern in class_patterns.items()
            if re.fullmatch(pattern, term)
        ]

    def extract_terms(text):
        return {
            term
            for word in re.findall(r"\w+", text)
            for term in (word, *get_labels(word))
        }

    term_doc_freq = Counter(term for text in texts for term in extract_terms(text))
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for text in texts:
        for entity in {text[start:end] for _, start, end in brute_force(text)}:
            entity_doc_freq[entity] += 1
            for term in extract_terms(text.replace(entity, " ")):
                cooccurrences[entity, term].append(text)
    risky_terms = defaultdict(dict)
    for (entity, term), supporting_texts in cooccurrences.items():
        information_content = log((len(texts) + 1) / entity_doc_freq[entity])
        disclosure = (
            1
            + log(len(supporting_texts) / (term_doc_freq[term] + 0.5))
            / information_content
        )
        if (
            disclosure >= policy.generalise_at
            and len(set(supporting_texts)) >= policy.min_support
        ):
            risky_terms[term][entity] = disclosure
    for term, entity_scores in risky_terms.items():
        label = next(iter(get_labels(term)), None)
        is_label_safe = label and entity_scores.keys().isdisjoint(
            risky_terms.get(label, ())
        )
        yield term, (
            label
            if is_label_safe and max(entity_scores.values()) < policy.remove_at
            else "[REMOVED]"
        )


def test_term_spans_match_reference_implementation(documents):
    rng, texts = Random(0), [f"The {random_text(i, 4, 30)} {i % 9}" for i in range(400)]
    for person_id in range(40):
        attributes = [
            f"Name{person_id}",
            f"{person_id + 700}",
            f"hobby{person_id}",
            f"town{person_id}",
        ]
        for _ in range(rng.randint(1, 6)):
            context = " ".join(rng.sample(attributes, 3))
            texts.append(
                f"{context} p{person_id}@example.org {random_text(len(texts), 2, 3000)}"
            )
        texts += [
            f"Also {attribute}"
            for attribute in attributes
            for _ in range(rng.randrange(3))
        ]
    texts += [f"{word} shire z@example.org" for word in "abcd"] + ["shire", "A shire"]
    policy = SanitisationPolicy(
        classes={"COUNTY": "shire", "TOWN": r"town\d+", **TERM_CLASS_PATTERNS}
    )
    replacements = dict(reference_replacements(texts, policy))
    assert {*replacements.values()} == {"[REMOVED]", "[NAME]", "[NUMBER]", "[TOWN]"}
    assert replacements["shire"] == "[REMOVED]"
    for doc_id, _, spans in sanitise(documents(enumerate(texts)), policy).collect():
        redacted_matches = (
            m for m in re.finditer(r"\w+", texts[doc_id]) if m[0] in replacements
        )
        expected = [
            ("term", *match.span(), replacements[match[0]])
            for match in redacted_matches
        ]
        assert [tuple(span) for span in spans if span.kind == "term"] == expected


def test_handles_overlaps_custom_entities_long_texts_and_duplicate_ids(documents):
    repetitive_text = (
        f"{'a' * 300_000} @ {'1' * 300_000} x {'1 ' * 100_000} x +{'1.' * 100_000} x"
    )
    cases = {
        "+1 555 010 0199@example.org!": "[PHONE][EMAIL]!",
        "Dr. Ann Lee, Drx Ann Lee or Dr. Ann Leeds": "[PERSON], Drx Ann Lee or Dr. Ann Leeds",
        f"{repetitive_text} a@{'b.' * 100_000}c": f"{repetitive_text.replace('1.' * 4, '[IP].')} [EMAIL]",
        None: "",
        "": "",
    }
    rows = [*enumerate(cases), (3, None), (1, "A lesser text"), (None, "a@example.org")]
    entity_types = [
        *DEFAULT_ENTITY_TYPES,
        entity_type_from_phrases("person", ["dr. ann lee"]),
    ]
    policy = SanitisationPolicy(kinds=entity_types, generalise_at=inf)
    result_df = sanitise(documents(rows), policy).select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset(enumerate(cases.values()))
