"""Information-theoretic text sanitisation using only built-in Spark functions.

Redacting an address is of little use if a word that only ever occurs next to it remains. Following
Sánchez and Batet ("C-sanitized: a Privacy Model for Document Redaction and Sanitization", 2016),
corpus statistics are used to estimate how much a term t discloses about a protected entity c:

    disclosure(c, t) = PMI(c, t) / IC(c) = log(p(c, t) / (p(c) * p(t))) / -log(p(c))

The score is 0 for an unrelated term and approaches 1 for one that always co-occurs with the entity.
Probabilities are relative document frequencies, and a term and an entity co-occur in a document if
they appear near each other. Each term's document frequency is smoothed with a pseudocount of 0.5,
so that sparse evidence carries little weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.entities import (
    DEFAULT_ENTITY_TYPES,
    TERM_CHARACTER,
    EntityType,
    split_on_pattern,
    find_entities,
    explode_matches,
    with_match_offsets,
)
from lapledger.llm.tables import select_texts_by_id, write_scratch_table
from lapledger.operators.combine import disable_broadcast
from lapledger.operators.salting import join_summary_salted, sample_keys

TERM_KIND = "term"

# Disclosing terms are broadcast up to this measured size; above it, a salted shuffle join is used.
BROADCAST_BYTES = 16 << 20

_TERM_PATTERN = f"{TERM_CHARACTER}+"
_PRIOR_DOCS = 0.5

# Patterns that classify a term by its surface form.
TERM_CLASS_PATTERNS = {"NUMBER": r"\p{N}+", "NAME": rf"\p{{Lu}}{TERM_CHARACTER}*"}


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity types to protect and the disclosure thresholds for related terms.

    A term whose disclosure reaches ``generalise_at`` is replaced with the label of the first entry
    in ``classes`` whose pattern fully matches it. Classes are scored the same way as terms. The
    term is removed instead if its class also reaches that threshold, if it has no class, or if its
    disclosure reaches ``remove_at``.

    A term is a candidate only if it occurs within ``context_chars`` of an entity in at least
    ``min_support`` distinct texts, so duplicates of one chance co-occurrence are not evidence.
    """

    kinds: Sequence[EntityType] = DEFAULT_ENTITY_TYPES
    classes: Mapping[str, str] = field(default_factory=TERM_CLASS_PATTERNS.copy)
    generalise_at: float = 0.85
    remove_at: float = 0.93
    min_support: int = 2
    context_chars: int = 60


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Redact protected entities and every occurrence of the terms that disclose them.

    Returns one row per document with ``doc_id``, the sanitised ``text``, and ``spans``. Each span
    has ``kind``, ``start``, ``end`` (code points, exclusive) and ``replacement``. Spans are sorted
    by start, then by the order of ``policy.kinds``. Disclosing terms have the kind 'term'. Entities
    of different kinds may overlap; terms inside an entity are omitted.

    Null text is treated as empty, and texts are scanned in full regardless of length. Rows with a
    null id are dropped, and duplicate ids keep the lexicographically greatest text. Empty input
    returns an empty result.
    """
    docs = select_texts_by_id(docs, id_column, text_column)
    mentions = write_scratch_table(
        find_entities(docs, policy.kinds, policy.context_chars)
    )
    entity_spans = mentions.selectExpr(
        "doc_id", "kind", "start", "end", "'[' || upper(kind) || ']' AS replacement"
    )
    spans = entity_spans.unionByName(
        _find_term_spans(docs, find_disclosing_terms(docs, mentions, policy))
    )
    spans_by_doc = write_scratch_table(
        _collect_spans(spans, [*(kind.name for kind in policy.kinds), TERM_KIND])
    )
    # Avoid a broadcast: spans grow with the corpus but compress so well that Spark underestimates
    # their size.
    return _replace_spans(docs.join(disable_broadcast(spans_by_doc), "doc_id", "left"))


def find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with ``disclosure`` and ``replacement``."""
    # Add one so that an entity present in every document still has non-zero information content.
    corpus_size = float(docs.count() + 1)
    doc_terms = F.array_distinct(
        F.transform(
            _extract_terms_and_labels("text", policy), lambda term: F.lower(term)
        )
    )
    terms = docs.select(F.explode(doc_terms).alias("term"))
    term_counts = write_scratch_table(
        terms.groupBy("term").agg(F.expr("count(*) AS term_docs"))
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.expr("count(DISTINCT doc_id) AS entity_docs")
    )
    context_term = F.explode(_extract_terms_and_labels("context", policy)).alias(
        "spelling"
    )
    min_spelling = F.expr("min(spelling) AS spelling")
    cooccurrences = write_scratch_table(
        mentions.select("entity", "wording", "doc_id", context_term)
        .groupBy("entity", F.expr("lower(spelling) AS term"), "wording")
        .agg(F.expr("count(DISTINCT doc_id) AS docs"), min_spelling)
        .groupBy("entity", "term")
        .agg(
            F.expr("sum(docs) AS shared_docs"),
            F.expr("count(*) AS support"),
            min_spelling,
        )
        .where(F.col("support") >= policy.min_support)
    )
    # Salt both joins for skew: an address in a footer co-occurs with a huge number of terms, and a
    # common word with most entities.
    pair_counts = cooccurrences
    sample = sample_keys(cooccurrences)
    for join_key, salt_column, counts in (
        ("entity", "term", entity_counts),
        ("term", "entity", term_counts),
    ):
        pair_counts = join_summary_salted(
            pair_counts,
            counts,
            [join_key],
            "inner",
            spread_by=salt_column,
            sample=sample,
        )
    confidence = F.col("shared_docs") / (
        F.greatest("term_docs", "shared_docs") + _PRIOR_DOCS
    )
    disclosure = 1 + F.log(confidence) / F.log(corpus_size / F.col("entity_docs"))
    scored = pair_counts.select(
        "entity", "term", "spelling", disclosure.alias("disclosure")
    )
    disclosing_pairs = write_scratch_table(
        scored.where(F.col("disclosure") >= policy.generalise_at)
    )
    return write_scratch_table(_with_replacements(disclosing_pairs, policy))


def _with_replacements(
    disclosing_pairs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Choose each term's replacement from the above-threshold entity-term and entity-label pairs."""
    is_label = F.col("term").startswith("[")
    labels = disclosing_pairs.where(is_label).selectExpr(
        "entity", "spelling AS label", "true AS telling"
    )
    terms = disclosing_pairs.where(~is_label).withColumn(
        "label", F.get(_extract_class_labels("spelling", policy), 0)
    )
    by_term = join_summary_salted(
        terms, labels, ["entity", "label"], spread_by="term"
    ).groupBy("term")
    should_remove = F.max("telling").isNotNull() | (
        F.max("disclosure") >= policy.remove_at
    )
    replacement = F.coalesce(F.when(~should_remove, F.min("label")), F.lit("[REMOVED]"))
    return by_term.agg(
        F.max("disclosure").alias("disclosure"), replacement.alias("replacement")
    )


def _extract_distinct_terms(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))


def _extract_class_labels(text: str, policy: SanitisationPolicy) -> Column:
    """Return the bracketed label of each class that matches a term in the text."""
    # The lookahead comes first because it fails fast at most positions.
    whole_term_template = "(?=(?:{0}))(?<!{1})(?:{0})(?!{1})"
    labels = (
        F.when(
            F.col(text).rlike(whole_term_template.format(pattern, TERM_CHARACTER)),
            f"[{label}]",
        )
        for label, pattern in policy.classes.items()
    )
    return F.array_compact(F.array(*labels).cast("array<string>"))


def _extract_terms_and_labels(text: str, policy: SanitisationPolicy) -> Column:
    return F.concat(_extract_distinct_terms(text), _extract_class_labels(text, policy))


def _explode_doc_terms(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        "doc_id", F.explode(_extract_distinct_terms("text")).alias("spelling")
    )
    return exploded.selectExpr("doc_id", "lower(spelling) AS term")


def _find_term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Find spans of disclosing terms, computing offsets only for documents that contain one."""
    terms_bytes = terms.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0

    def join_terms(df: DataFrame) -> DataFrame:
        if terms_bytes <= BROADCAST_BYTES:
            return df.join(F.broadcast(terms), "term")
        sample = _explode_doc_terms(sample_keys(docs))
        return join_summary_salted(
            df,
            terms,
            ["term"],
            "inner",
            spread_by="doc_id",
            sample=sample,
            large_summary=True,
        )

    matched_ids = write_scratch_table(
        join_terms(_explode_doc_terms(docs)).select("doc_id").distinct()
    )
    split_docs = docs.join(matched_ids, "doc_id", "left_semi").select(
        "doc_id",
        F.lit(TERM_KIND).alias("kind"),
        split_on_pattern(_TERM_PATTERN).alias("pieces"),
    )
    matches = join_terms(
        with_match_offsets(explode_matches(split_docs)).withColumn(
            "term", F.lower("value")
        )
    )
    return matches.select("doc_id", "kind", "start", "end", "replacement")


def _collect_spans(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each document's sorted spans. ``covered`` is the maximum end of preceding spans."""
    ranked = spans.withColumn("rank", F.array_position(F.lit(kinds), F.col("kind")))
    window = Window.partitionBy("doc_id").orderBy("start", "rank")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_struct = F.struct("start", "rank", "kind", "end", "replacement", "covered")
    return (
        ranked.withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .where(f"kind != '{TERM_KIND}' OR end > covered")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(span_struct)).alias("found"),
            F.max("end").alias("tail"),
        )
    )


def _replace_spans(docs: DataFrame) -> DataFrame:
    """Replace the spans. Slicing a character array is linear; each ``substr`` rescans from 0."""
    segments_expr = """transform(found, span ->
        array_join(slice(characters, span.covered + 1, greatest(span.start - span.covered, 0)), '')
        || if(span.end > span.covered, span.replacement, '')
    )"""
    suffix_expr = "slice(characters, tail + 1, size(characters) - tail)"
    spans_expr = "transform(found, span -> struct(span.kind, span.start, span.end, span.replacement))"
    with_chars = docs.withColumn(
        "characters", F.expr("if(found IS NULL, NULL, split(text, ''))")
    )
    return with_chars.selectExpr(
        "doc_id",
        f"if(found IS NULL, text, array_join(concat({segments_expr}, {suffix_expr}), '')) AS text",
        f"nvl({spans_expr}, array()) AS spans",
    )
