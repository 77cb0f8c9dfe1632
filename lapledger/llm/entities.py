"""Pattern-based PII detection with character offsets, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(
        regexp_extract_all(reverse({_DIGITS}), '.', 0),
        (digit, i) -> int(if(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))
    ),
    0,
    (total, digit) -> total + digit
)"""


@dataclass(frozen=True)
class EntityType:
    """An entity type, defined by a Java regex and SQL expressions over the matched ``value``.

    ``valid`` validates a match and ``identity`` normalises it to a canonical identifier.
    ``clue`` is a substring prefilter: texts that do not contain it are skipped.
    """

    name: str
    pattern: str
    clue: str = ""
    valid: str = "true"
    identity: str = "lower(value)"


# The possessive quantifiers and lookbehinds do not affect what matches. They keep Java's regex
# engine linear and prevent stack overflows on long runs of letters or digits.
DEFAULT_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?+[0-9]){11,}+",
        valid=f"if(length({_DIGITS}) <= 19, {_LUHN_SUM} % 10 = 0, false)",
        identity=_DIGITS,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="+",
        valid=f"length({_DIGITS}) BETWEEN 9 AND 15",
        identity=_DIGITS,
    ),
)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Build a case-insensitive, whole-word entity type from phrases such as names or diagnoses."""
    longest_first = sorted(filter(None, phrases), key=len, reverse=True)
    escaped = (
        "".join(rf"\x{{{ord(c):x}}}" for c in phrase) for phrase in longest_first
    )
    alternation = "|".join(escaped) or "(?!)"
    return EntityType(
        name, f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )


def find_entities(
    docs: DataFrame, entity_types: Sequence[EntityType], context_chars: int
) -> DataFrame:
    """Find each entity type's leftmost, non-overlapping matches in ``text`` and keep valid ones.

    Returns ``doc_id``, ``kind``, ``start``, ``end``, ``entity`` (the canonical identifier),
    ``wording`` (a hash of the text) and ``context`` (the match and the whole words around it).
    """
    match_structs = (
        F.when(
            F.col("text").contains(entity_type.clue)
            & F.col("text").rlike(entity_type.pattern),
            F.struct(
                F.lit(entity_type.name).alias("kind"),
                F.xxhash64("text").alias("wording"),
                split_on_pattern(entity_type.pattern).alias("pieces"),
            ),
        )
        for entity_type in entity_types
    )
    matches = explode_matches(
        docs.select("doc_id", F.inline(F.array_compact(F.array(*match_structs))))
    )

    def build_expr_by_type(field: str) -> Column:
        cases = (
            F.when(F.col("kind") == t.name, F.expr(getattr(t, field)))
            for t in entity_types
        )
        return F.coalesce(*cases)

    def trim_context(
        gap_column: str, substring_fn: str, partial_word_pattern: str
    ) -> Column:
        trimmed = F.regexp_replace(
            F.expr(f"{substring_fn}({gap_column}, {context_chars + 1})"),
            partial_word_pattern,
            "",
        )
        return F.when(
            F.length(gap_column) <= context_chars, F.col(gap_column)
        ).otherwise(trimmed)

    before = trim_context("before", "right", rf"\A{TERM_CHARACTER}+")
    after = trim_context("after", "left", rf"{TERM_CHARACTER}+\z")
    matches_with_context = matches.withColumn(
        "context", F.concat(before, "value", after)
    )
    return (
        with_match_offsets(matches_with_context)
        .where(build_expr_by_type("valid"))
        .withColumn("entity", F.concat_ws(":", "kind", build_expr_by_type("identity")))
        .select("doc_id", "kind", "start", "end", "entity", "wording", "context")
    )


def split_on_pattern(pattern: str) -> Column:
    """Split ``text`` into a struct of regex ``matches`` and the unmatched ``gaps`` around them."""
    return F.struct(
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("matches"),
        F.split("text", pattern).alias("gaps"),
    )


def explode_matches(split_docs: DataFrame) -> DataFrame:
    """Explode ``pieces`` to one row per match, with ``number``, ``value`` and the adjacent gaps."""
    zip_expr = """arrays_zip(
        pieces.matches,
        slice(pieces.gaps, 1, size(pieces.matches)),
        slice(pieces.gaps, 2, size(pieces.matches))
    )::array<struct<value: string, before: string, after: string>>"""
    exploded = split_docs.selectExpr(
        "* EXCEPT (pieces)", f"posexplode({zip_expr}) AS (number, found)"
    )
    return exploded.selectExpr("* EXCEPT (found)", "found.*")


def with_match_offsets(matches: DataFrame) -> DataFrame:
    """Replace the gaps with ``start`` and ``end`` code point offsets, using cumulative lengths."""
    with_lengths = matches.withColumn("step", F.length("before") + F.length("value"))
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end_offset = F.sum("step").over(
        match_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = with_lengths.drop("before", "after").withColumn(
        "end", end_offset
    )
    return with_end_offsets.withColumn("start", F.col("end") - F.length("value"))
