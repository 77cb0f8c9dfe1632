"""Fuzzy name matching without an all-pairs comparison.

These operators take *distinct* names, so a very common name costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.text import trigrams
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.pairs import tiled_join
from lapledger.sources.scratch import materialize

# Candidate filters lower the threshold by this much so that rounding errors cannot drop a match.
_EPSILON = 1e-9


def with_deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into a ``typo_key`` for its name and for each single-character deletion.

    Names one edit apart always share a key. Only names within two edits share a key, so the
    number of names per key is bounded by the alphabet, regardless of the table size.
    """
    # Deleting any character in a run of repeats gives the same string, so delete only the last.
    is_run_end = f"_cut >= length({column}) OR substr({column}, _cut, 1) != substr({column}, _cut + 1, 1)"
    deletion_expr = f"concat(substr({column}, 1, _cut - 1), substr({column}, _cut + 1))"
    return (
        df.selectExpr("*", f"explode(sequence(1, length({column}) + 1)) AS _cut")
        .where(is_run_end)
        .selectExpr(*df.columns, f"xxhash64({deletion_expr}) AS typo_key")
    )


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all name pairs ``a``, ``b`` with a Levenshtein distance of at most 1."""
    a = materialize(with_deletion_keys(left.toDF("a"), "a"))
    b = a if right is left else materialize(with_deletion_keys(right.toDF("b"), "b"))
    candidates = tiled_join(a, b.toDF("b", "typo_key"), ["typo_key"])
    return (
        candidates.where("a = b OR levenshtein(a, b, 1) = 1")
        .select("a", "b")
        .distinct()
    )


def trigram_similarity(a: str, b: str) -> Column:
    """Return the Jaccard similarity of the trigram sets of two name columns."""
    grams_a, grams_b = trigrams(a), trigrams(b)
    return F.try_divide(
        F.size(F.array_intersect(grams_a, grams_b)),
        F.size(F.array_union(grams_a, grams_b)),
    )


def similar_names(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``a``, ``b`` of non-empty names with trigram ``similarity`` >= ``threshold``.

    Uses prefix filtering, which has no false negatives: with trigrams sorted rarest first, similar
    names must share two in their prefixes, so the trigram pairs in each prefix serve as blocking
    keys. Single trigrams are not selective enough, as each occurs in a fixed fraction of all names.
    """
    relaxed_threshold = threshold - _EPSILON
    names = union_all(
        df.toDF("name").withColumn("side", F.lit(side))
        for side, df in zip("ab", (left, right))
    )
    blocking_keys = materialize(rare_trigram_pairs(names, relaxed_threshold))
    a, b = (
        blocking_keys.where(F.col("side") == side).selectExpr(
            "pair",
            f"name AS {side}",
            *(f"{c} AS {c}_{side}" for c in ("size", "rest", "bits")),
        )
        for side in "ab"
    )
    # Each differing signature bit implies a trigram that occurs in only one of the two names.
    max_overlap = (
        "least(rest_a, rest_b, (size_a + size_b - bit_count(bits_a ^ bits_b)) / 2)"
    )
    might_match = f"{max_overlap} >= (size_a + size_b) * {relaxed_threshold / (1 + relaxed_threshold)}D"
    candidates = (
        tiled_join(a, b, ["pair"]).where(might_match).select("a", "b").distinct()
    )
    scored = candidates.withColumn("similarity", trigram_similarity("a", "b"))
    return scored.where(F.col("similarity") >= threshold)


def rare_trigram_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Explode each ``name`` into one row per trigram ``pair`` that could be a match's rarest.

    Also adds ``size`` (the name's trigram count), ``rest`` (an upper bound on the overlap of such
    a match) and ``bits`` (a 64-bit signature in which each trigram flips one bit).
    """
    signature_expr = (
        "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, hash(gram) & 63))"
    )
    name_grams = names.withColumn("grams", trigrams("name")).selectExpr(
        "*", "size(grams) AS size", f"{signature_expr} AS bits"
    )
    name_grams = materialize(
        name_grams.withColumn("gram", F.explode("grams")).drop("grams")
    )
    frequency_window = Window.partitionBy(*names.columns).orderBy(
        F.desc("count"), "gram"
    )
    # Append an empty trigram to names that can match on just one, so they still share a pair.
    padding_expr = (
        f"array_repeat(struct(0 AS rest, '' AS gram), int(size * {threshold}D <= 1))"
    )
    prefixes = (
        join_summary(name_grams, name_grams.groupBy("gram").count(), ["gram"])
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(F.col("rest") + 1 >= F.col("size") * threshold)
        .groupBy(*names.columns, "size", "bits")
        .agg(
            F.expr(
                f"concat(sort_array(collect_list((rest, gram)), false), {padding_expr}) AS grams"
            )
        )
    )
    pairs = prefixes.selectExpr("*", "posexplode(grams) AS (place, second)").selectExpr(
        "*", "explode(slice(grams, 1, place)) AS first"
    )
    pair_exprs = "xxhash64(first.gram, second.gram) AS pair", "second.rest + 1 AS rest"
    return pairs.selectExpr(*names.columns, "size", "bits", *pair_exprs)
