"""Range and Bloom filters that reduce scans and shuffles when only some keys are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapledger.sources.scratch import materialize

# Limits on the keys (or key buckets) collected to the driver, and on the ranges in a filter.
LISTED_KEYS, MAX_RANGES = 2000, 64

# Maximum number of 64-bit words in a Bloom filter, which also caps the rows broadcast for it.
FILTER_WORDS = 1 << 20


def near_keys(rows: DataFrame, target_keys: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to ranges of ``column`` that cover all ``target_keys``, including null.

    The result may include non-matching rows. Unlike a join, range predicates can be pushed down,
    so Parquet skips the row groups and pages outside them: most of a table sorted by that column.
    ``target_keys`` should be materialized. Non-integer columns are not filtered.
    """
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return rows
    keys = target_keys.select(F.col(column).cast("long").alias("key"))
    for shift in range(0, 64, 9):
        buckets = (
            keys.select(F.shiftright("key", shift)).distinct().take(LISTED_KEYS + 1)
        )
        if len(buckets) <= LISTED_KEYS:
            break
    values = sorted(value for (value,) in buckets if value is not None)
    conditions = [
        f"(`{column}` >= {low << shift} AND `{column}` <= {((high + 1) << shift) - 1})"
        for low, high in _covering_ranges(values)
    ]
    if len(values) < len(buckets):
        conditions.append(f"`{column}` IS NULL")
    return rows.where(" OR ".join(conditions) or "false")


def _covering_ranges(values: list[int]) -> list[tuple[int, int]]:
    """Split sorted values at their largest gaps into at most ``MAX_RANGES`` inclusive ranges."""
    gaps = [i for i in range(1, len(values)) if values[i] > values[i - 1] + 1]
    split_points = sorted(
        sorted(gaps, key=lambda i: values[i - 1] - values[i])[: MAX_RANGES - 1]
    )
    bounds = zip([0, *split_points], [*split_points, len(values)], strict=True)
    return [(values[start], values[end - 1]) for start, end in bounds if values]


def split_by_candidate_keys(
    rows: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``target_keys`` and the rest, without shuffling them.

    Matching is null-safe and uses a Bloom filter of bounded size. The false positive rate rises
    beyond roughly ten million keys, but there are no false negatives. Both outputs evaluate
    ``rows``, so it must be deterministic.
    """
    dtypes = dict(rows.dtypes)
    key_exprs = ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in keys)
    word_index = F.expr(f"pmod(xxhash64({key_exprs}), {FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright(xxhash64({key_exprs}), {shift}) & 63)"
        for shift in (40, 46, 52)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = materialize(
        target_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)
