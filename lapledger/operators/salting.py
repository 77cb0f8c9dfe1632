"""Salted joins that distribute the rows of a hot key across tasks.

Adaptive query execution splits a skewed join only when enabled, only by the join's input size in
bytes, and never below the output of a single map task. Salting has none of these limitations.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, disable_broadcast
from lapledger.session import shuffle_partitions

# A key is hot if its row count exceeds both this and 1 / _HOT_KEYS_PER_TASK of an average task's.
SMALL_KEY_ROWS = 1000
_HOT_KEYS_PER_TASK = 4
# Salt buckets are hashed to tasks, so many small buckets are needed to balance the load.
_MIN_SALT_BUCKETS = 8
_SAMPLE_FRACTION = 0.02


def sample_keys(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects the query plan, never the result."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def join_summary_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    sample: DataFrame | None = None,
    large_summary: bool = False,
) -> DataFrame:
    """Perform a 'left' or 'inner' :func:`join_summary`, salting the hot keys.

    The salt is a hash of the ``spread_by`` column, so it is deterministic across task retries.
    A hot key's summary is replicated to each salt bucket. Detecting hot keys rescans ``rows``
    unless a ``sample`` from :func:`sample_keys` is given. A ``large_summary`` is never broadcast.
    """
    if how not in ("left", "inner"):
        raise ValueError("A salted join is 'left' or 'inner'")
    bucket_counts = _pieces_by_hash(
        sample_keys(rows.select(*keys)) if sample is None else sample, keys
    )
    if bucket_counts:
        # At most _HOT_KEYS_PER_TASK rows per task are broadcast, regardless of the data size.
        values_sql = ", ".join(
            f"({key_hash}L, {count})" for key_hash, count in bucket_counts.items()
        )
        hot_keys = F.broadcast(
            rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_key_hash, _pieces)")
        )
        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_bucket_count = df.join(
                hot_keys, key_hash == F.col("_key_hash"), "left"
            )
            return with_bucket_count.withColumn("_salt", F.expr(salt_expr)).drop(
                "_key_hash", "_pieces"
            )

        rows = add_salt(rows, f"pmod(xxhash64(`{spread_by}`), nvl(_pieces, 1))")
        summary = add_salt(summary, "explode(sequence(0L, nvl(_pieces, 1) - 1))")
        keys = [*keys, "_salt"]
    joined = join_summary(
        rows, disable_broadcast(summary) if large_summary else summary, keys, how
    )
    return joined.drop("_salt")


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform a 'left' or 'inner' join on ``key``, salted unless Spark will broadcast ``lookup``.

    As in a regular join, null keys never match and the join keys come first in the output.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if within_broadcast_limit(lookup):
        return rows.join(lookup, keys, how)
    non_null_lookup = lookup.dropna(subset=keys)
    joined = join_summary_salted(
        rows, non_null_lookup, keys, how, spread_by=spread_by, sample=sample
    )
    return joined.select(*keys, *joined.drop(*keys).columns)


def within_broadcast_limit(rows: DataFrame) -> bool:
    """Check the estimated size against the auto-broadcast threshold, as Spark's planner does."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def _pieces_by_hash(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets."""
    max_hot_keys = _HOT_KEYS_PER_TASK * shuffle_partitions(sample.sparkSession)
    hashes = sample.select(F.xxhash64(*keys).alias("key_hash"))
    counts = dict(
        hashes.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(
        counts.pop(None, 0) / max_hot_keys, SMALL_KEY_ROWS * _SAMPLE_FRACTION
    )
    return {
        key: ceil(_MIN_SALT_BUCKETS * count / threshold)
        for key, count in counts.items()
        if count > threshold
    }
