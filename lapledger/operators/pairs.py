"""Many-to-many joins for pairwise reports."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.operators.salting import look_up
from lapledger.session import shuffle_partitions
from lapledger.sources.scratch import materialize

# Maximum rows per side of a tile, which caps its output at about a million pairs.
TILE_ROWS = 1000
# Below this tile size, replicating the rows costs more than joining them.
_MIN_TILE_ROWS = 32
# Tiles are hash-partitioned, so each task needs several to balance the load.
_TILES_PER_TASK = 4


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames, distributing each hot key's output across many tasks.

    Adaptive query execution detects skew from join input size, so it misses keys whose few rows
    produce many pairs. Each side of such a key is salted into bands, and every pair of bands
    (a tile) is joined independently. A tile produces a fraction of the average output per task
    and has at most about ``tile_rows`` rows per side. Both inputs are scanned several times, so
    they should be materialized.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    hot_key_bands = _compute_hot_key_bands(left, right, on, num_partitions, tile_rows)
    if hot_key_bands is None:
        return left.join(right, list(on))
    tile_keys = [*on, "_left_band", "_right_band"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
        with_band_counts = look_up(
            hashed, hot_key_bands, on, "left", spread_by="_row_hash"
        )
        # A hot key missing from the other side has no tiles, so drop its rows before the shuffle.
        salted = with_band_counts.where(f"nvl(_{other_side}_bands, 1) > 0").selectExpr(
            *df.columns,
            f"pmod(_row_hash, nvl(_{side}_bands, 1)) AS _{side}_band",
            f"explode(sequence(0L, nvl(_{other_side}_bands, 1) - 1)) AS _{other_side}_band",
        )
        return salted.repartition(num_partitions, *tile_keys)

    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), tile_keys
    )
    return joined.drop("_left_band", "_right_band")


def _compute_hot_key_bands(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    num_partitions: int,
    tile_rows: int,
) -> DataFrame | None:
    """Return band counts for keys that exceed one tile, or None if no key would overload a task."""
    combined = union_all(
        [
            left.selectExpr(*on, "true AS on_left"),
            right.selectExpr(*on, "false AS on_left"),
        ]
    )
    key_counts = (
        combined.dropna(subset=list(on))
        .groupBy(*on)
        .agg(
            F.expr("count_if(on_left) AS _left"),
            F.expr("count_if(NOT on_left) AS _right"),
        )
        .selectExpr(
            "*",
            "double(_left) * _right AS _pairs",
            "greatest(_left, _right) AS _longer",
        )
    )
    total_pairs, max_pairs, total_rows, max_rows = key_counts.selectExpr(
        "sum(_pairs)", "max(_pairs)", "sum(_left + _right)", "max(_longer)"
    ).first()
    if not total_rows:
        return None
    num_tiles = num_partitions * _TILES_PER_TASK
    band_size = min(max(ceil(sqrt(total_pairs / num_tiles)), _MIN_TILE_ROWS), tile_rows)
    if max_pairs <= band_size**2 and max_rows <= min(
        max(total_rows / num_tiles, band_size), tile_rows
    ):
        return None
    hot_keys = key_counts.where(f"_longer > {band_size}")
    band_exprs = (
        f"ceil(_{side} / {band_size}) AS _{side}_bands" for side in ("left", "right")
    )
    return materialize(hot_keys.selectExpr(*on, *band_exprs))


def join_via_bridge(left: DataFrame, bridge: DataFrame, right: DataFrame) -> DataFrame:
    """Join through a bridge table whose first two columns are the left and right join keys."""
    left_key, right_key, *_ = bridge.columns
    return tiled_join(materialize(left.join(bridge, left_key)), right, [right_key])
