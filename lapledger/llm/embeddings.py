"""Find near-duplicate vectors using tiled int8 matrix products with rigorous error bounds.

Distinct vectors are quantised once and stored as tiles of int8 codes. Tiles are hash-partitioned
into blocks, and each pair of blocks is compared once. Each code is stored with its quantisation
error, which bounds the error of each dot product. Full vectors are fetched only for candidate pairs
that could reach the threshold, and are verified in double precision. There are no false negatives.
Compute and shuffle volume are quadratic in the number of distinct vectors; memory and disk are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.components import components, union_edges
from lapledger.llm.tables import (
    deduplicate_by_id,
    write_scratch_table,
    write_scratch_tiles,
)
from lapledger.llm.tasks import Batches, Columns, rows_to_columns, map_batches
from lapledger.operators.combine import union_all
from lapledger.operators.salting import join_summary_salted

# Number of other blocks each block is compared with per pass. A pass shuffles this many copies of
# the int8 codes, which is three times the size of the float32 vectors.
PROBE_BLOCKS_PER_PASS = 12

_TILE_SCHEMA = "first long, nodes binary, codes binary, steps binary, errors binary"
_CANDIDATE_SCHEMA = "node long, host int, seat int"
_LINK_SCHEMA = "node long, root long, links long"
_TILE_ROWS = 1024
_RECOMPUTE_BATCH_VALUES = 1 << 18
# Well above the rounding error of the few float32 operations used to compute a bound.
_ROUNDING_TOLERANCE = 1e-5

_IS_VALID_VECTOR = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x != 0)
"""


def link_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    block_values: int = 1 << 21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors with cosine similarity >= ``threshold`` and flag one per cluster to keep.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of direct matches),
    ``component_id`` (lowest id in its connected component) and ``kept``. Each block holds about
    ``block_values`` vector elements.

    Vectors that are null, empty or zero, or contain null, NaN or infinity, never match. Otherwise,
    identical vectors always match and vectors of different dimensions never do. Rows with a null
    id are ignored, and for duplicate ids the maximum vector is used. Empty input produces an empty
    result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vectors_df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    vectors_df = deduplicate_by_id(vectors_df, "vec_id", "vector")
    valid_df = vectors_df.where(_IS_VALID_VECTOR)
    distinct_df = write_scratch_table(
        valid_df.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.expr("count(*) AS copies")
        )
    )
    links_df = _compare_blocks(distinct_df, threshold, block_values)
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = distinct_df.drop("vector").join(degrees_df, "node", "left")
    node_stats_df = node_stats_df.join(
        components(links_df.select("node", "root")), "node", "left"
    )
    # Only duplicated vectors can map to a node id other than their own.
    duplicates_df = write_scratch_table(distinct_df.where("copies > 1").drop("copies"))
    members_df = join_summary_salted(
        vectors_df, duplicates_df, ["vector"], spread_by="vec_id"
    )
    members_df = write_scratch_table(
        members_df.selectExpr("vec_id", "nvl(node, vec_id) AS node")
    )
    return (
        join_summary_salted(members_df, node_stats_df, ["node"], spread_by="vec_id")
        .selectExpr(
            "vec_id",
            "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
            "nvl(component, node) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _compare_blocks(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Compare all block pairs using a ring schedule, pairing each block with the next half ring."""
    num_vectors, num_values = distinct_df.selectExpr(
        "count(*)", "nvl(sum(size(vector)), 0)"
    ).first()
    parallelism = min(
        distinct_df.sparkSession.sparkContext.defaultParallelism,
        num_vectors // _TILE_ROWS,
    )
    # Use an odd block count, since blocks directly opposite on the ring would be compared twice.
    num_blocks = max(num_values // block_values + 1, parallelism) | 1
    tile_rows = min(_TILE_ROWS, num_vectors // (4 * num_blocks) + 1)
    tiles_df = write_scratch_tiles(
        map_batches(
            distinct_df, lambda batches: _quantise(batches, tile_rows), _TILE_SCHEMA
        )
    )
    pass_results = []
    for start in range(0, num_blocks // 2 + 1, PROBE_BLOCKS_PER_PASS):
        ring_offsets = range(
            start, min(start + PROBE_BLOCKS_PER_PASS, num_blocks // 2 + 1)
        )
        comparison = _BlockComparison(threshold, among_hosts=start == 0)
        replicated_df = tiles_df.withColumn(
            "seat", F.explode(F.lit(sorted({0, *ring_offsets})))
        )
        host_block = F.pmod(
            F.pmod(F.xxhash64("first"), num_blocks) - F.col("seat"), num_blocks
        ).cast("int")
        candidates_df = _apply_per_block(
            replicated_df.withColumn("host", host_block),
            num_blocks,
            comparison.screen,
            _CANDIDATE_SCHEMA,
        )
        pass_results.append(
            _apply_per_block(
                candidates_df.join(distinct_df, "node"),
                num_blocks,
                comparison.link,
                _LINK_SCHEMA,
            )
        )
    return union_all(pass_results)


def _apply_per_block(
    df: DataFrame, num_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    grouped = df.repartitionById(num_blocks, "host").groupBy("host")
    # Wrap in a lambda, or Spark would count a bound method's ``self`` and also pass the group key.
    return write_scratch_table(grouped.applyInArrow(lambda table: func(table), schema))


def _quantise(batches: Batches, tile_rows: int) -> Iterator[Columns]:
    def serialise_tile(tile: QuantisedTile, nodes: np.ndarray) -> tuple:
        return nodes[0], *(
            arr.tobytes() for arr in (nodes, tile.codes, tile.steps, tile.errors)
        )

    for batch in batches:
        nodes, tiles = batch["node"].to_numpy(), _build_tiles(
            batch, np.arange(len(batch)), tile_rows
        )
        yield rows_to_columns(
            serialise_tile(tile, nodes[tile.places]) for tile in tiles
        )


@dataclass(frozen=True)
class _BlockComparison:
    """Compares a host block with its probe blocks for one pass.

    ``among_hosts`` is set for a single pass to also compare the tiles within the host block.
    """

    threshold: float
    among_hosts: bool

    def screen(self, tile_table: pa.Table) -> pa.Table:
        """Return the candidate nodes in serialised tiles, with their host block and ring offset."""
        tiles, nodes, count = [], [], 0
        for row in tile_table.to_pylist():
            nodes.append(np.frombuffer(row["nodes"], np.int64))
            row_indices = np.arange(count, count := count + len(nodes[-1]))
            codes = np.frombuffer(row["codes"], np.int8).reshape(len(row_indices), -1)
            tiles.append(
                QuantisedTile(
                    row_indices,
                    codes,
                    *map(np.frombuffer, (row["steps"], row["errors"])),
                )
            )
        ring_offsets = tile_table["seat"].to_numpy()
        is_candidate = np.zeros(count, bool)
        host_tiles, probe_tiles = (
            [t for t, selected in zip(tiles, mask) if selected]
            for mask in (ring_offsets == 0, ring_offsets)
        )
        for tile, other in self._pairs(host_tiles, probe_tiles):
            left, right = tile.candidates(other, self.threshold)
            is_candidate[tile.places[left]] = is_candidate[other.places[right]] = True
        tile_indices = np.repeat(np.arange(len(tiles)), list(map(len, nodes)))[
            is_candidate
        ]
        assignments = tile_table.select(["host", "seat"]).take(tile_indices)
        return assignments.add_column(0, "node", [np.concatenate(nodes)[is_candidate]])

    def link(self, candidates: pa.Table) -> pa.Table:
        """Verify candidates, returning link counts and a spanning forest instead of all pairs."""
        nodes, copies, ring_offsets = (
            candidates[name].to_numpy() for name in ("node", "copies", "seat")
        )
        roots = np.arange(len(candidates))
        degrees = np.zeros(len(candidates), np.int64)
        host_tiles, probe_tiles = (
            _build_tiles(candidates, np.flatnonzero(mask))
            for mask in (ring_offsets == 0, ring_offsets)
        )
        for tile, other in self._pairs(host_tiles, probe_tiles):
            for left, right in tile.links(other, self.threshold):
                np.add.at(degrees, left, copies[right])
                np.add.at(degrees, right, copies[left])
                union_edges(roots, left, right)
        return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
            degrees > 0
        )

    def _pairs(
        self, host_tiles: list[QuantisedTile], probe_tiles: list[QuantisedTile]
    ) -> Iterator[tuple[QuantisedTile, QuantisedTile]]:
        intra_block_pairs = combinations_with_replacement(
            host_tiles if self.among_hosts else [], 2
        )
        pairs = chain(intra_block_pairs, product(host_tiles, probe_tiles))
        return ((a, b) for a, b in pairs if a.codes.shape[1] == b.codes.shape[1])


def _build_tiles(
    table: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    tile_rows: int = _TILE_ROWS,
) -> list[QuantisedTile]:
    """Quantise the selected rows into tiles of at most ``tile_rows`` vectors of equal dimension."""
    dims = pc.list_value_length(table["vector"]).to_numpy()[row_indices]
    tiles = []
    for dim in np.unique(dims):
        group_indices = row_indices[dims == dim]
        matrix = (
            pc.list_flatten(table["vector"].take(group_indices))
            .to_numpy()
            .reshape(-1, dim)
        )
        chunks = (
            slice(start, start + tile_rows)
            for start in range(0, len(group_indices), tile_rows)
        )
        tiles += [
            QuantisedTile.of(matrix[chunk], group_indices[chunk]) for chunk in chunks
        ]
    return tiles


@dataclass(frozen=True)
class QuantisedTile:
    """A tile of int8-quantised vectors of equal dimension.

    ``steps * codes`` approximates each unit vector to within ``errors``. ``vectors`` and
    ``squares`` (squared norms) are not serialised, so they are None on deserialised tiles.
    """

    places: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray | None = None
    squares: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray, row_indices: np.ndarray) -> QuantisedTile:
        """Quantise the rows of a matrix. ``row_indices`` identifies them in the caller's data."""
        vectors = matrix.astype(np.float64)
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - steps[:, None] * codes, axis=1)
        return cls(row_indices, codes, steps, errors, vectors, squared_norms)

    def candidates(
        self, other: QuantisedTile, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile-local indices of pairs whose cosine similarity may reach the threshold.

        By the Cauchy-Schwarz inequality, for quantisation errors e and f, the error in the
        estimated cosine similarity of two unit vectors is at most e + (1 + e) * f.
        """
        # BLAS has no integer matmul, but floats are exact as long as the sums fit in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        scores = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        scores *= other.steps.astype(dtype)
        row_thresholds = threshold - _ROUNDING_TOLERANCE - self.errors
        min_scores = (
            row_thresholds - (1 + self.errors) * other.errors.max()
        ) / self.steps
        flat_indices = np.flatnonzero(scores >= min_scores.astype(dtype)[:, None])
        left, right = np.divmod(flat_indices, len(other.codes))
        error_margin = (1 + self.errors[left]) * other.errors[right]
        is_candidate = (
            scores[left, right] * self.steps[left] + error_margin
            >= row_thresholds[left]
        )
        if other is self:
            is_candidate &= left < right
        return left[is_candidate], right[is_candidate]

    def links(
        self, other: QuantisedTile, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the source row indices of pairs that reach the threshold in double precision."""
        left_indices, right_indices = self.candidates(other, threshold)
        batch_size = _RECOMPUTE_BATCH_VALUES // self.codes.shape[1] + 1
        for i in range(0, len(left_indices), batch_size):
            left = left_indices[i : i + batch_size]
            right = right_indices[i : i + batch_size]
            dot_products = np.einsum(
                "ij,ij->i", self.vectors[left], other.vectors[right]
            )
            is_match = (
                dot_products / np.sqrt(self.squares[left] * other.squares[right])
                >= threshold
            )
            yield self.places[left[is_match]], other.places[right[is_match]]
