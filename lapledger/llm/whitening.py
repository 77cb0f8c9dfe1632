"""PCA whitening for embeddings: project onto the top components and scale to unit variance.

The centred vectors are materialized once as dense tiles. Each bidiagonalisation step in
:mod:`lapledger.llm.lanczos` is then a single shuffle-free scan of that table, in which each task
returns one vector. The covariance matrix is never computed explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.lanczos import top_singular_vectors
from lapledger.llm.tables import write_scratch_tiles
from lapledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    prepare_workers,
)
from lapledger.llm.words import counts_to_offsets
from lapledger.sources.scratch import scratch_block

# Scans use one task per core, or up to _TASKS_PER_CORE if each still reads _TASK_ENTRIES entries.
_TASKS_PER_CORE, _TASK_ENTRIES = 4, 1 << 24


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` vectors.

    The rows of ``components`` are unit vectors in descending order of variance, each with its
    largest-magnitude entry positive. Variances are population variances (divided by ``count``).
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, components: int, *, vector_column: str = "embedding"
    ) -> WhiteningModel:
        """Fit the top principal components on all valid vectors, including duplicates.

        A vector is valid if all its entries are finite and it has the most common length (ties go
        to the longer one). Zero-variance directions cannot be scaled and are dropped, so there may
        be fewer components than requested, and none if the input is empty or all vectors are equal.
        Components with equal variance form an arbitrary orthonormal basis of their subspace.
        """
        if components < 1:
            raise ValueError("Ask for at least one component")
        finite_df = df.select(finite_vector(vector_column).alias("vector")).dropna()
        width_counts = finite_df.groupBy(F.size("vector").alias("width")).count()
        width, count = width_counts.orderBy(
            F.desc("count"), F.desc("width")
        ).first() or (0, 0)
        if not count:
            return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)

        spark = df.sparkSession
        vectors = finite_df.where(F.size("vector") == width)
        num_tasks = _num_scan_tasks(spark, count * width)
        mean = (
            _total(
                vectors,
                lambda batch: _to_matrix(batch[0], width).sum(axis=0),
                num_tasks,
            )
            / count
        )
        with scratch_block(spark):
            tiles = map_batches(
                vectors, partial(_centred_tiles, mean=mean), "tile binary"
            )
            centred = _TiledMatrix(write_scratch_tiles(tiles), width, num_tasks)
            sum_sq = centred.sum_of_squares()
            sigma_sq, axes = top_singular_vectors(
                centred.products, width, sum_sq, components
            )
        signs = np.sign(
            np.take_along_axis(axes, abs(axes).argmax(axis=1)[:, None], axis=1)
        )
        # Ignore rounding noise: identical vectors all differ from their computed mean by a constant.
        nonzero = sigma_sq / count > (64 * np.finfo(float).eps) ** 2 * (mean @ mean)
        return cls(
            count,
            mean,
            (axes * signs)[nonzero],
            sigma_sq[nonzero] / count,
            sum_sq / count,
        )

    @property
    def deviations(self) -> np.ndarray:
        """The standard deviation along each component."""
        return np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vector: Column | str) -> Column:
        """Return the whitened coordinates, one per component, or null for an invalid vector."""
        prepare_workers(SparkSession.active())
        mean = self.mean
        projection = self.components.T / self.deviations

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            values = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            offsets = pa.array(
                counts_to_offsets(is_valid * values.shape[1]), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        return whiten(F.when(F.size(vector) == len(mean), finite_vector(vector)))


def finite_vector(vector: Column | str) -> Column:
    """Cast a vector to doubles, returning null if it is empty or contains null, NaN or infinity."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # NaN sorts above infinity, and array_contains returns null instead of false if an entry is null.
    is_finite = (F.array_max(doubles) < np.inf) & ~F.array_contains(doubles, -np.inf)
    return F.when(is_finite, doubles)


def identity_error(df: DataFrame, column: str) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Null vectors are skipped. Returns 0 if there are no vectors or no components.
    """
    vectors = df.select(column).where(F.size(column) > 0)
    count, width = vectors.select(F.count("*"), F.max(F.size(column))).first()
    if not count:
        return 0.0
    num_tasks = _num_scan_tasks(df.sparkSession, count * width)
    mean = (
        _total(
            vectors, lambda batch: _to_matrix(batch[0], width).sum(axis=0), num_tasks
        )
        / count
    )

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _to_matrix(batch[0], width) - mean
        return (centred.T @ centred).ravel()

    return float(
        abs(
            _total(vectors, compute_scatter, num_tasks) / count - np.eye(width).ravel()
        ).max()
    )


@dataclass(frozen=True)
class _TiledMatrix:
    """A tall matrix materialized as a table of tiles, each a block of rows serialized to bytes."""

    tiles: DataFrame
    width: int
    tasks: int

    def sum_of_squares(self) -> float:
        return float(self._total(lambda tile: np.square(tile).sum(axis=0)).sum())

    def products(self, w: np.ndarray) -> tuple[np.ndarray, float]:
        def compute_tile_products(tile: np.ndarray) -> np.ndarray:
            u = tile @ w
            return np.append(tile.T @ u, u @ u)

        sums = self._total(compute_tile_products)
        return sums[:-1], sums[-1]

    def _total(self, tile_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        width = self.width

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                tile_fn(np.frombuffer(t.as_py()).reshape(-1, width)) for t in batch[0]
            )

        return _total(self.tiles, sum_batch, self.tasks)


def _total(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], num_tasks: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches. The driver collects one partial sum per task."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(batch_fn(batch) for batch in batches if len(batch))
        if np.ndim(total):
            yield [pa.array([total])]

    partial_sums = map_batches(
        df.coalesce(num_tasks), sum_partition, "total array<double>"
    ).collect()
    return np.sum([row.total for row in partial_sums], axis=0)


def _num_scan_tasks(spark: SparkSession, num_entries: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return min(max(num_entries // _TASK_ENTRIES, cores), _TASKS_PER_CORE * cores)


def _centred_tiles(batches: Batches, mean: np.ndarray) -> Iterator[Columns]:
    tile_height = max(CHUNK_BYTES // mean.nbytes, 1)
    for batch in batches:
        centred = _to_matrix(batch[0], len(mean)) - mean
        yield [
            [
                centred[i : i + tile_height].tobytes()
                for i in range(0, len(centred), tile_height)
            ]
        ]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
