"""Helpers for running vectorised functions on DataFrame partitions in size-bounded batches."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.folders import Folder
from lapledger.sources.scratch import shared_folder

# Intermediate arrays use roughly 30 times as much memory as the input text.
CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ARCHIVE = "lapledger-shipped.zip"
_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in schema order."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``CHUNK_BYTES`` of ``text``."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in chunk_slices(batch["text"])
            )

    return map_batches(rows, process_partition, schema)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Split non-null texts into slices that exceed ``CHUNK_BYTES`` by less than their last text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches.

    Each group is buffered in memory until it is complete, so the caller must bound its size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal integer ``keys``, using null-safe equality."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        for values in (batch[key].fill_null(0), batch[key].is_null()):
            key_changed |= np.diff(values.to_numpy(zero_copy_only=False)) != 0
    return np.flatnonzero(np.append(True, key_changed))


def rows_to_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows, strict=True))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and set a small Arrow batch size if none is configured.

    Each batch is held twice: in the worker and in the executor's off-heap memory. Spark reads the
    setting at execution time, so it stays set for the session; it does not affect results.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * CHUNK_BYTES))


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not install it.

    Does nothing if the library was imported from an archive, as with ``spark-submit --py-files``.
    """
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        shared_dir = Folder(spark, shared_folder(spark))
        staging_dir = Folder(
            spark, shared_dir.make_temporary_subfolder("lapledger-code")
        )
        staging_dir.create_file(_LIBRARY_ARCHIVE, zip_buffer.getvalue())
        context.addPyFile(staging_dir.path(_LIBRARY_ARCHIVE))
        _shipped_contexts.add(context)
