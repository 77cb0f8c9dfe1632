"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for full table copies, which a load writes several times.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for a job with no configured output folder."""
    return f"{shared_folder(spark)}/lapledger-output-{uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``. Parquet also gives downstream steps column pruning
    and accurate size statistics for join planning. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/{uuid4().hex}"
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """Return the scratch folder, scoped to the active :func:`scratch_block` or the application."""
    return _block_folder.get() or _application_folder(spark, shared_folder(spark))


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Use a thread-local scratch folder that is deleted on exit, so tables do not accumulate."""
    with Folder(spark, shared_folder(spark)).passing_subfolder(
        "lapledger-scratch"
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary_subfolder("lapledger-scratch")
