"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Write a table and its quarantine in one pass without sorting by the partition column first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # A load runs hundreds of small plans, which would overflow the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Per session: the number of active partitioned writes and the stack that restores the setting.
_split_writes: dict[SparkSession, tuple[int, ExitStack]] = {}
_split_writes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("lapledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_split_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so tasks can write two output partitions without sorting.

    Spark reads the setting at both planning and execution time, so the override is reference
    counted across threads and restored only when the last context exits.
    """
    with _split_writes_lock:
        active_writes, exit_stack = _split_writes.get(spark) or (0, ExitStack())
        min_writers = RECOMMENDED_SETTINGS[_MAX_WRITERS_SETTING]
        if int(spark.conf.get(_MAX_WRITERS_SETTING)) < int(min_writers):
            exit_stack.enter_context(
                session_settings(spark, {_MAX_WRITERS_SETTING: min_writers})
            )
        _split_writes[spark] = active_writes + 1, exit_stack
    try:
        yield
    finally:
        with _split_writes_lock:
            active_writes, exit_stack = _split_writes.pop(spark)
            if active_writes > 1:
                _split_writes[spark] = active_writes - 1, exit_stack
            else:
                exit_stack.close()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
