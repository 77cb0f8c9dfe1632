"""Copy-on-write table updates that rewrite only the files containing affected rows."""

from __future__ import annotations

from collections.abc import Callable
from posixpath import dirname

from pyspark.sql import Column, DataFrame

from lapledger.sources.store import TableStore


def find_matching_files(store: TableStore, table: str, condition: Column) -> list[str]:
    """Return the table's files in the store folder that contain a row matching ``condition``."""
    if not store.parts(table):
        return []
    paths_df = store[table].where(condition).select("_metadata.file_path").distinct()
    return sorted(store.folder.name_of(path) for (path,) in paths_df.collect())


def rewrite_files(
    store: TableStore,
    table: str,
    condition: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the files containing rows that match ``condition``; stage the result.

    Other files are left untouched. An input table is copied to the store folder on first use.
    """
    store.adopt(table)
    if not (files := find_matching_files(store, table, condition)):
        return
    # Once a file in a subfolder is rewritten, the remaining files are tracked as individual parts.
    subfolders = set(map(dirname, files)) & set(store.parts(table))
    all_files = {
        f"{part}/{name}"
        for part in subfolders
        for name in store.folder.data_files(part)
    }
    store.append(table, transform(store.read_parts(table, files)))
    store.replace_parts(table, {*subfolders, *files}, sorted(all_files - set(files)))
