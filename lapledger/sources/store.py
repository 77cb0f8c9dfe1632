"""Folders of Parquet tables, updated with the write-audit-publish pattern.

Parquet files are immutable, and a load usually changes several tables. A job therefore
*stages* each table's next version in a new subfolder, validates the output, and then
*publishes* one small manifest listing the current subfolders. Readers use the latest
manifest, so each load becomes visible atomically. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property, partial
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.errors import ConcurrentLoadError
from lapledger.schemas import INPUT_TABLES
from lapledger.session import run_concurrently, unsorted_split_writes
from lapledger.sources.catalog import SearchPath, is_catalog_uri
from lapledger.sources.folders import Folder
from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import COMPRESSION_OPTIONS, new_output_folder

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"

# Compaction skips a table unless appends have given it more subfolders than this.
MAX_PARTS = 16

# A Parquet page is the smallest unit a scan can read, so use small pages for key lookups.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_VIEWS_SETTING = "lapledger.registeredViews"


class _ManifestEntry(TypedDict):
    """A table's manifest entry: its schema and a mapping from part name to subfolder."""

    schema: dict
    parts: dict[str, str]


class TableStore:
    """A snapshot of the tables in a folder, taken when the store is opened.

    ``store[name]`` resolves, in order, to the version staged by this instance, the last published
    version, the folder's plain ``<name>.parquet``, or the table in ``input_dir``, which defaults
    to the input folder of the last load. Pass ``version`` to read an earlier manifest.

    The input may also be a catalog URI listing databases, such as ``catalog:warehouse,imports``.
    If ``folder`` is such a URI, the store reads those databases and stages in a new shared folder.

    Rows written with a ``lookup_key`` are sorted by it within each file, so that a scan for a
    few keys can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_dir: str | None = None,
        version: int | None = None,
    ) -> None:
        if is_catalog_uri(folder):
            folder, input_dir = new_output_folder(spark), folder
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.version = self._newest_version() if version is None else version
        manifest = self._read_manifest()
        is_folder_input = input_dir and not is_catalog_uri(input_dir)
        self.input_dir = (
            Folder(spark, input_dir).uri if is_folder_input else input_dir or None
        )
        if self.input_dir in (None, self.folder.uri):
            self.input_dir = manifest.get("input_dir")
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._published: dict[str, _ManifestEntry] = manifest.get("tables", {})
        self._unfinished: dict[str, Any] | None = manifest.get("unfinished")
        self._staged: dict[str, _ManifestEntry] = {}

    def __contains__(self, name: str) -> bool:
        """Return whether the table is staged or published in this store, excluding inputs."""
        return name in self._staged or name in self._published

    def __getitem__(self, name: str) -> DataFrame:
        if name in self:
            return self.read_parts(name, self.parts(name))
        if self._is_input(name):
            return self._inputs[name]
        return self._read(INPUT_TABLES[name], [f"{name}.parquet"])

    def can_read(self, name: str) -> bool:
        """Return whether the table exists in this store or its inputs."""
        if name in self or self.folder.has(f"{name}.parquet"):
            return True
        return self._is_input(name) and self._inputs.can_read(name)

    def schema(self, name: str) -> StructType:
        """Return the declared schema. Unlike a Parquet scan's schema, it preserves nullability."""
        if name in self:
            return StructType.fromJson(self._table(name)["schema"])
        return self._inputs.schema(name) if self._is_input(name) else INPUT_TABLES[name]

    def parts(self, name: str) -> list[str]:
        """List the subfolders and files that make up a table in this store."""
        return list(self._table(name)["parts"].values()) if name in self else []

    def read_parts(self, name: str, parts: Collection[str]) -> DataFrame:
        """Read the given subfolders or files of a table."""
        return self._read(self.schema(name), parts)

    def replace_parts(
        self, name: str, old: Collection[str], new: Sequence[str]
    ) -> None:
        """Stage a table with the ``old`` parts replaced by the already written ``new`` parts."""
        removed = set(old)
        self._set(
            name,
            self.schema(name),
            [*(p for p in self.parts(name) if p not in removed), *new],
        )

    def read_or_create(self, name: str, schema: StructType) -> DataFrame:
        """Read a table in this store, creating an empty one if it does not exist."""
        if name not in self:
            self.declare(name, schema)
        return self[name]

    def register(self, name: str, view: str) -> None:
        """Register a table as a temp view, refreshed whenever this session publishes here."""
        self[name].createOrReplaceTempView(view)
        views = {**self._registered_views(), view: (self.folder.uri, name)}
        self.spark.conf.set(_VIEWS_SETTING, json.dumps(views))

    def adopt(self, name: str) -> None:
        """Stage a copy of an input table, unless this store already contains the table."""
        if name not in self:
            self.stage(name, self[name], self.schema(name))

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table or evolve a stored schema. New columns are null in existing rows."""
        self._set(name, schema, self.parts(name))

    def stage(
        self, name: str, rows: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Write the next version of a table without publishing it, and return the written rows.

        Columns outside ``schema`` stay in the files and in the returned rows as an audit trail,
        but are not part of the table.
        """
        subfolder = self._write(name, rows)
        self._set(name, schema or rows.schema, [subfolder])
        return self._read(rows.schema, [subfolder])

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Stage several independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.stage, *item) for item in tables.items())
        )

    def stage_split(
        self,
        name: str,
        rows: DataFrame,
        schema: StructType,
        *,
        keep: Column,
        others: str,
        append_to: Collection[str] = (),
        lookup_key: str | None = None,
    ) -> DataFrame:
        """In one pass, stage the rows matching ``keep`` as ``name`` and the rest as ``others``.

        Tables listed in ``append_to`` retain their existing rows. Returns all written rows.
        """
        flagged_df = rows.withColumn("kept", keep.eqNullSafe(True))
        with unsorted_split_writes(rows.sparkSession):
            subfolder = self._write(name, flagged_df, lookup_key, split_by=["kept"])
        entries = self.folder.data_files(subfolder)
        partition_paths = {
            entry.removeprefix("kept="): f"{subfolder}/{entry}" for entry in entries
        }
        for partition_value, table, table_schema in (
            ("true", name, schema),
            ("false", others, rows.schema),
        ):
            self._set(
                table, table_schema, self.parts(table) if table in append_to else []
            )
            if partition_value in partition_paths:
                self.replace_parts(table, [], [partition_paths[partition_value]])
        return self._read(rows.schema, partition_paths.values())

    def append(
        self, name: str, rows: DataFrame, lookup_key: str | None = None
    ) -> DataFrame:
        """Append rows to a table in this store without rewriting it, and return the written rows."""
        self.adopt(name)
        subfolder = self._write(name, rows, lookup_key)
        self.replace_parts(name, [], [subfolder])
        return self.read_parts(name, [subfolder])

    def compact(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        lookup_key: str | None = None,
    ) -> bool:
        """Compact a table's recent parts if it has too many, and return whether anything was staged.

        Leading parts larger than all later ones combined are skipped, so old data is rarely rewritten.
        """
        parts = self.parts(name)
        if len(parts) <= MAX_PARTS:
            return False
        sizes = [self.folder.size(part) for part in parts]
        num_retained = 0
        while num_retained < MAX_PARTS - 1 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        df = transform(self.read_parts(name, parts[num_retained:]))
        # The row hash spreads a hot key across partitions, which ranging on the key alone cannot.
        partition_cols = lookup_key, F.xxhash64(*df.columns)
        df = (
            df.repartitionByRange(*partition_cols)
            if lookup_key
            else df.hint("rebalance")
        )
        self.replace_parts(
            name, parts[num_retained:], [self._write(name, df, lookup_key)]
        )
        return True

    def draft(self) -> TableStore:
        """Return a copy of this store whose staged changes are isolated until :meth:`accept`."""
        draft = copy(self)
        draft._published, draft._staged = {**self._published, **self._staged}, {}
        return draft

    def accept(self, draft: TableStore) -> None:
        """Merge the tables staged by a completed draft into this store."""
        self._staged.update(draft._staged)

    def publish(self, **notes: Any) -> None:
        """Atomically publish all staged tables, along with small metadata values in ``notes``."""
        tables = {**self._published, **self._staged}
        notes = {**self.notes, **notes}
        self._write_manifest(tables=tables, notes=notes)
        log.info(
            "Published %s in %s",
            ", ".join(sorted(self._staged)) or "notes",
            self.folder.uri,
        )
        self._published, self.notes, self._staged, self._unfinished = (
            tables,
            notes,
            {},
            None,
        )
        for view, (folder, name) in self._registered_views().items():
            if folder == self.folder.uri:
                self[name].createOrReplaceTempView(view)

    def save_progress(self, job: str, finished: Sequence[str]) -> None:
        """Checkpoint a job's staged tables so that it can resume. Readers see no change."""
        self._unfinished = {
            "job": job,
            "finished": list(finished),
            "tables": dict(self._staged),
        }
        self._write_manifest(
            tables=self._published, notes=self.notes, unfinished=self._unfinished
        )

    def resume(self, job: str) -> list[str]:
        """Restore an interrupted job's staged tables and return its completed stages.

        Progress saved before another writer published is stale and is ignored.
        """
        if not self._unfinished or self._unfinished["job"] != job:
            return []
        self._staged = dict(self._unfinished["tables"])
        return list(self._unfinished["finished"])

    @cached_property
    def _inputs(self) -> TableStore | SearchPath:
        open_inputs = SearchPath.at if is_catalog_uri(self.input_dir) else TableStore
        return open_inputs(self.spark, self.input_dir)

    def _registered_views(self) -> dict[str, Sequence[str]]:
        return json.loads(self.spark.conf.get(_VIEWS_SETTING, "{}"))

    def _is_input(self, name: str) -> bool:
        return self.input_dir is not None and not self.folder.has(f"{name}.parquet")

    def _table(self, name: str) -> _ManifestEntry:
        return self._staged.get(name) or self._published[name]

    def _set(self, name: str, schema: StructType, parts: Sequence[str]) -> None:
        parts_by_index = {str(index): part for index, part in enumerate(parts)}
        self._staged[name] = _ManifestEntry(
            schema=schema.jsonValue(), parts=parts_by_index
        )

    def _read(self, schema: StructType, subfolders: Collection[str]) -> DataFrame:
        if not subfolders:
            return literal_rows(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(
            *map(self.folder.path, subfolders)
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        lookup_key: str | None = None,
        split_by: Sequence[str] = (),
    ) -> str:
        subfolder = f"{name}/{uuid4().hex}"
        writer = rows.write
        if lookup_key:
            writer = rows.sortWithinPartitions(*split_by, lookup_key).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.options(**COMPRESSION_OPTIONS).partitionBy(*split_by).parquet(
            self.folder.path(subfolder)
        )
        return subfolder

    def _newest_version(self) -> int:
        names = (name.removesuffix(".json") for name in self.folder.names(MANIFESTS))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _read_manifest(self) -> dict[str, Any]:
        return (
            json.loads(self.folder.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )

    def _write_manifest(self, **content: Any) -> None:
        manifest_json = json.dumps({"input_dir": self.input_dir, **content})
        try:
            self.folder.create_file(
                _manifest_path(self.version + 1), manifest_json.encode()
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.folder.uri} changed during this load"
            ) from error
        self.version += 1


def _manifest_path(version: int) -> str:
    return f"{MANIFESTS}/{version:08d}.json"


def open_output(spark: SparkSession, data_dir: str, out_dir: str | None) -> TableStore:
    """Open a store in ``out_dir`` or a new shared folder, falling back to ``data_dir`` for reads."""
    if is_catalog_uri(out_dir):
        raise ValueError(
            "A job publishes to a folder; see load_across_databases for databases"
        )
    return TableStore(spark, out_dir or new_output_folder(spark), input_dir=data_dir)


@contextmanager
def publishing(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Iterator[TableStore]:
    """Yield a store from :func:`open_output`, and publish its staged tables unless the block raises."""
    store = open_output(spark, data_dir, out_dir)
    yield store
    store.publish()


@contextmanager
def all_or_nothing(store: TableStore) -> Iterator[TableStore]:
    """Yield a draft of the store, and merge its staged tables back unless the block raises."""
    draft = store.draft()
    yield draft
    store.accept(draft)
