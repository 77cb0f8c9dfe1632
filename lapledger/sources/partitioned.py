"""Partition-level reads and writes for a stored table partitioned by one column."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import COMPRESSION_OPTIONS
from lapledger.sources.store import TableStore

# Maximum number of partition values per table. Bounds file listing and broadcast size.
MAX_PARTITIONS = 10_000


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a string column and stored in ``<name>/write=<id>/<column>=<value>``.

    The partition column is not in the table schema, so jobs unaware of it can read and modify the
    table as usual. Rows they write stay unpartitioned until they are rewritten into partitions.
    """

    name: str
    column: str

    def parts(self, store: TableStore, values: Collection[str | None]) -> list[str]:
        """Return the parts with the given partition values; None selects unpartitioned parts."""
        return [
            part for part in store.parts(self.name) if self._value_of(part) in values
        ]

    def read_filed(self, store: TableStore) -> DataFrame:
        """Read all partitioned rows with the partition column. Filters on it prune partitions."""
        parts = [
            part for part in store.parts(self.name) if self._value_of(part) is not None
        ]
        schema = StructType([*store.schema(self.name)]).add(self.column, "string")
        return self._read(store, parts, schema)

    def read_matching(self, store: TableStore, keys_df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``keys_df``, plus all unpartitioned rows.

        There must be at most ``MAX_PARTITIONS`` distinct values. If they were selected by a filter,
        Spark reuses their broadcast for dynamic partition pruning.
        """
        values_df = F.broadcast(keys_df.select(self.column).distinct())
        df = (
            self.read_filed(store)
            .join(values_df, self.column, "left_semi")
            .drop(self.column)
        )
        return df.unionByName(store.read_parts(self.name, self.parts(store, [None])))

    def replace(
        self, store: TableStore, parts: Collection[str], rows: DataFrame
    ) -> DataFrame:
        """Stage ``rows`` to replace ``parts`` and read them back. Requires the partition column."""
        subfolder = f"{self.name}/write={uuid4().hex}"
        writer = rows.write.options(**COMPRESSION_OPTIONS)
        writer.parquet(store.folder.path(subfolder), partitionBy=self.column)
        new_parts = [
            f"{subfolder}/{entry}" for entry in store.folder.data_files(subfolder)
        ]
        store.replace_parts(self.name, parts, new_parts)
        return self._read(store, new_parts, rows.schema)

    def _value_of(self, part: str) -> str | None:
        match = re.match(rf"{self.name}/write=\w+/{self.column}=([^/]+)", part)
        return unquote(match[1]) if match else None

    def _read(
        self, store: TableStore, parts: Collection[str], schema: StructType
    ) -> DataFrame:
        if not parts:
            return literal_rows(store.spark, [], schema.toNullable())
        reader = store.spark.read.schema(StructType([*schema]).add("write", "string"))
        reader = reader.option("basePath", store.folder.path(self.name))
        return reader.parquet(*map(store.folder.path, parts)).select(*schema.names)
