"""A merge-on-read table. Upserts are appended, so each batch writes only its own rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapledger.operators.duplicates import get_latest_versions
from lapledger.operators.pruning import near_keys, split_by_candidate_keys
from lapledger.operators.salting import within_broadcast_limit
from lapledger.sources.store import TableStore


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current row for each ``key`` is the one with the highest ``version``.

    All written versions remain in ``<name>_changes`` until compaction drops the superseded
    ones. Its files are sorted by the first key column.
    """

    name: str
    schema: StructType
    key: list[str]
    version: str

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key, creating an empty table on first use."""
        return self.in_force(self._changes(store))

    def look_up(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return the latest rows for the materialized ``keys``, pruning the scan if there are few.

        If there are too many to broadcast, the key columns are joined on their own first to
        avoid shuffling the value columns of unmatched rows.
        """
        keys = keys.select(*self.key)
        candidates_df = near_keys(self._changes(store), keys, self.key[0])
        if not within_broadcast_limit(keys):
            matched_keys_df = candidates_df.select(*self.key).join(
                keys, self.key, "left_semi"
            )
            candidates_df, _ = split_by_candidate_keys(
                candidates_df, matched_keys_df, self.key
            )
        return self.in_force(candidates_df.join(keys, self.key, "left_semi"))

    def upsert(self, store: TableStore, rows: DataFrame) -> DataFrame:
        """Stage the latest input row for each key, and return the written rows."""
        self._changes(store)
        latest_df = self.in_force(rows.select(*self.schema.names))
        return store.append(self._table, latest_df, lookup_key=self.key[0])

    def compact(self, store: TableStore) -> bool:
        """Compact recent changes if there are too many parts, and return whether anything was staged."""
        return store.compact(self._table, self.in_force, lookup_key=self.key[0])

    def in_force(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key, keeping the highest version."""
        return get_latest_versions(rows, self.key, self.version)

    @property
    def _table(self) -> str:
        return f"{self.name}_changes"

    def _changes(self, store: TableStore) -> DataFrame:
        return store.read_or_create(self._table, self.schema)
