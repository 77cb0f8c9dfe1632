"""Read and publish tables and views in the Spark catalog, where all sessions can access them.

Any job reads its input from the catalog when given a URI such as ``catalog:warehouse,imports``
instead of a folder. Publishing only points a table or view at new files; it never deletes files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapledger.errors import IntegrityError
from lapledger.operators.evolution import conform_to_schema
from lapledger.schemas import INITIAL_SCHEMAS, INPUT_TABLES
from lapledger.sources.folders import Folder

SCHEME = "catalog:"


@dataclass(frozen=True)
class Database:
    """A Spark database whose name may be catalog-qualified."""

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, parent_folder: str) -> Database:
        """Return the database, creating it under ``parent_folder`` if it does not exist."""
        location = _quote_literal(Folder(spark, parent_folder).path(f"{name}.db"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {location}"
        )
        return cls(spark, name)

    @property
    def address(self) -> str:
        """This database's catalog URI, which jobs accept in place of an input folder."""
        return SCHEME + self.name

    def qualified(self, table: str) -> str:
        """Return the qualified name of a table or view, quoted for SQL."""
        return _quote_identifier(f"{self.name}.{table}")

    def __getitem__(self, table: str) -> DataFrame:
        return conform_to_schema(
            self.spark.table(self.qualified(table)), self.schema(table)
        )

    def can_read(self, table: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def schema(self, table: str) -> StructType:
        """Return the table's schema: known columns first, as declared, then any extra columns."""
        actual_schema = self.spark.table(self.qualified(table)).schema
        remaining_fields = {field.name.lower(): field for field in actual_schema}
        declared = INPUT_TABLES.get(table) or INITIAL_SCHEMAS.get(table, ())
        known_fields = [
            field for field in declared if remaining_fields.pop(field.name, None)
        ]
        return StructType([*known_fields, *remaining_fields.values()])

    def new_folder(self) -> str:
        """Return a unique path under the database location."""
        details = dict(
            self.spark.sql(
                f"DESCRIBE DATABASE {_quote_identifier(self.name)}"
            ).collect()
        )
        return f"{details['Location']}/files-{uuid4().hex}"

    def save(self, table: str, df: DataFrame, *, versioned: bool = False) -> None:
        """Write a DataFrame to a new folder and :meth:`publish` it."""
        folder = self.new_folder()
        df.write.parquet(folder)
        self.publish(table, df.schema, folder, versioned=versioned)

    def save_bucketed(self, table: str, df: DataFrame, key: str, buckets: int) -> None:
        """Save a versioned table bucketed and sorted by ``key``, with one file per bucket.

        Shuffling once on write avoids shuffling the table in joins and aggregations on that key.
        """
        versioned_name = _new_versioned_name(table)
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            self.qualified(versioned_name), "parquet", path=self.new_folder()
        )
        self.define_view(table, f"SELECT * FROM {self.qualified(versioned_name)}")

    def publish(
        self, table: str, schema: StructType, folder: str, *, versioned: bool = False
    ) -> None:
        """Atomically point a table or view at a folder of Parquet files.

        A session caches a table's file listing until it refreshes the table. With ``versioned``,
        the name is instead a view over the latest table version, so all sessions see updates
        immediately. An existing table or view keeps its type regardless of ``versioned``.
        """
        name = self.qualified(table)
        catalog = self.spark.catalog
        if exists := self.can_read(table):
            versioned = catalog.getTable(name).tableType == "VIEW"
        if versioned:
            versioned_name = _new_versioned_name(table)
            self.publish(versioned_name, schema, folder)
            self.define_view(table, f"SELECT * FROM {self.qualified(versioned_name)}")
        elif exists:
            self._require_plain_parquet(table, schema)
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
            catalog.refreshTable(name)
        else:
            catalog.createTable(name, folder, "parquet", schema.toNullable())

    def define_view(self, view: str, query: str) -> None:
        """Create or alter a view. Its source tables are resolved each time it is queried."""
        command = "ALTER" if self.can_read(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(view)} AS {query}")

    def _require_plain_parquet(self, table: str, schema: StructType) -> None:
        name = self.qualified(table)
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        is_plain = details.keys().isdisjoint({"# Partition Information", "Num Buckets"})
        types = {
            field.name.lower(): field.dataType
            for field in self.spark.table(name).schema
        }
        schema_matches = types == {
            field.name.lower(): field.dataType for field in schema
        }
        if not (
            is_plain
            and schema_matches
            and details.get("Provider", "").lower() == "parquet"
        ):
            raise IntegrityError(
                f"{name} is not a plain Parquet table with these columns"
            )


@dataclass(frozen=True)
class SearchPath:
    """An ordered list of databases. A table resolves to the first database that contains it."""

    databases: Sequence[Database]

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> SearchPath:
        """Build a search path from the comma-separated databases in a catalog URI."""
        return cls(
            [Database(spark, name) for name in uri.removeprefix(SCHEME).split(",")]
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._provider(table)[table]

    def can_read(self, table: str) -> bool:
        return self._provider(table).can_read(table)

    def schema(self, table: str) -> StructType:
        return self._provider(table).schema(table)

    def _provider(self, table: str) -> Database:
        *candidates, fallback = self.databases
        return next(
            (database for database in candidates if database.can_read(table)), fallback
        )


def is_catalog_uri(location: object) -> bool:
    """Return whether an input location is a catalog URI rather than a folder path."""
    return str(location).startswith(SCHEME)


def _new_versioned_name(table: str) -> str:
    return f"{table}_{uuid4().hex[:12]}"


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
