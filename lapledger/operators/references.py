"""The foreign key graph, with table-level and row-level dependency queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.combine import union_all
from lapledger.operators.constraints import ForeignKey, Rule, TableProvider
from lapledger.operators.graph import find_reachable_nodes
from lapledger.operators.salting import look_up


@dataclass(frozen=True)
class ForeignKeyReference:
    """A foreign key from a column of ``child`` to ``parent``, which may be the same table."""

    child: str
    column: str
    parent: str

    def __str__(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class KeyGraph:
    """The primary and foreign keys of a set of tables. Acyclic except for self-references."""

    keys: Mapping[str, str]
    references: Sequence[ForeignKeyReference]

    @classmethod
    def of(
        cls, schemas: Mapping[str, StructType], rules: Mapping[str, Sequence[Rule]]
    ) -> KeyGraph:
        """Build a graph from the foreign key rules whose column and parent exist in ``schemas``."""
        references = [
            ForeignKeyReference(child, rule.column, rule.parent)
            for child, schema in schemas.items()
            for rule in rules.get(child, ())
            if isinstance(rule, ForeignKey) and rule.column in schema.names
            if rule.parent in schemas
        ]
        return cls(
            {table: schema.names[0] for table, schema in schemas.items()}, references
        )

    def into(self, table: str) -> list[ForeignKeyReference]:
        """Return the foreign keys that reference ``table``."""
        return [reference for reference in self.references if reference.parent == table]

    def out_of(self, table: str) -> list[ForeignKeyReference]:
        """Return the foreign keys defined on ``table``."""
        return [reference for reference in self.references if reference.child == table]

    def parents_first(self) -> list[str]:
        """Return all tables in topological order, parents before children."""
        parents = {
            t: [r.parent for r in self.out_of(t) if r.parent != t] for t in self.keys
        }
        return list(TopologicalSorter(parents).static_order())

    def dependents(self, table: str) -> list[str]:
        """Return other tables that directly or transitively reference ``table``, parents first."""
        reachable = [table]
        for name in self.parents_first():
            if name != table and any(
                reference.parent in reachable for reference in self.out_of(name)
            ):
                reachable.append(name)
        return reachable[1:]

    def uses(
        self, tables: TableProvider, table: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the referencing ``row_count`` per ``key`` of ``table`` and inbound ``reference``.

        ``keys`` is an optional single-column DataFrame that filters the result. Rows are
        aggregated before the shuffle, so a hot key costs no more than any other.
        """
        empty_df = (
            tables[table]
            .selectExpr(f"{self.keys[table]} AS key", "'' AS reference")
            .limit(0)
        )
        fk_values = (
            tables[r.child].selectExpr(f"{r.column} AS key", f"'{r}' AS reference")
            for r in self.into(table)
        )
        grouped = union_all([empty_df, *fk_values]).dropna().groupBy("key", "reference")
        counts = grouped.agg(F.expr("count(*) AS row_count"))
        return (
            counts
            if keys is None
            else counts.join(keys.toDF("key"), "key", "left_semi")
        )

    def dependent_rows(self, tables: TableProvider, table: str) -> DataFrame:
        """Return the dependent ``row_count`` per ``key`` of ``table`` and ``dependent`` table.

        These are the rows that a cascading delete of the key would remove. A row that references
        the key through several paths counts once. Keys missing from ``table`` are excluded.
        """
        key = self.keys[table]
        # Per visited table, each row's primary key paired with the root table keys it depends on.
        key_mappings: dict[str, DataFrame] = {}

        def resolve_root_keys(
            df: DataFrame, reference: ForeignKeyReference
        ) -> DataFrame:
            if reference.parent == table:
                return df.withColumnRenamed("_parent", "key")
            parents = key_mappings[reference.parent].toDF("_parent", "key")
            if "_row" in df.columns:
                return look_up(df, parents, "_parent", spread_by="_row")
            return df.join(parents, "_parent")

        root_keys = tables[table].selectExpr(f"{key} AS key")
        counts = [
            root_keys.selectExpr("key", "'' AS dependent", "0L AS row_count").limit(0)
        ]
        for name in self.dependents(table):
            foreign_keys = [
                r
                for r in self.out_of(name)
                if r.parent == table or r.parent in key_mappings
            ]
            if len(foreign_keys) == 1 and not self.into(name):
                # No table references these rows, so aggregate them before the shuffle.
                by_parent = tables[name].groupBy(
                    F.col(foreign_keys[0].column).alias("_parent")
                )
                partial_counts = resolve_root_keys(by_parent.count(), foreign_keys[0])
            else:
                row_key_expr = f"{self.keys[name]} AS _row"
                resolved = (
                    resolve_root_keys(
                        tables[name].selectExpr(row_key_expr, f"{r.column} AS _parent"),
                        r,
                    )
                    for r in foreign_keys
                )
                key_mappings[name] = (
                    union_all(resolved).select("_row", "key").distinct()
                )
                partial_counts = key_mappings[name].withColumn("count", F.lit(1))
            totals = partial_counts.groupBy("key").agg(
                F.sum("count").alias("row_count")
            )
            counts.append(totals.withColumn("dependent", F.lit(name)))
        return union_all(counts).join(root_keys, "key", "left_semi")

    def needed(
        self, tables: TableProvider, table: str, df: DataFrame, seed_keys: DataFrame
    ) -> DataFrame:
        """Filter ``df``, the rows of ``table``, to those required for referential integrity.

        Keeps rows that match ``seed_keys``, rows referenced by the other ``tables``, and all rows
        reachable from those through a self-referencing foreign key.
        """
        key = self.keys[table]
        references = self.into(table)
        referenced_keys = (
            tables[r.child].select(r.column) for r in references if r.child != table
        )
        required_keys = union_all(
            keys.toDF(key) for keys in (seed_keys, *referenced_keys)
        ).distinct()
        match [
            reference.column for reference in references if reference.child == table
        ]:
            case [self_ref_col]:
                required_keys = find_reachable_nodes(
                    required_keys, df.select(key, self_ref_col)
                )
            case [_, _, *_]:
                raise ValueError(f"{table} has several references to itself")
        return df.join(required_keys, key, "left_semi")
