"""Quarantine orphaned rows so that foreign keys can be enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.rules import FOREIGN_KEYS
from lapledger.schemas import get_key_column
from lapledger.sources.store import TableStore, publishing


def quarantine_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move orphaned races and results to ``<table>_orphans`` and return the moved rows.

    Races are processed first, so quarantining a race cascades to its results. Each row records its
    first ``missing_parent``. Full rows are appended to those of earlier runs so that they can be
    restored.
    """
    with publishing(spark, data_dir, out_dir) as store:
        return union_all(
            [_quarantine_orphans(store, table) for table in ("races", "race_results")]
        )


def _quarantine_orphans(store: TableStore, table: str) -> DataFrame:
    df = store[table]
    schema = store.schema(table)
    quarantine_table = f"{table}_orphans"
    for fk in FOREIGN_KEYS[table]:
        parent_keys = store[fk.parent].selectExpr(fk.column, f"true AS has_{fk.parent}")
        df = df.join(parent_keys, fk.column, "left")
    missing_parents = (
        F.when(F.isnull(f"has_{fk.parent}"), fk.parent) for fk in FOREIGN_KEYS[table]
    )
    staged = store.stage_split(
        table,
        df.select(*schema.names, F.coalesce(*missing_parents).alias("missing_parent")),
        schema,
        keep=F.isnull("missing_parent"),
        others=quarantine_table,
        append_to=[quarantine_table],
    )
    return staged.dropna(subset="missing_parent").selectExpr(
        f"'{table}' AS table_name",
        f"{get_key_column(table)} AS row_id",
        "missing_parent",
    )
