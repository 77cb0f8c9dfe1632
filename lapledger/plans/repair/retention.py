"""Archive, restore and delete warehouse rows while preserving referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.functions.text import name_key
from lapledger.operators.cascades import (
    restore_with_dependents,
    archive_with_dependents,
)
from lapledger.operators.combine import union_all
from lapledger.plans.common import ARCHIVE_PREFIX, key_graph
from lapledger.plans.loading.engines import MAKERS, SUPPLIES, ensure_engines
from lapledger.rules import KEY_RULES
from lapledger.schemas import WAREHOUSE_SCHEMAS, get_key_column
from lapledger.session import run_concurrently
from lapledger.sources.store import TableStore, open_output, publishing

# Lookup tables shared across seasons, mapped to the name column that identifies each row.
_LOOKUPS = {
    "drivers": "driver_full_name",
    "teams": "team_name",
    "tracks": "track_name",
    MAKERS: "manufac_name",
}


def archive_old_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2019,
) -> DataFrame:
    """Archive seasons before ``first_year`` and their dependents; return each row's location.

    The ``archive_<name>`` tables are published together with the active tables. They include the
    drivers, teams, tracks and manufacturers that archived rows reference. Those also referenced by
    active rows have the location 'both'. Rerunning with a later year appends to the archive.
    """
    with publishing(spark, data_dir, out_dir) as store:
        ensure_engines(store)
        archive_with_dependents(
            store,
            key_graph(store),
            "seasons",
            F.col("calendar_year") < first_year,
            ARCHIVE_PREFIX,
        )
    return _locations(TableStore(spark, store.folder.uri))


def restore_archived_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2010,
    last_year: int | None = None,
    trust_keys: bool = False,
) -> DataFrame:
    """Restore archived seasons and their related rows; return each row's resulting location.

    Drivers, teams, tracks and manufacturers that stayed active keep their current values. Nothing
    is published if a restored year or key has been reused, or if a key referenced by restored rows
    now maps to a different name, e.g. after re-keying. Pass ``trust_keys`` if names were only
    corrected. A row that was merged or reloaded since archiving is restored under its old key and
    left for the deduplication jobs to merge. Raises IntegrityError if there is no archive.
    """
    year_filter = F.col("calendar_year") >= first_year
    if last_year is not None:
        year_filter &= F.col("calendar_year") <= last_year
    names = (
        {}
        if trust_keys
        else {table: name_key(name) for table, name in _LOOKUPS.items()}
    )
    with publishing(spark, data_dir, out_dir) as store:
        graph = key_graph(store)
        if missing := [
            table for table in graph.keys if not store.can_read(ARCHIVE_PREFIX + table)
        ]:
            raise IntegrityError(f"There is no archive of {', '.join(missing)}")
        restore_with_dependents(
            store,
            graph,
            "seasons",
            year_filter,
            ARCHIVE_PREFIX,
            rules=KEY_RULES,
            names=names,
        )
    return _locations(TableStore(spark, store.folder.uri))


def _locations(store: TableStore) -> DataFrame:
    row_keys = union_all(
        _row_keys(store, prefix).withColumn("side", F.lit(side))
        for side, prefix in (("active", ""), ("archive", ARCHIVE_PREFIX))
    )
    location = F.expr("if(count(*) > 1, 'both', min(side)) AS location")
    return row_keys.groupBy("table_name", "row_key").agg(location)


def _row_keys(store: TableStore, prefix: str) -> DataFrame:
    """Return the table name and key of every row.

    Manufacturers and engine supplies use natural keys, which do not depend on how they were loaded.
    """
    manufacturers = store[prefix + MAKERS]
    supplies = store[prefix + SUPPLIES].join(manufacturers, "engine_man_id")
    keyed_tables = {
        **{
            table: (store[prefix + table], get_key_column(table))
            for table in WAREHOUSE_SCHEMAS
        },
        MAKERS: (manufacturers, "manufac_name"),
        SUPPLIES: (supplies, "concat_ws('/', season_id, team_id, manufac_name)"),
    }
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", f"string({key_expr}) AS row_key")
        for table, (df, key_expr) in keyed_tables.items()
    )


def preview_cascading_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependent rows that deleting each season, race, driver, team or track would remove.

    Returns one row per ``table_name``, ``row_id`` and affected ``dependent`` table, including
    transitive dependents reached through a race. Rows without dependents are omitted. Engine
    supplies are counted even if they have not been loaded yet. Nothing is published.
    """
    store = open_output(spark, data_dir, None)
    ensure_engines(store)
    graph = key_graph(store)
    return union_all(
        graph.dependent_rows(store, table).selectExpr(
            f"'{table}' AS table_name", "key AS row_id", "dependent", "row_count"
        )
        for table in WAREHOUSE_SCHEMAS
        if graph.dependents(table)
    )


def delete_unused_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete unreferenced drivers, teams, tracks and manufacturers; return usage for every row.

    ``used_by`` lists the columns that reference a row and ``uses`` counts the references. A single
    engine supply or ``duplicate_of`` reference is enough to retain a row. Deleted rows are appended
    to ``unused_<table>``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        ensure_engines(store)
        graph = key_graph(store)
        uses = {table: graph.uses(store, table) for table in _LOOKUPS}
        return union_all(
            run_concurrently(spark, *(partial(_purge, store, *u) for u in uses.items()))
        )


def _purge(store: TableStore, table: str, uses: DataFrame) -> DataFrame:
    key_col = get_key_column(table)
    unused_table = f"unused_{table}"
    usage_by_key = uses.groupBy(F.col("key").alias(key_col)).agg(
        F.expr("array_join(sort_array(collect_list(reference)), ',') AS used_by"),
        F.expr("sum(row_count) AS uses"),
    )
    staged = store.stage_split(
        table,
        store[table].join(usage_by_key, key_col, "left"),
        store.schema(table),
        keep=F.isnotnull("uses"),
        others=unused_table,
        append_to=[unused_table],
    )
    return staged.selectExpr(
        f"'{table}' AS table_name",
        f"{key_col} AS row_id",
        "used_by",
        "nvl(uses, 0) AS uses",
        "uses IS NULL AS deleted",
    )
