"""Store warehouse and source tables in catalog databases instead of plain directories."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import POINTS
from lapledger.operators.combine import union_all
from lapledger.plans.common import RACE_CROSSWALK, current_source_results
from lapledger.plans.merging.results import upsert_results
from lapledger.plans.reports.publishing import define_persistent_views
from lapledger.plans.reports.totals import REPORT_QUERIES
from lapledger.session import run_concurrently, shuffle_partitions
from lapledger.sources.catalog import Database
from lapledger.sources.store import TableStore, open_output, publishing

# Column renames that align the three report views for a union.
_REPORT_COLUMNS = {
    "driver_full_name": "name",
    "team_name": "name",
    "driver_starts": "total",
}


def load_across_databases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge results between databases and return the target's report views before and after.

    Missing databases are created in ``out_dir``, with generated names by default, and missing
    tables are copied from the input. The views are read from a separate session with no setup, as
    an analyst would read them, and are saved to ``reports_before`` and ``reports_after``.
    """
    with publishing(spark, data_dir, out_dir) as store:
        source_db = _populate_database(store, source, ["src_results"])
        target_db = _populate_database(
            store, warehouse, ["race_results", "drivers", "teams", "races"]
        )
        define_persistent_views(target_db)
        reader_db = Database(spark.newSession(), target_db.name)
        reports_before = store.stage(
            "reports_before", _report_rows(reader_db, "before")
        )
        merge_between(source_db, target_db)
        return reports_before.union(
            store.stage("reports_after", _report_rows(reader_db, "after"))
        )


def merge_between(source: Database, warehouse: Database) -> DataFrame:
    """Upsert the source's ``src_results`` into the warehouse and return each row's merge action.

    The quarantine table and duplicate key report are published first, and the results last.
    """
    store = TableStore(
        warehouse.spark, warehouse.new_folder(), input_dir=warehouse.address
    )
    merged = upsert_results(store, source=source)
    if len(store.parts("race_results")) != 1:
        # A catalog table's location must be a single directory.
        store.stage("race_results", merged, store.schema("race_results"))
    for table in ("race_results_quarantine", "repeated_result_keys", "race_results"):
        (part,) = store.parts(table)
        warehouse.publish(
            table, store.schema(table), store.folder.path(part), versioned=True
        )
    return merged


def colocate_by_race(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    warehouse: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket results and races by race id, and return warehouse and source totals per race.

    The current source results and race crosswalk are likewise bucketed by source race id, so
    reports on the database can join and group results by race without a shuffle. ``buckets``
    defaults to the number of shuffle partitions. A race never spans multiple buckets.
    """
    store = open_output(spark, data_dir, out_dir)
    database = _populate_database(
        store, warehouse, ["seasons", "tracks", "teams", "drivers"]
    )
    bucket_specs = [
        ("race_results", store["race_results"], "race_id"),
        ("races", store["races"], "race_id"),
        (
            "src_results_by_race",
            current_source_results(store).drop("time_text"),
            "src_race_id",
        ),
        ("race_crosswalk", RACE_CROSSWALK.pairs(store), "src_race_id"),
    ]
    save = partial(database.save_bucketed, buckets=buckets or shuffle_partitions(spark))
    # Drop null keys: they never match in a join and would all hash to the same bucket.
    run_concurrently(
        spark, *(partial(save, t, df.dropna(subset=k), k) for t, df, k in bucket_specs)
    )
    return race_totals(database)


def race_totals(database: Database) -> DataFrame:
    """Return warehouse and source result counts and points per race from bucketed tables.

    Neither results table is shuffled: both are joined and aggregated within their buckets.
    """

    def build_aggregates(prefix: str, id_column: str) -> list:
        measures = (
            f"count({id_column}) AS {prefix}_results",
            f"sum({POINTS}) AS {prefix}_points",
        )
        return list(map(F.expr, measures))

    stored_totals = (
        database["races"]
        .join(database["race_results"], "race_id", "left")
        .groupBy("race_id", "season_id", "track_id")
        .agg(*build_aggregates("stored", "race_results_id"))
    )
    source_totals = (
        database["src_results_by_race"]
        .join(database["race_crosswalk"], "src_race_id")
        .groupBy("src_race_id", "race_id")
        .agg(*build_aggregates("source", "result_id"))
    )
    measures = ["stored_results", "stored_points", "source_results", "source_points"]
    return (
        stored_totals.join(source_totals, "race_id", "left")
        .join(database["seasons"], "season_id", "left")
        .join(database["tracks"], "track_id", "left")
        .select("race_id", "calendar_year", "track_name", *measures)
        .fillna(0, measures)
    )


def _populate_database(
    store: TableStore, name: str | None, tables: Iterable[str]
) -> Database:
    """Ensure the database and tables exist. Results are versioned because loads modify them."""
    database = Database.create(
        store.spark, name or f"lapledger_{uuid4().hex}", store.folder.uri
    )
    copy_tasks = (
        partial(database.save, table, store[table], versioned=table == "race_results")
        for table in tables
        if not database.can_read(table)
    )
    run_concurrently(store.spark, *copy_tasks)
    return database


def _report_rows(database: Database, stage: str) -> DataFrame:
    reports = union_all(
        database[view]
        .withColumnsRenamed(_REPORT_COLUMNS)
        .withColumn("view_name", F.lit(view))
        for view in REPORT_QUERIES
    )
    columns = "view_name", "driver_id", "team_id", "name", "avg_quali", "total"
    return reports.select(F.lit(stage).alias("stage"), *columns)
