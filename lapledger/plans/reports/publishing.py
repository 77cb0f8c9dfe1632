"""Publish reports as named views for SQL users and CSV extracts for charting tools."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all
from lapledger.plans.reports.listings import DETAIL_COLUMNS, detailed_results
from lapledger.plans.reports.totals import REPORT_QUERIES
from lapledger.sources.catalog import Database
from lapledger.sources.csv_files import read_csv, write_csv
from lapledger.sources.store import TableStore, open_output

EXTRACT = "extract"

# Maps each warehouse table to the registered name that the views query.
VIEW_TABLES = {
    table: f"warehouse_{table}" for table in ("race_results", "drivers", "teams")
}


def register_tables(store: TableStore) -> None:
    """Register the views' base tables in the session. Loads in this session keep them current.

    Call this again to pick up data that another application has published to the folder.
    """
    for table, name in VIEW_TABLES.items():
        store.register(table, name)


def define_report_views(spark: SparkSession) -> None:
    """Define the standard reports as temporary views over the registered tables.

    A view defined in SQL resolves its tables on every query, so it reflects later loads. A view
    created from a DataFrame would keep reading its original files.
    """
    for name, query in REPORT_QUERIES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**VIEW_TABLES)}"
        )


def define_persistent_views(database: Database) -> None:
    """Define the standard reports as views over a database's tables, visible to all sessions."""
    qualified_names = {table: database.qualified(table) for table in VIEW_TABLES}
    for name, query in REPORT_QUERIES.items():
        database.define_view(name, query.format(**qualified_names))


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard reports as temporary views; return each view's row count and total.

    The views reflect any later loads that this session publishes to the folder.
    """
    register_tables(TableStore(spark, data_dir))
    define_report_views(spark)
    return view_totals(spark)


def view_totals(spark: SparkSession) -> DataFrame:
    """Return each view's current ``row_count`` and ``grand_total`` of starts or points."""
    measures = dict.fromkeys(REPORT_QUERIES, "total") | {
        "avg_driver_quali": "driver_starts"
    }
    return union_all(
        spark.table(view).selectExpr(
            f"'{view}' AS view_name",
            "count(*) AS row_count",
            f"nvl(sum({measure}), 0) AS grand_total",
        )
        for view, measure in measures.items()
    )


def export_report_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the detailed results as CSV, partitioned by year, with a manifest of the files.

    The export is written to a staging directory, read back to build the manifest, and only then
    moved to ``<out_dir>/extract``. The previous export is archived under ``earlier_extracts``.
    """
    store = open_output(spark, data_dir, out_dir)
    results = detailed_results(store).select(*DETAIL_COLUMNS)
    staging_dir = f"draft_extracts/{uuid4().hex}"
    # Spark omits partition columns from the data files, so partition by a copy of the year.
    by_year = results.selectExpr("*", "calendar_year AS year").hint("rebalance", "year")
    write_csv(by_year, store.folder.path(staging_dir), partition_by="year")

    exported = read_csv(spark, store.folder.path(staging_dir), results.schema)
    metrics = exported.groupBy("calendar_year").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT race_id) AS race_count"),
        F.expr("count(DISTINCT driver_full_name) AS driver_names"),
        F.expr("count(DISTINCT team_name) AS team_names"),
        F.expr("count_if(finish_position IS NULL) AS unclassified"),
        F.expr("sum(length(driver_full_name) + length(team_name)) AS name_chars"),
    )
    manifest = store.stage("extract_manifest", metrics)
    if store.folder.has(EXTRACT):
        store.folder.move(
            EXTRACT, f"earlier_extracts/{store.version:08d}-{uuid4().hex}"
        )
    store.folder.move(staging_dir, EXTRACT)
    store.publish()
    return manifest
