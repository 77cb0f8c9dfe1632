"""Ingest the downloaded source CSV files and parse values stored as text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.times import SOURCE_NULL_MARKER, is_missing, parse_lap_time_ms
from lapledger.operators.constraints import first_violation
from lapledger.operators.profiling import count_nulls_and_distinct
from lapledger.plans.common import current_source_results
from lapledger.rules import SOURCE_DOMAINS, not_null_rules
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.session import run_concurrently
from lapledger.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from lapledger.sources.literals import literal_rows
from lapledger.sources.store import TableStore, publishing

_REPORT_SCHEMA = (
    "table_name string, column_name string, loaded_rows long, rejected_rows long,"
    " null_count long, distinct_count long"
)


def ingest_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    download_dir: str | None = None,
) -> DataFrame:
    """Ingest the source CSV files into typed staging tables and return a load report.

    ``download_dir`` (default ``data_dir``) holds a ``<table>.csv`` file or directory for each
    source table. Malformed and invalid rows go to ``<table>_quarantine`` with a reason. The report
    has one row per table and column, computed from the written tables.
    """
    download_dir = download_dir or data_dir
    with publishing(spark, data_dir, out_dir) as store:
        reports = run_concurrently(
            spark,
            *(
                partial(_import_table, store, table, download_dir)
                for table in SOURCE_SCHEMAS
            ),
        )
    return literal_rows(
        spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _import_table(store: TableStore, table: str, download_dir: str) -> list[tuple]:
    """Stage one table and its quarantine table, then profile each loaded column."""
    schema = SOURCE_SCHEMAS[table]
    quarantine_table = f"{table}_quarantine"
    path = f"{download_dir}/{table}.csv"
    raw = read_csv(
        store.spark, path, schema, null_marker=SOURCE_NULL_MARKER, keep_unreadable=True
    )
    rules = [*not_null_rules(schema), *SOURCE_DOMAINS[table]]
    reason = F.when(F.isnull(CORRUPT_RECORD_COLUMN), first_violation(rules)).otherwise(
        "unreadable"
    )
    validated = raw.withColumn("reason", reason)
    store.stage_split(
        table, validated, schema, keep=F.isnull("reason"), others=quarantine_table
    )

    loaded_count, rejected_count, column_stats = run_concurrently(
        store.spark,
        store[table].count,
        store[quarantine_table].count,
        count_nulls_and_distinct(store[table]).collect,
    )
    return [
        (
            table,
            stats.column_name,
            loaded_count,
            rejected_count,
            stats.null_count,
            stats.distinct_count,
        )
        for stats in column_stats
    ]


def convert_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse current fastest lap times to milliseconds, with status 'ok', 'missing' or 'invalid'."""
    results = current_source_results(TableStore(spark, data_dir))
    converted = results.select(
        "result_id",
        "fastest_lap_time",
        parse_lap_time_ms("fastest_lap_time").alias("lap_ms"),
    )
    status = F.when(is_missing("fastest_lap_time"), "missing").otherwise(
        F.expr("if(lap_ms IS NULL, 'invalid', 'ok')")
    )
    return converted.withColumn("status", status)
