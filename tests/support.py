"""Test helpers for writing input tables, comparing rows and inspecting query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.schemas import INPUT_TABLES
from lapledger.session import session_settings

# Disable partition coalescing and auto-broadcast so even tiny inputs use multi-task shuffle joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Columns missing from a row are written as null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    schema = INPUT_TABLES[table_name]
    assert {name for row in rows for name in row} <= set(schema.names)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable())), path
    )


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(columns: str, *rows: Sequence, **constants) -> list[dict]:
    """Build row dicts from space-separated column names, adding ``constants`` to every row."""
    return [dict(zip(columns.split(), row, strict=True), **constants) for row in rows]


def connect_duckdb(data_dir: str | Path):
    """Return a DuckDB connection with every input table loaded from ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-independent comparison.

    Floats are formatted to ten significant digits, which also makes NaN values compare equal.
    """
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``rows``, this is the final AQE plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(rows: DataFrame, metric: str, table_name: str = "") -> int:
    """Run a query and sum a metric ('numFiles' or 'numOutputRows') over a table's file scans."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = rows.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.metrics().contains("numFiles")
        and table_name in scan.relation().location().rootPaths().toString()
    )


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Run a query and count the rows written by shuffles whose schema includes ``column``."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = rows.select("*")
        query.collect()
    total = 0
    nodes = [query._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def get_input_paths(rows: DataFrame) -> set[Path]:
    return {Path(unquote(urlsplit(uri).path)) for uri in rows.inputFiles()}
