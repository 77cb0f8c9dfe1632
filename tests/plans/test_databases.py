"""Tests for session catalog databases as sources, targets and storage for bucketed tables."""

from __future__ import annotations

from uuid import uuid4

import pytest

from lapledger.errors import IntegrityError
from lapledger.plans import loading, merging, reports
from lapledger.plans.loading.databases import merge_between, race_totals
from lapledger.session import session_settings
from lapledger.sources.catalog import Database
from lapledger.sources.store import TableStore
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_input_paths

WAREHOUSE_TABLES = "race_results", "drivers", "teams", "races"


@pytest.fixture
def database(spark, data_dirs, tmp_path):
    """Return a factory for databases populated from the 'odd' dataset with saveAsTable."""

    def create_database(*tables):
        db = Database.create(
            spark, f"db_{uuid4().hex}", str(tmp_path / "the team's tables")
        )
        for table in tables:
            TableStore(spark, data_dirs["odd"])[table].write.saveAsTable(
                db.qualified(table)
            )
        return db

    return create_database


def test_jobs_return_same_rows_for_catalog_and_directory_inputs(
    spark, data_dirs, database, out_dir
):
    warehouse = database("teams", "race_results")
    source = database("src_constructors")
    address = f"catalog:{warehouse.name},{source.name}"
    merged_df = merging.merge_teams(spark, address, out_dir)
    assert to_multiset(merged_df) == to_multiset(
        merging.merge_teams(spark, data_dirs["odd"])
    )
    expected = to_multiset(reports.team_points(spark, data_dirs["odd"]))
    assert to_multiset(reports.team_points(spark, address)) == expected
    assert to_multiset(reports.team_points(spark, out_dir)) == expected


def test_known_columns_conform_to_declared_schema(spark, database):
    db = database()
    spark.sql(
        "SELECT 'x' AS note, 2024S AS Calendar_Year, 1 AS season_id"
    ).write.saveAsTable(db.qualified("seasons"))
    expected = [("season_id", "bigint"), ("calendar_year", "int"), ("note", "string")]
    assert db["seasons"].dtypes == expected


def test_catalog_merge_matches_directory_merge(spark, data_dirs, database, out_dir):
    source = database("src_results")
    warehouse = database(*WAREHOUSE_TABLES)
    old_files = get_input_paths(warehouse["race_results"])
    expected_df = merging.merge_results(spark, data_dirs["odd"], out_dir)
    assert to_multiset(merge_between(source, warehouse)) == to_multiset(expected_df)
    for table in ("race_results", "race_results_quarantine"):
        assert to_multiset(warehouse[table]) == to_multiset(
            TableStore(spark, out_dir)[table]
        )
    assert old_files and all(file.exists() for file in old_files)


def test_save_rejects_partitioned_table_or_schema_mismatch(spark, database):
    db = database()
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    df.write.partitionBy("b").saveAsTable(db.qualified("parted"))
    df.drop("b").write.saveAsTable(db.qualified("narrow"))
    for table in ("parted", "narrow"):
        with pytest.raises(IntegrityError, match="plain Parquet"):
            db.save(table, df)


def test_views_read_in_another_session_reflect_later_loads(
    spark, data_dirs, database, out_dir
):
    data = data_dirs["odd"]
    warehouse = database()
    reader_session = spark.newSession()
    loading.load_across_databases(
        spark, data, source=database().name, warehouse=warehouse.name
    )
    merging.merge_results(spark, data, out_dir)
    view = f"{warehouse.name}.driver_points"
    assert to_multiset(reader_session.table(view)) == to_multiset(
        reports.driver_points(spark, out_dir)
    )
    assert not warehouse.can_read("src_results")
    warehouse.save("race_results", TableStore(spark, data)["race_results"])
    assert to_multiset(reader_session.table(view)) == to_multiset(
        reports.driver_points(spark, data)
    )


def get_scan_ancestors(df, table):
    """Return the physical plan node names from the table's scan up to the root."""

    def find_scan_path(node):
        if table in node.nodeName():
            return [node.nodeName()]
        children = (node.children().apply(i) for i in range(node.children().size()))
        return next(
            (
                [*path, node.nodeName()]
                for path in map(find_scan_path, children)
                if path
            ),
            None,
        )

    return find_scan_path(df._jdf.queryExecution().executedPlan())


def test_bucketed_join_on_race_avoids_shuffle(spark, data_dirs, database):
    data, warehouse = data_dirs["medium"], database()
    loading.colocate_by_race(spark, data, warehouse=warehouse.name, buckets=5)
    assert len(warehouse["race_results"].inputFiles()) == 5
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        for table in ("race_results", "src_results_by_race"):
            nodes = get_scan_ancestors(race_totals(warehouse), table)
            pre_shuffle_nodes = nodes[: nodes.index("Exchange")]
            assert (
                "SortMergeJoin" in pre_shuffle_nodes
                and pre_shuffle_nodes.count("HashAggregate") == 2
            )
        detail_df = reports.results_detail(spark, warehouse.address)
        nodes = get_scan_ancestors(detail_df, "race_results")
        assert nodes.index("SortMergeJoin") < nodes.index("Exchange")
    assert to_multiset(detail_df) == to_multiset(reports.results_detail(spark, data))
