from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from lapledger.plans import repair, reports
from lapledger.plans.reports.listings import DETAIL_COLUMNS
from lapledger.plans.reports.publishing import register_tables
from lapledger.session import session_settings
from lapledger.sources.store import TableStore
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_physical_plan


@pytest.mark.parametrize(
    ("report", "sort_key"),
    [
        (reports.driver_starts, lambda row: -row.driver_starts),
        (reports.finish_positions, lambda row: row.race_id),
        (reports.race_schedule_since, lambda row: row.race_day or date.min),
        (reports.results_detail, lambda row: (row.calendar_year, -row.race_id)),
        (reports.source_race_sheet, lambda row: (row.race_id, row.driver_id)),
        (repair.preview_merged_results, lambda row: row.race_id),
    ],
)
def test_reports_are_sorted_across_partitions(spark, data_dirs, report, sort_key):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        keys = list(map(sort_key, report(spark, data_dirs["medium"]).collect()))
    assert len(set(keys)) > 1 and keys == sorted(keys)


def test_reports_push_down_filters_and_prune_columns(spark, data_dirs):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        points_plan = get_physical_plan(reports.team_points(spark, data_dirs["small"]))
        roster_plan = get_physical_plan(
            reports.race_roster(spark, data_dirs["small"], race_id=10)
        )
    assert "LessThanOrEqual(finish_position,10)" in points_plan
    assert "ReadSchema: struct<team_id:bigint,finish_position:int>" in points_plan
    assert "EqualTo(race_id,10)" in roster_plan


def test_source_race_sheet_filters_by_race_id(spark, data_dirs):
    all_rows = reports.source_race_sheet(spark, data_dirs["small"]).collect()
    filtered_df = reports.source_race_sheet(
        spark, data_dirs["small"], race_id=all_rows[0].race_id
    )
    assert to_multiset(filtered_df) == to_multiset(
        row for row in all_rows if row.race_id == all_rows[0].race_id
    )


def test_views_reflect_newly_registered_tables(spark, data_dirs):
    totals = reports.publish_report_views(spark, data_dirs["empty"])
    views = ["avg_driver_quali", "team_points", "driver_points"]
    assert to_multiset(totals) == to_multiset((view, 0, 0) for view in views)
    assert spark.table("driver_points").isEmpty()
    register_tables(TableStore(spark, data_dirs["odd"]))
    assert to_multiset(spark.table("driver_points")) == to_multiset(
        reports.driver_points(spark, data_dirs["odd"])
    )


def test_export_overwrites_previous_output_with_standard_csv(spark, data_dirs, out_dir):
    for dataset in ("small", "odd"):
        manifest = reports.export_report_extracts(spark, data_dirs[dataset], out_dir)
    exported_rows = []
    for path in Path(out_dir, "extract").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert tuple(header) == DETAIL_COLUMNS
        assert {f"year={row[header.index('calendar_year')]}" for row in rows} == {
            path.parent.name
        }
        exported_rows += rows
    partitions = {
        partition_dir.name for partition_dir in Path(out_dir, "extract").glob("year=*")
    }
    assert partitions == {f"year={row.calendar_year}" for row in manifest.collect()}
    assert len(exported_rows) == sum(row.line_count for row in manifest.collect())
    expected = reports.results_detail(spark, data_dirs["odd"]).collect()
    assert to_multiset(exported_rows) == to_multiset(
        ["" if v is None else str(v) for v in row] for row in expected
    )
