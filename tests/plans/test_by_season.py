"""Tests for season-partitioned results: partition pruning and parity with unpartitioned data."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from lapledger.operators.constraints import count_violations
from lapledger.plans import loading, merging, reports, seasons
from lapledger.plans.repair import manual
from lapledger.rules import value_rules
from lapledger.session import session_settings
from lapledger.sources.store import TableStore, publishing
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    get_input_paths,
    get_physical_plan,
    read_rows,
    records,
    sum_scan_metric,
)


@pytest.fixture(scope="module")
def data(data_dirs):
    return data_dirs["medium"]


@pytest.fixture(scope="module")
def filed(spark, data, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("filed"))
    with publishing(spark, data, warehouse_dir) as store:
        seasons.partition_by_season(store)
    return warehouse_dir


def result_files(spark, warehouse_dir):
    return get_input_paths(TableStore(spark, warehouse_dir)["race_results"])


def test_single_race_merge_rewrites_one_partition_and_matches_full_merge(
    spark, data, filed, out_dir
):
    full_merge_df = merging.merge_results(spark, data)
    race_id = (
        full_merge_df.where("action = 'inserted'").selectExpr("max(race_id)").first()[0]
    )
    (race,) = (row for row in read_rows(data, "races") if row["race_id"] == race_id)
    shutil.copytree(filed, out_dir)
    files_before = result_files(spark, out_dir)
    other_files = {
        file
        for file in files_before
        if file.parent.name != f"season={race['season_id']}"
    }
    # Corrupt the other season partitions so the merge fails if it reads any of them.
    for file in other_files:
        file.write_bytes(bytes(file.stat().st_size))

    season_df = loading.merge_one_race(
        spark, data, out_dir, src_race_id=race["temp_race_id"]
    )
    files_after = result_files(spark, out_dir)
    assert (
        len(other_files) > 40
        and files_after & files_before == other_files
        and len(files_after - other_files) == 1
    )
    race_dfs = [
        df.where(f"race_id = {race_id}").drop("race_results_id")
        for df in (season_df, full_merge_df)
    ]
    assert to_multiset(race_dfs[0]) == to_multiset(race_dfs[1])
    max_existing_id = max(
        row["race_results_id"] for row in read_rows(data, "race_results")
    )
    assert season_df.where(
        f"(action = 'inserted') != (race_results_id > {max_existing_id})"
    ).isEmpty()


def test_recent_year_reports_prune_earlier_partitions(spark, data, filed):
    year_by_season = {
        row["season_id"]: row["calendar_year"] for row in read_rows(data, "seasons")
    }
    races = read_rows(data, "races")
    cases = {
        reports.avg_start_by_track: lambda race: (race["race_day"] or date.min).year
        >= 2019,
        reports.results_detail_since: lambda race: year_by_season.get(
            race["season_id"], 0
        )
        >= 2023,
    }
    for report, is_recent in cases.items():
        recent_partitions = {
            f"season={race['season_id']}" for race in races if is_recent(race)
        }
        expected_files = [
            file
            for file in result_files(spark, filed)
            if file.parent.name in recent_partitions
        ]
        with session_settings(spark, CLUSTER_LIKE_CONF):
            report_df = report(spark, filed)
            assert to_multiset(report_df) == to_multiset(report(spark, data))
            assert (
                "dynamicpruningexpression(season"
                in get_physical_plan(report_df).split("Initial Plan")[0]
            )
            assert (
                sum_scan_metric(report_df, "numFiles", "race_results")
                == len(expected_files)
                < 15
            )


def test_two_loads_match_full_merge_and_validation_counts(spark, data_dirs, out_dir):
    data = data_dirs["odd"]
    loading.load_results_by_season(spark, data, out_dir)
    store = TableStore(spark, out_dir)
    full_merge_df = merging.merge_results(spark, data)
    results_df = store["race_results"]
    assert to_multiset(results_df.drop("race_results_id")) == to_multiset(
        full_merge_df.drop("race_results_id", "action")
    )
    assert results_df.select("race_results_id").distinct().count() == results_df.count()
    assert to_multiset(store["avg_start_by_track"]) == to_multiset(
        reports.avg_start_by_track(spark, out_dir)
    )

    rules = {"race_results": value_rules(store.schema("race_results"))}
    violation_counts = count_violations(TableStore(spark, data), rules)
    expected = [
        (0, rule.kind, rule.column, count)
        for (_, rule), count in violation_counts.items()
    ]
    assert any(violation_counts.values())
    assert to_multiset(
        store["load_violations"].where("load_number = 0")
    ) == to_multiset(expected)


def test_updates_by_other_jobs_appear_in_reports_and_are_repartitioned(
    spark, data, filed, out_dir
):
    shutil.copytree(filed, out_dir)
    result_race_ids = {row["race_id"] for row in read_rows(data, "race_results")}
    dated_races = [
        row
        for row in read_rows(data, "races")
        if row["race_day"] and row["race_id"] in result_race_ids
    ]
    earliest_race, *_, latest_race = sorted(
        dated_races, key=lambda row: row["race_day"]
    )
    for warehouse_dir in (out_dir, f"{out_dir}-plain"):
        with publishing(spark, data, warehouse_dir) as store:
            (new_season_id,) = manual.insert(store, "seasons", {"calendar_year": 2030})
            manual.update(
                store,
                "races",
                f"race_id = {earliest_race['race_id']}",
                season_id=new_season_id,
            )
            manual.update(
                store,
                "race_results",
                f"race_id = {latest_race['race_id']}",
                quali_position=99,
            )
    expected = to_multiset(reports.results_detail_since(spark, f"{out_dir}-plain"))
    assert to_multiset(reports.results_detail_since(spark, out_dir)) == expected

    with publishing(spark, data, out_dir) as store:
        affected_seasons = seasons.distinct_seasons(
            seasons.partition_by_season(store).rows
        )
        assert affected_seasons == {
            str(key)
            for key in (
                earliest_race["season_id"],
                latest_race["season_id"],
                new_season_id,
            )
        }
        assert seasons.partition_by_season(store) is None
    assert to_multiset(reports.results_detail_since(spark, out_dir)) == expected


def test_source_is_materialized_once_for_both_loads(spark, folder_of, parquet_writes):
    data = folder_of(
        drivers=records("driver_id driver_full_name temp_driver_id", (1, "Ana", 7)),
        teams=records("team_id team_name constructor_id", (1, "Red", 7)),
        races=records(
            "race_id season_id temp_race_id", (1, 1, 7), (2, 2, 8), track_id=1
        ),
        race_results=records(
            "race_results_id driver_id team_id race_id start_position", (1, 1, 1, 1, 1)
        ),
        src_results=records(
            "result_id src_race_id laps",
            *[(1, 7, 50), (2, 8, 49)],
            src_driver_id=7,
            constructor_id=7,
            grid=1,
            published_at=datetime(2020, 1, 1),
        ),
    )
    assert to_multiset(loading.load_results_by_season(spark, data)) == to_multiset(
        [(1, 1, 1, 0, 1, 0, 50), (2, 1, 0, 0, 1, 0, 50), (2, 2, 0, 1, 1, 0, 49)]
    )
    assert sum(df.count() for df in parquet_writes if "published_at" in df.columns) == 2
