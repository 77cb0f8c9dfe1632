"""Tests for analytics with no SQL equivalent: graph searches, ratings, sketches and sampling."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from lapledger.plans import analytics
from lapledger.plans.analytics.estimates import combine_participation_sketches
from lapledger.session import session_settings
from lapledger.sources.store import TableStore
from tests import brute_force
from tests.support import CLUSTER_LIKE_CONF, to_multiset, connect_duckdb

BY_YEAR = "race_results JOIN races USING (race_id) JOIN seasons USING (season_id)"


def test_teammate_separation_matches_brute_force(spark, data_dir):
    sql = connect_duckdb(data_dir).sql
    memberships = sql(
        "SELECT (race_id, team_id)::VARCHAR, driver_id FROM race_results"
    ).fetchall()
    teammates = brute_force.neighbours_of(brute_force.pairs_within_groups(memberships))
    in_latest_year = "calendar_year = max(calendar_year) OVER ()"
    current_drivers = sql(f"SELECT driver_id FROM {BY_YEAR} QUALIFY {in_latest_year}")
    distances = brute_force.distances(
        [driver for (driver,) in current_drivers.fetchall()], teammates
    )
    expected = {
        (driver, len(teammates[driver]), distances.get(driver))
        for _, driver in memberships
    }
    assert to_multiset(analytics.teammate_separation(spark, data_dir)) == to_multiset(
        expected
    )


def test_strength_ratings_match_brute_force(spark, data_dir):
    entries = connect_duckdb(data_dir).sql(
        "SELECT (race_id, team_id)::VARCHAR, driver_id, finish_position FROM race_results"
    )
    expected = sorted(brute_force.strength_ratings(entries.fetchall(), iterations=20))
    actual = sorted(
        map(tuple, analytics.driver_strength_ratings(spark, data_dir).collect())
    )
    assert actual == [pytest.approx(row, rel=1e-11) for row in expected]


def test_participation_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, data_dir, out_dir
):
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT kind, first_year, count(*), count(DISTINCT driver_id), count(DISTINCT team_id)
        FROM (
            SELECT *, unnest(['year', 'decade', 'all']) AS kind,
                   unnest([calendar_year, floor(calendar_year / 10)::INT * 10, 0]) AS first_year
            FROM {BY_YEAR}
        ) GROUP BY ALL ORDER BY ALL""")
    estimates = sorted(
        analytics.approx_season_participation(spark, data_dir, out_dir).collect()
    )
    for estimated_row, exact_row in zip(
        estimates, exact_counts.fetchall(), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
    sketches_df = TableStore(spark, out_dir)["participation_sketches"]
    assert to_multiset(combine_participation_sketches(sketches_df)) == to_multiset(
        estimates
    )


def test_speed_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT calendar_year, country_location, list_sort(list(fastest_lap_speed))
        FROM {BY_YEAR} JOIN tracks USING (track_id)
        WHERE isfinite(fastest_lap_speed) AND fastest_lap_speed > 0 GROUP BY ALL""")
    speeds_by_group = {
        (year, country): speeds for year, country, speeds in groups.fetchall()
    }
    actual = analytics.approx_speed_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*k, len(v)) for k, v in speeds_by_group.items()
    )
    for row in actual:
        speeds, tolerance = speeds_by_group[row[:2]], 0.01 * row.lap_count + 1
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect_left(speeds, value) + 1
            max_rank = bisect_right(speeds, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.lap_count
                <= max_rank + tolerance
            )


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    eligible_races = connect_duckdb(data_dir).sql("""
        SELECT race_id, season_id, count(*), count(*) OVER (PARTITION BY season_id),
               rank() OVER (PARTITION BY season_id ORDER BY race_id)
        FROM races JOIN race_results USING (race_id) GROUP BY race_id, season_id""")
    stats_by_race = {race_id: stats for race_id, *stats in eligible_races.fetchall()}
    sample = analytics.sample_races_for_audit(spark, data_dir).collect()

    expected_draws = [
        (season, rank) for season, _, _, rank in stats_by_race.values() if rank <= 5
    ]
    assert to_multiset((row.season_id, row.draw) for row in sample) == to_multiset(
        expected_draws
    )
    assert len({row.race_id for row in sample}) == len(sample)
    for row in sample:
        assert [row.season_id, row.result_count, row.eligible_races] == stats_by_race[
            row.race_id
        ][:3]
    if sample:
        mean_relative_rank = mean(
            (stats_by_race[row.race_id][3] - 0.5) / row.eligible_races for row in sample
        )
        assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sample))
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert to_multiset(
            analytics.sample_races_for_audit(spark, data_dir)
        ) == to_multiset(sample)


def test_different_seeds_produce_different_samples(spark, data_dirs):
    samples = (
        analytics.sample_races_for_audit(spark, data_dirs["medium"], seed=s)
        for s in (1, 2)
    )
    assert to_multiset(next(samples)) != to_multiset(next(samples))
