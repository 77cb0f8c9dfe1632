"""Test standings and career jobs against hand-computed results for a small synthetic dataset."""

from __future__ import annotations

from datetime import date

import pytest

from lapledger.jobs import JOBS
from tests.support import to_multiset, records, write_tables

SPRING = date(2019, 4, 1)
AUTUMN = date(2019, 10, 1)
NEXT_YEAR = date(2020, 4, 1)

CHAMPIONSHIP = {
    "seasons": records("season_id calendar_year", (1, 2019), (2, 2020)),
    "tracks": records("track_id track_name country_location", (1, "Arno", "Vel")),
    "teams": records("team_id team_name", (10, "Red"), (20, "Blue")),
    "drivers": records("driver_id driver_full_name", (1, "Ana"), (2, "Bo"), (3, "Cy")),
    "races": records(
        "race_id season_id race_day",
        (3, 1, SPRING),
        (2, 1, AUTUMN),
        (1, 2, NEXT_YEAR),
        track_id=1,
    ),
    "race_results": records(
        "race_results_id race_id driver_id team_id quali_position start_position finish_position"
        " fastest_lap_speed",
        (1, 3, 1, 10, 2, 2, 1, 200.0),
        (2, 3, 2, 10, 1, 1, 2, 200.0),
        (3, 2, 1, 20, 1, 1, 3, 200.0),
        (4, 2, 2, 10, 2, 2, None, None),
        (5, 1, 1, 10, None, 1, 11, 190.0),
        (6, 1, 2, 10, 1, 0, 1, 210.0),
        classified_finish_position=1,
    ),
}

EXPECTED = {
    "points_finishes": [(1, "Ana", 2), (2, "Bo", 2)],
    "season_driver_standings": [
        (2019, 1, "Ana", 2, 1, 2, 40, 1, 0),
        (2019, 2, "Bo", 2, 0, 1, 18, 2, 22),
        (2020, 2, "Bo", 1, 1, 1, 25, 1, 0),
        (2020, 1, "Ana", 1, 0, 0, 0, 2, 25),
    ],
    "season_team_standings": [
        (2019, 10, "Red", 43, 1, 1, None),
        (2019, 20, "Blue", 15, 2, 1, None),
        (2020, 10, "Red", 25, 1, 2, -18),
    ],
    "team_points_progression": [
        (10, 3, 1, SPRING, 43, 43, 43),
        (10, 2, 1, AUTUMN, 0, 43, 43),
        (10, 1, 2, NEXT_YEAR, 25, 25, 68),
        (20, 2, 1, AUTUMN, 15, 15, 15),
    ],
    "team_reliability_trend": [
        (10, 2019, 3, 1, 1 / 3, 1 / 3, 0.25),
        (20, 2019, 1, 0, 0.0, 0.0, 0.25),
        (10, 2020, 2, 0, 0.0, 0.2, 0.0),
    ],
    "driver_team_stints": [
        (1, 1, 10, SPRING, SPRING, 1),
        (1, 2, 20, AUTUMN, AUTUMN, 1),
        (1, 3, 10, NEXT_YEAR, NEXT_YEAR, 1),
        (2, 1, 10, SPRING, NEXT_YEAR, 3),
    ],
    "driver_career_summary": [
        (1, "Ana", 3, 2, SPRING, NEXT_YEAR, 1, 3.0, 2),
        (2, "Bo", 3, 1, SPRING, NEXT_YEAR, 1, 1.5, 1),
        (3, "Cy", 0, 0, None, None, 0, None, 0),
    ],
    "track_lap_records": [
        (1, 3, "Arno", SPRING, 1, 200.0, None, 366),
        (1, 1, "Arno", NEXT_YEAR, 2, 210.0, 200.0, None),
    ],
    "teammate_head_to_head": [(10, 1, 2, 2, 0, 1, 1, 1)],
    "grid_to_finish": [
        (2010, 1, 2, 0, 2, 0, 0, 0, -1.5),
        (2010, 2, 2, 1, 0, 0, 1, 0, 1.0),
        (2020, 1, 1, 0, 0, 0, 0, 1, -10.0),
    ],
    "points_cube": [
        (
            year_grouping_bit + other_grouping_bits,
            year,
            None,
            country,
            starts,
            2,
            points,
        )
        for year_grouping_bit, year, starts, points in [
            (0, 2019, 4, 58),
            (0, 2020, 2, 25),
            (4, None, 6, 83),
        ]
        for other_grouping_bits, country in [
            (0, "Vel"),
            (1, None),
            (2, "Vel"),
            (3, None),
        ]
    ],
}


@pytest.fixture(scope="module")
def championship(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("championship"), CHAMPIONSHIP)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, championship, name):
    assert to_multiset(JOBS[name](spark, championship)) == to_multiset(EXPECTED[name])
