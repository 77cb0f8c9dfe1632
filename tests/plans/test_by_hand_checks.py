"""Test data quality checks against hand-computed results for a small set of invalid tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from lapledger.jobs import JOBS
from tests.support import to_multiset, records, write_tables

INVALID_TABLES = {
    "teams": records(
        "team_id team_name nationality constructor_id", (1, "Red ", None, None)
    ),
    "src_constructors": records("constructor_id constructor_name", (7, "x" * 51)),
    "src_races": records(
        "src_race_id race_year circuit_id race_time",
        (1, None, 4, "24:00:00"),
        (2, 2020, 4, None),
    ),
    "src_results": records(
        "result_id published_at grid laps fastest_lap_time",
        (1, datetime(2020, 1, 1), None, 256, "\\N"),
        (1, datetime(2020, 1, 2), 1, 256, " 1:27.402"),
        (2, datetime(2020, 1, 1), 1, 255, "1:60.000"),
        (3, datetime(2020, 1, 1), 1, None, "\\N"),
        src_race_id=2,
        src_driver_id=9,
        constructor_id=7,
    ),
}

EXPECTED = {
    "convert_lap_times": [
        (1, " 1:27.402", 87_402, "ok"),
        (2, "1:60.000", None, "invalid"),
        (3, "\\N", None, "missing"),
    ],
    "check_foreign_keys": [
        ("src_results", "src_driver_id", 9, 4),
        ("src_races", "circuit_id", 4, 2),
    ],
    "check_primary_keys": [
        ("src_results", 1, "repeated", 2, 2),
        ("teams", None, "null", 1, 1),
    ],
    "check_required_values": [
        ("src_races", 1, "race_year", 1),
        ("src_results", 1, "grid", 1),
    ],
    "check_value_domains": [
        ("src_results", 1, "laps", "range", "256", 2),
        ("src_constructors", 7, "constructor_name", "length", "x" * 51, 1),
        ("src_races", 1, "race_time", "format", "24:00:00", 1),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("faulty"), INVALID_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data, name):
    assert to_multiset(JOBS[name](spark, data)) == to_multiset(EXPECTED[name])


def test_profile_columns_returns_expected_stats_for_teams(spark, data):
    assert to_multiset(
        JOBS["profile_columns"](spark, data).where("table_name = 'teams'")
    ) == to_multiset(
        [
            ("teams", "team_id", 1, "bigint", None, False, 1, 0, None),
            ("teams", "team_name", 2, "string", 50, False, 1, 0, 4),
            ("teams", "nationality", 3, "string", 50, True, 1, 1, None),
            ("teams", "constructor_id", 4, "bigint", None, True, 1, 1, None),
        ]
    )
