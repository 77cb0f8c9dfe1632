"""Check that every job with a SQL equivalent returns the same rows as its DuckDB query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapledger.jobs import JOBS, load_equivalent_sql
from lapledger.operators import ordering
from lapledger.session import session_settings
from tests.support import CLUSTER_LIKE_CONF, to_multiset, connect_duckdb

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if load_equivalent_sql(job))


@pytest.fixture(scope="module", params=["small", "empty", "odd", "other_odd"])
def dataset(request, spark, data_dirs):
    """Yield a DuckDB connection and futures for the selected jobs, all reading the same tables.

    'other_odd' exercises the large-data code paths: broadcasts are off and skewed groups are split.
    """
    data_dir = data_dirs[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_jobs = [case["name"] for case in cases if case["dataset"] == request.param]
    simulate_large_data = request.param == "other_odd"

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.columns, to_multiset(df)

    with (
        session_settings(spark, CLUSTER_LIKE_CONF if simulate_large_data else {}),
        pytest.MonkeyPatch.context() as patch,
        ThreadPoolExecutor(6) as pool,
    ):
        if simulate_large_data:
            patch.setattr(ordering, "SMALL_GROUP_ROWS", 0)
        yield connect_duckdb(data_dir), {
            name: pool.submit(run_job, name) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(dataset, name):
    connection, futures = dataset
    expected = connection.sql(load_equivalent_sql(JOBS[name]))
    columns, rows = futures[name].result()
    assert columns == list(expected.columns)
    assert rows == to_multiset(expected.fetchall())
