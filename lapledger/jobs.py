"""Registry of jobs by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from lapledger import streaming
from lapledger.plans import (
    analytics,
    loading,
    matching,
    merging,
    models,
    quality,
    repair,
    reports,
)

Job = Callable[..., DataFrame]

PACKAGES = (
    loading,
    merging,
    repair,
    quality,
    reports,
    analytics,
    matching,
    models,
    streaming,
)

JOBS: dict[str, Job] = {name: getattr(p, name) for p in PACKAGES for name in p.__all__}


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query that reproduces a job's result from its input tables, if one exists.

    These reference queries are stored in the ``sql`` directory of the job's package. They favour
    readability over performance and are only used to test the jobs.
    """
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
