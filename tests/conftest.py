from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, DataFrameWriter

from lapledger.session import build_session
from lapledger.sources.literals import literal_rows
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Every Hypothesis example runs Spark jobs, so limit the example count and disable the deadline.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(sample_data, tmp_path_factory) -> dict[str, str]:
    """Return input folders for the two smaller samples, edge-case data, and empty tables."""
    return {
        "small": str(sample_data / "sf0.001"),
        "medium": str(sample_data / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(1)
        ),
        "other_odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(2)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def frame(spark):
    """Create a DataFrame from a schema and rows."""
    return lambda schema, rows: literal_rows(spark, rows, schema)


@pytest.fixture
def folder_of(tmp_path):
    """Create a folder of input tables from lists of dicts; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"input-{next(counter)}", tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def parquet_writes(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written as Parquet during a test, including scratch tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
