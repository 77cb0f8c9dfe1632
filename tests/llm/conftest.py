from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import SCHEMAS

# Column names that the operators use internally.
CLASHING_NAMES = """
    count size start end digest copies score set_id component_id kept locator place whole rank
    kind value vector node shard payload weight target spans language toxic docs mix
""".split()


@pytest.fixture(scope="session")
def cluttered(frame):
    """Create a DataFrame with three partitions and extra columns that expose name collisions."""

    def create_df(schema, data):
        data = frame(schema, data).repartition(3)
        return data.withColumns(
            {name: F.lit("x") for name in CLASHING_NAMES if name not in data.columns}
        )

    return create_df


@pytest.fixture(scope="session")
def documents(cluttered):
    """Create documents via ``cluttered`` from a dict of texts by ID or from (ID, text) pairs."""
    return lambda rows: cluttered(
        "doc_id long, text string", rows.items() if isinstance(rows, dict) else rows
    )


@pytest.fixture
def corpus_folder(tmp_path):
    """Create a folder of corpus tables from lists of dicts; omitted tables are empty."""
    counter = count()

    def write_corpus(**tables):
        folder = tmp_path / f"corpus {next(counter)}"
        folder.mkdir()
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)

    return write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
