import pytest

from lapledger.session import session_settings
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="module", autouse=True)
def spread_out(spark):
    """Use multiple shuffle partitions so that even tiny operator inputs span several tasks."""
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "5"}
    ):
        yield
