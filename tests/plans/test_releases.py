"""Tests for the shuffle cost of applying a release that is too large to broadcast."""

from __future__ import annotations

from lapledger.operators.evolution import conform_to_schema
from lapledger.plans.loading.releases import (
    RELEASED_RESULTS,
    apply_release,
    load_journal,
)
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.session import session_settings
from lapledger.sources.store import TableStore
from tests.support import CLUSTER_LIKE_CONF, to_multiset, count_shuffled_rows


def test_release_shuffles_only_stored_results_with_matching_keys(spark, out_dir):
    def build_release(start, end, laps_expr):
        df = spark.range(start, end).selectExpr(
            "id * 7 % 2003 AS result_id", f"{laps_expr} AS laps"
        )
        return conform_to_schema(df, SOURCE_SCHEMAS["src_results"])

    store = TableStore(spark, out_dir)
    next_release = build_release(990, 2000, "if(id < 993, NULL, 50)")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        apply_release(store, 0, build_release(0, 1000, "50"))
        assert (
            10
            <= count_shuffled_rows(
                RELEASED_RESULTS.look_up(store, next_release), "laps"
            )
            <= 30
        )
        apply_release(store, 1, next_release)
    assert to_multiset(load_journal(store)) == to_multiset(
        [(0, 1000, 1000, 0, 0, 1000), (1, 1010, 1000, 3, 7, 2000)]
    )
