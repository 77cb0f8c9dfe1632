"""Validate incoming records and route each exactly once to the load or quarantine table."""

from __future__ import annotations

from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import TableProvider, first_violation
from lapledger.operators.duplicates import deduplicate_by_keys
from lapledger.operators.pruning import near_keys
from lapledger.plans.common import CROSSWALKS
from lapledger.rules import RESULT_LOAD_RULES
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, open_output
from lapledger.streaming.feed import Feed, catch_up

TO_LOAD = "results_to_load"
QUARANTINE = "feed_quarantine"

ROUTED_SCHEMA = (
    StructType(list(SOURCE_SCHEMAS["src_results"]))
    .add("driver_id", "long")
    .add("team_id", "long")
    .add("race_id", "long")
    .add("route", "string")
)

VERSION_KEY = ["result_id", "published_at"]


def stream_route_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Stream source records to the load or quarantine table, and return each record's route."""
    store = catch_up(open_output(spark, data_dir, out_dir), start_routing, feed_dir)
    return _read_routed_results(store).select(
        *VERSION_KEY, "driver_id", "team_id", "race_id", "route"
    )


def start_routing(feed: Feed, store: TableStore) -> StreamingQuery:
    """Append each result version exactly once to ``results_to_load`` or ``feed_quarantine``.

    The route is the first match among 'unmapped', 'ambiguous', 'unfit' and 'accepted'.
    """
    compactions = [
        methodcaller("compact", table, lookup_key="result_id")
        for table in (TO_LOAD, QUARANTINE)
    ]
    return feed.start(
        "routing", feed.read(store.spark), store, _route_new_versions, compactions
    )


def _route_new_versions(store: TableStore, batch: DataFrame) -> None:
    # Streaming dropDuplicates would shuffle all duplicates of a record to the same task.
    deduplicated_df = materialize(deduplicate_by_keys(batch, VERSION_KEY))
    # For a small batch, scan only nearby routed keys and shuffle only those that match the batch.
    routed_keys_df = near_keys(
        _read_routed_results(store).select(*VERSION_KEY), deduplicated_df, "result_id"
    )
    duplicate_keys_df = routed_keys_df.join(deduplicated_df, VERSION_KEY, "left_semi")
    new_versions_df = deduplicated_df.join(duplicate_keys_df, VERSION_KEY, "left_anti")
    store.stage_split(
        TO_LOAD,
        _with_route(new_versions_df, store),
        ROUTED_SCHEMA,
        keep=F.expr("route = 'accepted'"),
        others=QUARANTINE,
        append_to=(TO_LOAD, QUARANTINE),
        lookup_key="result_id",
    )


def _read_routed_results(store: TableStore) -> DataFrame:
    return union_all(
        store.read_or_create(table, ROUTED_SCHEMA) for table in (TO_LOAD, QUARANTINE)
    )


def _with_route(results_df: DataFrame, tables: TableProvider) -> DataFrame:
    match_count_cols = {
        crosswalk: f"{crosswalk.name}_matches" for crosswalk in CROSSWALKS
    }
    for crosswalk, count_col in match_count_cols.items():
        results_df = join_summary(
            results_df, crosswalk.matches(tables, count_col), [crosswalk.source_key]
        )
    route = (
        F.when(
            F.expr(
                " OR ".join(
                    f"{count_col} IS NULL" for count_col in match_count_cols.values()
                )
            ),
            "unmapped",
        )
        .when(F.greatest(*match_count_cols.values()) > 1, "ambiguous")
        .when(first_violation(RESULT_LOAD_RULES).isNotNull(), "unfit")
        .otherwise("accepted")
    )
    return results_df.withColumn("route", route).select(*ROUTED_SCHEMA.names)
