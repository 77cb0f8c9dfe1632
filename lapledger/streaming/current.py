"""Streams that maintain current results and standings from the latest version of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapledger.functions.measures import POINTS
from lapledger.operators.combine import join_summary, union_all
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, open_output
from lapledger.sources.versioned import VersionedTable
from lapledger.streaming.feed import Feed, catch_up

CURRENT_RESULTS = VersionedTable(
    "current_results",
    SOURCE_SCHEMAS["src_results"],
    key=["result_id"],
    version="published_at",
)

# Each result's current contribution to the standings, stored so that a correction can retract it.
COUNTED_RESULTS = VersionedTable(
    "counted_results",
    StructType()
    .add("result_id", "long")
    .add("published_at", "timestamp_ntz")
    .add("race_year", "integer")
    .add("constructor_id", "long")
    .add("finish_position", "integer"),
    key=["result_id"],
    version="published_at",
)

STANDINGS = VersionedTable(
    "team_standings",
    StructType()
    .add("race_year", "integer")
    .add("constructor_id", "long")
    .add("result_count", "long")
    .add("wins", "long")
    .add("points", "long")
    .add("revision", "integer"),
    key=["constructor_id", "race_year"],
    version="revision",
)


def stream_upsert_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Stream source records into a table holding the latest version of each result."""
    store = catch_up(
        open_output(spark, data_dir, out_dir), start_result_upserts, feed_dir
    )
    return CURRENT_RESULTS.read(store)


def stream_team_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Stream source records into season points per constructor, applying corrections."""
    store = catch_up(
        open_output(spark, data_dir, out_dir), start_team_standings, feed_dir
    )
    return read_standings(store)


def read_standings(store: TableStore) -> DataFrame:
    """Return the standings last published by the stream."""
    return STANDINGS.read(store).where("result_count > 0").drop("revision")


def start_result_upserts(feed: Feed, store: TableStore) -> StreamingQuery:
    """Upsert into ``current_results``. Duplicates and late-arriving older versions have no effect."""
    table = CURRENT_RESULTS
    return feed.start(
        "upserts", feed.read(store.spark), store, table.upsert, [table.compact]
    )


def start_team_standings(feed: Feed, store: TableStore) -> StreamingQuery:
    """Keep ``team_standings`` up to date. A correction retracts the prior version's contribution."""
    # Spark cannot push column pruning through foreachBatch, so select the needed columns here.
    results_df = feed.read(store.spark).select(
        "result_id", "published_at", "src_race_id", "constructor_id", "finish_position"
    )
    compactions = [COUNTED_RESULTS.compact, STANDINGS.compact]
    return feed.start("standings", results_df, store, _update_standings, compactions)


def _update_standings(store: TableStore, batch: DataFrame) -> None:
    """Retract the previous contributions of the batch's results, and add their current ones."""
    race_years_df = store["src_races"].select("src_race_id", "race_year").distinct()
    snapshot = store.draft()
    upserted_df = COUNTED_RESULTS.upsert(
        store, join_summary(batch, race_years_df, ["src_race_id"])
    )
    previous_df = materialize(COUNTED_RESULTS.look_up(snapshot, upserted_df))
    current_df = COUNTED_RESULTS.in_force(previous_df.unionByName(upserted_df))
    signed_dfs = (
        results_df.dropna(subset=STANDINGS.key).selectExpr(
            *STANDINGS.key,
            f"{sign} AS result_count",
            f"if(finish_position = 1, {sign}, 0) AS wins",
            f"{sign} * {POINTS} AS points",
        )
        for results_df, sign in ((previous_df, -1), (current_df, 1))
    )
    deltas_df = materialize(_sum_standings(*signed_dfs))
    totals_df = _sum_standings(STANDINGS.look_up(store, deltas_df), deltas_df)
    STANDINGS.upsert(store, totals_df.withColumn("revision", F.lit(store.version)))


def _sum_standings(*dfs: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("result_count", "wins", "points"))
    return union_all(dfs).groupBy(*STANDINGS.key).agg(*sum_exprs)
