"""Weekly feed health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapledger.operators.combine import join_summary
from lapledger.sources.store import TableStore, open_output
from lapledger.streaming.feed import Feed, catch_up

# A result published more than this many days after its race counts as delayed.
MAX_DELAY_DAYS = 2

WEEKLY_METRICS_SCHEMA = (
    StructType()
    .add("week_start", "date")
    .add("deliveries", "long")
    .add("missing_keys", "long")
    .add("undated", "long")
    .add("delayed", "long")
    .add("max_delay_days", "integer")
)


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Stream source records into weekly metrics for volume, missing keys and delays."""
    store = catch_up(
        open_output(spark, data_dir, out_dir), start_feed_monitor, feed_dir
    )
    return store.read_or_create("feed_by_week", WEEKLY_METRICS_SCHEMA)


def start_feed_monitor(feed: Feed, store: TableStore) -> StreamingQuery:
    """Keep ``feed_by_week`` up to date, counting every record received by its publication week."""
    results_df = feed.read(store.spark).selectExpr(
        "src_race_id",
        "date(published_at) AS day",
        "src_race_id IS NULL OR src_driver_id IS NULL OR constructor_id IS NULL AS lacks_key",
    )
    return feed.start("monitor", results_df, store, _update_weekly_metrics)


def _update_weekly_metrics(store: TableStore, batch: DataFrame) -> None:
    race_dates_df = store["src_races"].select("src_race_id", "race_date").distinct()
    counts_df = batch.groupBy(*batch.columns).count()
    batch_metrics_df = join_summary(
        counts_df, race_dates_df, ["src_race_id"]
    ).selectExpr(
        "trunc(day, 'week') AS week_start",
        "count AS deliveries",
        "if(lacks_key, count, 0) AS missing_keys",
        "if(race_date IS NULL, count, 0) AS undated",
        f"if(datediff(day, race_date) > {MAX_DELAY_DAYS}, count, 0) AS delayed",
        "datediff(day, race_date) AS max_delay_days",
    )
    week_col, *count_cols, max_delay_col = WEEKLY_METRICS_SCHEMA.names
    weekly_metrics_df = (
        batch_metrics_df.unionByName(
            store.read_or_create("feed_by_week", WEEKLY_METRICS_SCHEMA)
        )
        .groupBy(week_col)
        .agg(*map(F.sum, count_cols), F.max(max_delay_col))
        .toDF(*WEEKLY_METRICS_SCHEMA.names)
    )
    store.stage("feed_by_week", weekly_metrics_df)
