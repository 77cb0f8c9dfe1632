"""Read the feed, publish its micro-batches exactly once, and backfill it from an archive.

No stream sets a watermark: results can arrive decades late and must not be dropped. Streaming
state could therefore never expire, so it is stored in tables instead of on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapledger.errors import IntegrityError
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.sources.scratch import scratch_block
from lapledger.sources.store import TableStore


@dataclass(frozen=True)
class Feed:
    """A landing folder for Parquet files of source results, with trigger and batch size settings.

    By default a stream processes the available files and stops, to be restarted by a scheduler.
    A trigger such as ``{"processingTime": "1 minute"}`` keeps it running.
    """

    landing_dir: str
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    files_per_batch: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the declared source schema."""
        reader = spark.readStream.schema(SOURCE_SCHEMAS["src_results"])
        return reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        ).parquet(self.landing_dir)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        store: TableStore,
        stage_batch: Callable[[TableStore, DataFrame], object],
        compactions: Sequence[Callable[[TableStore], bool]] = (),
    ) -> StreamingQuery:
        """Start a query that stages each micro-batch of ``stream_df`` and publishes it exactly once.

        The batch ID is published with the data. When Spark replays the last batch after a crash,
        the ID shows whether it was already committed. The ``compactions`` run between batches,
        and their output is published separately.
        """
        batch_id_key = f"{name}_batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = store.notes.get(batch_id_key, -1)
            if batch_id < last_batch_id:
                raise IntegrityError(
                    f"The checkpoint of {name} is behind the published tables"
                )
            if batch_id > last_batch_id:
                with scratch_block(store.spark):
                    stage_batch(store, batch_df)
                store.publish(**{batch_id_key: batch_id})
            for compact in compactions:
                if compact(store):
                    store.publish()

        checkpoint_dir = store.folder.path(f"_checkpoints/{name}")
        writer = stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**self.trigger)
        return writer.foreachBatch(process_batch).start()


StreamStarter = Callable[[Feed, TableStore], StreamingQuery]


def catch_up(
    store: TableStore, start_stream: StreamStarter, landing_dir: str | None
) -> TableStore:
    """Run a stream until all available input is processed, and return the updated store.

    The input is the new files in ``landing_dir`` if given, otherwise the stored ``src_results``.
    """
    if landing_dir is None:
        replay_archive(store, start_stream)
    else:
        start_stream(Feed(landing_dir), store).awaitTermination()
    return TableStore(store.spark, store.folder.uri)


def replay_archive(
    store: TableStore, start_stream: StreamStarter, *, num_deliveries: int = 3
) -> None:
    """Backfill a stream from the stored ``src_results``, through the store's ``landing`` folder.

    The archive is partitioned into consecutive deliveries, which land one at a time. After each,
    the stream restarts from its checkpoint, catches up and stops, as it would under a scheduler.
    Rerunning on the same folder resumes with the pending deliveries.
    """
    folder = store.folder
    if "undelivered" not in store.notes:
        subfolder = f"_undelivered/{uuid4().hex}"
        deliveries_df = _with_delivery_number(store["src_results"], num_deliveries)
        deliveries_df.write.parquet(folder.path(subfolder), partitionBy="delivery")
        store.publish(undelivered=subfolder)

    feed = Feed(folder.make_subfolder("landing"))
    pending_dir = store.notes["undelivered"]
    pending_partitions = [
        name for name in folder.names(pending_dir) if name.startswith("delivery=")
    ]
    for name in pending_partitions:
        folder.move(f"{pending_dir}/{name}", f"landing/{name}")
        start_stream(feed, TableStore(store.spark, folder.uri)).awaitTermination()
    if not pending_partitions:
        start_stream(feed, store).awaitTermination()


def _with_delivery_number(archive_df: DataFrame, num_deliveries: int) -> DataFrame:
    """Add a ``delivery`` column that splits rows into roughly equal ranges in storage order."""
    indexed_df = archive_df.withColumn("place", F.monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "place", [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    delivery_number = sum(
        ((F.col("place") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return indexed_df.withColumn("delivery", delivery_number).drop("place")
