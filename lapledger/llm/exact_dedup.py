"""Exact deduplication as a stateful streaming query, using only built-in Spark functions.

State is stored in RocksDB, keyed by text digest, and never expires. For each digest it holds one
representative (the ``witness`` columns): the id of the first document seen with that digest and a
locator, its file path and row index. The texts are not stored in state. When a digest repeats,
both texts are fetched by locator and compared in full, so a hash collision cannot cause a match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapledger.llm.tables import write_scratch_table, select_texts
from lapledger.operators.combine import disable_broadcast
from lapledger.operators.pruning import near_keys
from lapledger.operators.salting import join_summary_salted, sample_keys
from lapledger.session import session_settings
from lapledger.sources.folders import Folder
from lapledger.sources.scratch import scratch_block, scratch_folder

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates megabytes of disk, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# ``variant`` holds the text if it differs from its digest's representative, and is null otherwise.
_LEDGER_SCHEMA = "doc_id long, digest string, variant string"

# Maximum number of bitmasks to broadcast. Each takes 16 bytes and covers 64 rows.
BROADCAST_MASKS = 1 << 20


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, and convert null to an empty string."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DedupLedger:
    """Incrementally tracks duplicate documents in the Parquet files that land at ``source``.

    ``source`` is a directory or glob. Its files must stay in place because locators refer to them.
    The checkpoint and ledger are stored in ``folder``; a later run processes only new files.

    Texts of any length are compared after applying ``normalise``; null equals the empty string.
    Rows with a null id are ignored. Rows with the same id and text count once, while one id with
    two different texts counts as two documents. Empty input produces empty output.
    """

    spark: SparkSession
    source: str
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    batch_bytes: int = 1 << 40
    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to Spark's ``trigger``."""
        reader = self.spark.readStream.schema(self._schema)
        files = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.source
        )
        incoming = self._located(files).select(
            self.digest(self.normalise(F.col("text"))).alias("digest"),
            "doc_id",
            "locator",
        )
        # Partial aggregation means that a hot digest shuffles only one row per task.
        timestamped = incoming.withColumn("seen", F.current_timestamp())
        representatives = timestamped.groupBy("digest").agg(
            F.expr("min((seen, doc_id, locator)) AS first")
        )
        combined = incoming.withColumn("is_witness", F.lit(False)).union(
            representatives.select(
                "digest", "first.doc_id", "first.locator", F.lit(True)
            )
        )
        writer = (
            combined.writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .trigger(**trigger_options)
        )
        with session_settings(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start(checkpointLocation=f"{self.folder}/state")

    def catch_up(self) -> DataFrame:
        """Process all available files and return :meth:`decisions`."""
        self.start(availableNow=True).awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return the deduplication result for each document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. The
        largest id in each duplicate group is kept. A batch replayed after a crash counts once.
        """
        path = Folder(self.spark, self.folder).make_subfolder("ledger")
        entries = self.spark.read.schema(_LEDGER_SCHEMA).parquet(path)
        keys = ["digest", "variant"]
        ledger = entries.distinct()
        groups = ledger.groupBy(*keys).agg(
            F.max("doc_id").alias("keep_id"), F.expr("count(*) AS group_size")
        )
        joined = join_summary_salted(
            ledger,
            groups,
            keys,
            "inner",
            spread_by="doc_id",
            sample=sample_keys(entries),
        )
        return joined.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    @property
    def _schema(self) -> str:
        return f"`{self.id_column}` long, `{self.text_column}` string"

    def _located(self, files: DataFrame) -> DataFrame:
        return files.select(
            F.col(self.id_column).alias("doc_id"),
            F.col(self.text_column).alias("text"),
            F.expr(
                "(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
            ),
        ).where("doc_id IS NOT NULL")

    def _handle(self, batch: DataFrame, _batch_id: int) -> None:
        with scratch_block(self.spark):
            self._record(batch)

    def _record(self, batch: DataFrame) -> None:
        """Verify a micro-batch's digest matches byte by byte and append its rows to the ledger.

        Spark disables AQE in stateful streams, so skew from hot digests requires salting.
        """
        batch = write_scratch_table(batch)
        representatives = batch.where("is_witness").selectExpr(
            "digest", "doc_id AS witness_id", "locator AS witness"
        )
        incoming = write_scratch_table(
            _join_representatives(batch.where("NOT is_witness"), representatives)
        )
        entries = incoming.where("locator = witness").selectExpr(
            "doc_id", "digest", "string(NULL) AS variant"
        )
        digest_matches = incoming.where("locator != witness")
        if not digest_matches.isEmpty():
            texts = self._fetch(
                digest_matches.selectExpr(
                    "digest", "doc_id", "locator", "false AS is_witness"
                ).union(
                    digest_matches.selectExpr(
                        "digest", "witness_id", "witness", "true"
                    ).distinct()
                )
            )
            text_pairs = _join_representatives(
                texts.where("NOT is_witness"),
                texts.where("is_witness").selectExpr("digest", "text AS witness_text"),
            )
            entries = entries.union(
                text_pairs.selectExpr("doc_id", "digest", "nullif(text, witness_text)")
            )
        entries.write.parquet(f"{self.folder}/ledger", mode="append")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Resolve locators to normalised texts, reading only the referenced files.

        If the files are sorted by id, only the Parquet pages around the requested ids are read.
        """
        locators = write_scratch_table(locators)
        paths = [
            unquote(path)
            for (path,) in locators.select("locator.file").distinct().collect()
        ]
        rows = self._located(
            locators.sparkSession.read.schema(self._schema).parquet(*paths)
        )
        rows = _mask_unneeded_texts(near_keys(rows, locators, "doc_id"), locators)
        # Paths compress so well that Spark would underestimate their size and broadcast too much.
        matched = rows.join(disable_broadcast(locators.drop("doc_id")), "locator")
        return write_scratch_table(
            matched.drop("locator").withColumn("text", self.normalise(F.col("text")))
        )


def _mask_unneeded_texts(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Drop unreferenced rows before the shuffle, if the row bitmap is small enough to broadcast."""
    block_key = F.xxhash64("locator.file", F.expr("locator.row div 64"))
    row_bit = F.expr("shiftleft(1L, int(locator.row % 64))")
    masks = write_scratch_table(
        locators.groupBy(block_key.alias("stretch")).agg(
            F.bit_or(row_bit).alias("mask")
        )
    )
    if masks.count() > BROADCAST_MASKS:
        return rows
    is_referenced = (block_key == F.col("stretch")) & (
        row_bit.bitwiseAND(F.col("mask")) != 0
    )
    return rows.join(F.broadcast(masks), is_referenced, "left_semi")


def _join_representatives(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    return join_summary_salted(
        rows,
        representatives,
        ["digest"],
        "inner",
        spread_by="doc_id",
        large_summary=True,
    )


def find_duplicates_in_files(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Run a :class:`DedupLedger` with its state in the scratch folder and return its decisions."""
    folder = f"{scratch_folder(spark)}/copies-{uuid4().hex}"
    return DedupLedger(spark, source, folder, **options).catch_up()


def find_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: Any,
) -> DataFrame:
    """Stage ``docs`` as Parquet files and run :func:`find_duplicates_in_files` on them."""
    staging_path = f"{scratch_folder(docs.sparkSession)}/landing-{uuid4().hex}"
    select_texts(docs, id_column, text_column).write.parquet(staging_path)
    return find_duplicates_in_files(docs.sparkSession, staging_path, **options)
