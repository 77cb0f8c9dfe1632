"""Helpers for reading corpus tables and materializing intermediate results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.session import session_settings
from lapledger.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark reads thousands of rows per batch, but a batch never spans more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Maximum number of duplicate ids to list in an IN filter, which lets other rows skip the shuffle.
LISTED_IDS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each action deletes its shuffle files on completion.

    Shuffling a corpus writes as much data as the corpus itself. Eager cleanup limits an operator's
    disk usage to that of its largest step rather than the sum of all steps.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table and delete the upstream shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def write_scratch_tiles(rows: DataFrame) -> DataFrame:
    """Like :func:`write_scratch_table`, for matrix-valued rows that need small read batches."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, _SMALL_ROW_GROUP_OPTIONS)


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Drop null ids and keep the first row per id, sorted by ``order_by`` descending.

    Ids are usually unique, and checking this scans only the id column without shuffling the others.
    If only a few ids are duplicated, only their rows are shuffled.
    """
    rows = rows.where(F.col(id_column).isNotNull())
    id_counts = rows.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = [
        row.id for row in id_counts.where("count > 1").take(LISTED_IDS + 1)
    ]
    if not duplicate_ids:
        return rows
    needs_dedup = (
        F.col(id_column).isin(duplicate_ids)
        if len(duplicate_ids) <= LISTED_IDS
        else F.lit(True)
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(*map(F.desc, order_by))
    )
    ranked = rows.where(needs_dedup).select(
        F.struct("*").alias("whole"), row_number.alias("place")
    )
    return rows.where(~needs_dedup).union(ranked.where("place = 1").select("whole.*"))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with :func:`to_valid_utf8`."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        to_valid_utf8(text_column).alias("text"),
    )


def select_texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Like :func:`select_texts`, but keep only the text that sorts last for each non-null id."""
    return deduplicate_by_id(
        select_texts(docs, id_column, text_column), "doc_id", "text"
    )
