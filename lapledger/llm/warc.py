"""Write web pages to sharded WARC archives that are byte-for-byte reproducible.

Pages are range-partitioned and sorted by id, with one shard per task. Each task attempt writes to
a unique temporary file and renames it when complete, so retries are idempotent. The manifest is
committed last, also by rename, and readers ignore any file that it does not list.

Executors access the folder through ``pyarrow.fs``, which supports mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.tables import deduplicate_by_id, write_scratch_table
from lapledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
)
from lapledger.llm.warc_records import (
    CorruptArchiveError,
    PageRef,
    format_record,
    parse_records,
)
from lapledger.operators.combine import union_all
from lapledger.operators.ordering import OrderedGroups, sum_before
from lapledger.operators.salting import join_summary_salted
from lapledger.sources.folders import Folder

MANIFEST = "manifest"

_MANIFEST_SCHEMA = """
    file string, shard int, records long, bytes long, sha256 string,
    first_page_id long, last_page_id long
"""
_RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string
"""
_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    shard_bytes: int = 32 << 20,
    file_bytes: int = 8 << 20,
    min_revisit_bytes: int = 1000,
    captured: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page, each as a separate gzip member, and return the manifest.

    Each shard holds about ``shard_bytes`` before compression. Files roll over before exceeding
    ``file_bytes``; a record larger than that gets its own file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the response
    and the others as revisit records. All records use ``captured`` as their date. Raises
    ``FileExistsError`` if the folder already has a manifest.

    A null payload is treated as empty, a null URL becomes ``urn:page:<id>``, and a URL that is not
    valid UTF-8 is percent-encoded byte by byte. Rows with a null id are dropped, and duplicate ids
    resolve to the row that sorts last by payload, then URL. Empty input produces an empty manifest.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.has(MANIFEST):
        raise FileExistsError(output_dir.path(MANIFEST))
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("binary").alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")
    metadata_exprs = ("length(payload) AS size", "sha2(payload, 256) AS digest")
    index = write_scratch_table(pages.selectExpr("page_id", "url", *metadata_exprs))
    # Revisit markers share a shuffle with the pages; each sorts immediately before its page.
    rows = union_all(
        [pages, _find_revisits(index.where(F.col("size") >= min_revisit_bytes))]
    )
    sorted_rows = _partition_by_shard(
        rows, _compute_shard_boundaries(index, shard_bytes)
    ).sortWithinPartitions("page_id", F.asc_nulls_last("original_id"))
    date = captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(_write_shards, uri=output_dir.uri, file_bytes=file_bytes, date=date)
    temp_manifest = f"_{MANIFEST}-{uuid4().hex}"
    map_batches(sorted_rows, write, _MANIFEST_SCHEMA).write.parquet(
        output_dir.path(temp_manifest)
    )
    output_dir.move(temp_manifest, MANIFEST)
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the committed files with their shard, record count, size, SHA-256 and id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all committed files, one task per shard. A corrupt file fails the job.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1), ``payload`` (null for revisit records) and ``file``.
    """
    manifest = read_manifest(spark, folder)
    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    read = partial(_read_files, uri=Folder(spark, folder).uri)
    return map_batches(
        manifest.repartitionById(n_shards, "shard"), read, _RECORD_SCHEMA
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    originals = index.groupBy("digest").agg(F.expr("max((page_id, url)) AS original"))
    joined = join_summary_salted(
        index, originals, ["digest"], "inner", spread_by="page_id"
    )
    duplicates = joined.where("page_id != original.page_id")
    return duplicates.selectExpr(
        "page_id", "original.page_id AS original_id", "original.url"
    )


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first page id of each shard.

    Uses exact cumulative sizes, because sampled boundaries would differ between runs.
    """
    # Headers add about 500 bytes per record. Counting them also bounds shards of empty pages.
    sizes = index.selectExpr("0 AS archive", "page_id", "size + 500L AS size")
    ordered_sizes = OrderedGroups.of(sizes, ["archive"], ["page_id"], hot=F.lit(True))
    offsets = ordered_sizes.with_running(before=sum_before("size")).rows
    starts = offsets.groupBy(F.expr(f"nvl(before, 0) div {shard_bytes}")).agg(
        F.min("page_id")
    )
    return np.sort(np.array([start for _, start in starts.collect()], np.int64))


def _partition_by_shard(rows: DataFrame, boundaries: np.ndarray) -> DataFrame:
    @F.arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            boundaries.searchsorted(page_ids.to_numpy(), "right") - 1, pa.int32()
        )

    sharded = rows.withColumn("shard", assign_shard("page_id"))
    return sharded.repartitionById(max(len(boundaries), 1), "shard")


def _write_shards(
    batches: Batches, uri: str, file_bytes: int, date: str
) -> Iterator[Columns]:
    for shard, members in groupby(
        _iter_compressed_records(batches, date), itemgetter(0)
    ):
        yield rows_to_columns(_write_rolling_files(uri, shard, members, file_bytes))


def _iter_compressed_records(
    batches: Batches, date: str
) -> Iterator[tuple[int, int, bytes]]:
    original = None
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("shard", "page_id", "url", "original_id")
        )
        rows = zip(*columns, batch["payload"], strict=True)
        for shard, page_id, url, original_id, payload in rows:
            if original_id is not None:
                original = PageRef(original_id, url)
                continue
            record = format_record(
                PageRef(page_id, url), payload.as_py(), original, date
            )
            yield shard, page_id, gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
            original = None


def _write_rolling_files(
    uri: str, shard: int, members: Iterable[tuple[int, int, bytes]], file_bytes: int
) -> Iterator[tuple]:
    """Write one shard's gzip members to rolling files and yield a manifest row per file."""
    fs, root = _resolve_filesystem(uri)
    members = iter(members)
    _, page_id, member = next(members)
    for file_idx in count():
        filename = f"shard-{shard:07d}-{file_idx:04d}.warc.gz"
        temp_path = f"{root}/_{filename}.{uuid4().hex}.open"
        digest = sha256()
        size = 0
        n_records = 0
        first_id = page_id
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            while member and (not size or size + len(member) <= file_bytes):
                stream.write(member)
                digest.update(member)
                size, n_records, last_id = size + len(member), n_records + 1, page_id
                _, page_id, member = next(members, (shard, None, None))
        fs.move(temp_path, f"{root}/{filename}")
        yield filename, shard, n_records, size, digest.hexdigest(), first_id, last_id
        if member is None:
            return


def _read_files(batches: Batches, uri: str) -> Iterator[Columns]:
    fs, root = _resolve_filesystem(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        filename = entry["file"]
        rows = []
        buffered_bytes = 0
        n_records = 0
        with fs.open_input_stream(f"{root}/{filename}", compression=None) as stream:
            for record in parse_records(gzip.GzipFile(fileobj=stream, mode="rb")):
                rows.append((*record, filename))
                buffered_bytes, n_records = (
                    buffered_bytes + record.payload_bytes,
                    n_records + 1,
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        if n_records != entry["records"]:
            raise CorruptArchiveError(
                f"{filename} has {n_records} of {entry['records']} records"
            )
        yield rows_to_columns(rows)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path.

    Unlike Arrow, Hadoop leaves paths unescaped and uses the ``s3a`` scheme for S3.
    """
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
