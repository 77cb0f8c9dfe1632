from __future__ import annotations

import gzip
import re
from hashlib import sha1, sha256
from io import BytesIO

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lapledger.llm.queries import archive_pages
from lapledger.llm.warc import read_archives, write_archives
from lapledger.llm.warc_records import (
    CorruptArchiveError,
    PageRef,
    format_record,
    parse_records,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, run_equivalent_sql, random_text
from tests.support import to_multiset, records

SCHEMA = "page_id long, url string, html string"

# Pages and URLs are synthetic test data; some deliberately resemble WARC record fragments.
HTML = [
    *EDGE_CASE_TEXTS,
    *["é" * 500, "x" * 999, random_text(0, 400)] * 3,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    random_text(1, 300_000),
    *(random_text(i, 300) for i in range(2, 60)),
]
URLS = [
    "https://example.org/a?b=c",
    None,
    "http://example.org/é \r\nWARC-Type: revisit",
    "",
]
PAGES = [(i - 18, URLS[i % 4], html) for i, html in enumerate(HTML)]
SMALL_FILES = {"shard_bytes": 40_000, "file_bytes": 6000}


def archives(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_archives_are_sorted_rotated_deterministic_and_match_manifest(
    spark, cluttered, tmp_path
):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    manifest = sorted(
        write_archives(
            cluttered(SCHEMA, PAGES), str(first_dir), **SMALL_FILES
        ).collect()
    )
    rerun_pages = [*reversed(PAGES), PAGES[11], (None, "urn:x", "no id")]
    write_archives(
        cluttered(SCHEMA, rerun_pages).repartition(5), str(second_dir), **SMALL_FILES
    )

    files = archives(first_dir)
    assert files == archives(second_dir) and not list(first_dir.glob("*.open"))
    assert [(r.file, r.bytes, r.sha256) for r in manifest] == [
        (name, len(content), sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len(manifest) > len({row.shard for row in manifest}) > 1
    assert all(row.bytes <= 6000 or row.records == 1 for row in manifest)

    decompressed = gzip.decompress(b"".join(files.values()))
    assert list(map(int, re.findall(rb"\nPage-ID: (\S+)", decompressed))) == [
        page[0] for page in PAGES
    ]
    record_ids = set(re.findall(rb"WARC-Record-ID: (\S+)", decompressed))
    assert len(record_ids) == len(PAGES)
    assert (
        record_ids > set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) != set()
    )

    rows_by_id = {
        row.page_id: row for row in read_archives(spark, str(first_dir)).collect()
    }
    for page_id, _, html in PAGES:
        response_row = rows_by_id.get(
            rows_by_id[page_id].refers_to, rows_by_id[page_id]
        )
        assert response_row.payload == (html or "").encode()


def test_ignores_uncommitted_files(spark, cluttered, tmp_path):
    pages_df = cluttered(SCHEMA, PAGES[:4])
    # Simulate stale files from a run that failed before writing its manifest.
    (tmp_path / "shard-0000000-0000.warc.gz").write_bytes(b"stale")
    (tmp_path / "shard-0000009-0000.warc.gz").write_bytes(b"stale")
    write_archives(pages_df, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 4
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    (tmp_path / "shard-0000000-0000.warc.gz").write_bytes(b"")
    with pytest.raises(PythonException, match="0 of 4 records"):
        read_archives(spark, str(tmp_path)).collect()


def test_detects_single_byte_corruption():
    record = format_record(
        PageRef(1, None), b"<p>hello</p>", None, "2024-01-01T00:00:00Z"
    )
    assert next(parse_records(BytesIO(record))).payload == b"<p>hello</p>"
    # Simulate corruption by changing one payload byte.
    with pytest.raises(CorruptArchiveError):
        list(parse_records(BytesIO(record.replace(b"hello", b"jello"))))


@pytest.mark.parametrize("pages", ["sample", "odd", "none"])
def test_query_matches_equivalent_sql(spark, corpus_folder, sample_corpus, pages):
    rows = records("page_id url html", *PAGES) if pages == "odd" else []
    folder = sample_corpus if pages == "sample" else corpus_folder(pages=rows)
    assert to_multiset(archive_pages(spark, folder)) == to_multiset(
        run_equivalent_sql(archive_pages, folder)
    )


def test_digests_and_revisits_match_reference_with_non_utf8_url(
    spark, cluttered, out_dir
):
    latin1_url = F.expr("string(binary('http://example.org/caf') || X'E9')")
    write_archives(cluttered(SCHEMA, PAGES).withColumn("url", latin1_url), out_dir)
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    expected = []
    for page_id, payload in payloads.items():
        response_id = max(
            other_id
            for other_id, other_payload in payloads.items()
            if other_payload == payload
        )
        type_and_ref = (
            ("revisit", response_id)
            if len(payload) >= 1000 and page_id != response_id
            else ("response", None)
        )
        digest = sha1(payload).hexdigest()
        expected.append(
            (page_id, "http://example.org/caf%E9", *type_and_ref, len(payload), digest)
        )
    assert to_multiset(
        read_archives(spark, out_dir).drop("payload", "file")
    ) == to_multiset(expected)
