"""Format and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class CorruptArchiveError(Exception):
    """Raised when an archive is malformed or does not match its digests or manifest."""


class PageRef(NamedTuple):
    """The id and URL that identify a record's page."""

    page_id: int
    url: bytes | str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header, or a URN if the URL is missing."""
        return (
            quote(self.url, _URI_SAFE_CHARS) if self.url else f"urn:page:{self.page_id}"
        )

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic record id derived from the page and its payload digest."""
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{self.page_id} {self.uri} {payload_digest}')}>"


class Record(NamedTuple):
    """A parsed record. Size and digest describe the full payload, even if a revisit omits it."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    page: PageRef, payload: bytes, original: PageRef | None, date: str
) -> bytes:
    """Build a response record, or a revisit of ``original``, generating all headers and digests."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _format_fields(http_headers)
        + (b"" if original else payload)
    )
    payload_digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _VERSION + _format_fields(fields) + block + _RECORD_TERMINATOR


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse records written by :func:`format_record` and verify their digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"Expected a record, found {version[:40]!r}")
        fields = _parse_fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        http_message = BytesIO(block)
        http_message.readline()
        http_headers = _parse_fields(http_message)
        original_id = fields.get("Refers-To-Page-ID")
        payload = None if original_id else http_message.read()
        if (
            stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            or _digest(block) != fields["WARC-Block-Digest"]
            or (
                payload is not None
                and _digest(payload) != fields["WARC-Payload-Digest"]
            )
        ):
            raise CorruptArchiveError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield Record(
            int(fields["Page-ID"]),
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            int(original_id) if original_id else None,
            int(http_headers["Content-Length"]),
            b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            payload,
        )


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _format_fields(fields: Mapping[str, object]) -> bytes:
    return (
        "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
        + b"\r\n"
    )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields
