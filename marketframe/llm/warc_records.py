"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"
# The standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADER = b"\r\n\r\n"


class CaptureMetadata(NamedTuple):
    """Identifies the page captured in a record. `copy` distinguishes the records of duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0

    def target(self) -> str:
        """Return the URL with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        """Derive a deterministic id from the record's content, so a revisit can reference it without a lookup."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*self, payload_digest))).urn}>"


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 with its algorithm prefix, as used in WARC digest fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    capture: CaptureMetadata,
    payload: bytes,
    date: str,
    original: CaptureMetadata | None = None,
) -> bytes:
    """Serialize a response record, or a revisit record without the payload if `original` is given."""
    payload_digest = digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        PAGE_ID_FIELD: capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _END_OF_HEADER


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its payload.

    Raises `ValueError` if a record is corrupt.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_END_OF_HEADER)) != _END_OF_HEADER or fields.get(
            "warc-block-digest"
        ) != digest(block):
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut off or does not match its digest"
            )
        yield fields, block.partition(_END_OF_HEADER)[2]
