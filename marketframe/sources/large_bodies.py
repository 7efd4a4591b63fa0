"""Split JSON responses that are too large to decode into smaller chunks with the same structure.

Each chunk is valid JSON and preserves the keys enclosing its records, so decoders can treat it like
any other response. `{"symbol": "X", "Series": {a, b, c}}` becomes

    {"symbol": "X", "Series": {}}    {"Series": {a, b}}    {"Series": {c}}

A record (an element of a top-level array, or a child of a top-level member) is never split.
"""

import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark variants are limited to 128 MiB and can be several times larger than their JSON. This size always fits.
MAX_BODY_BYTES = 16 * 2**20

CHUNK_SCHEMA = "piece string, shared_levels int, first_position int"
CHUNK_COLUMNS = ("piece", "shared_levels", "first_position")

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_MAX_BYTES_PER_CHARACTER = 4


class BodyChunk(NamedTuple):
    """A chunk of a response body.

    `shared_levels` is the number of outer containers that already appeared in an earlier chunk. If the
    innermost of them is an array, `first_position` is the index at which this chunk resumes.
    """

    text: str | None
    shared_levels: int = 0
    first_position: int = 0


def chunk_payloads(payloads: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Return one row per response chunk, adding the columns of `CHUNK_SCHEMA`.

    A body of up to `max_bytes` forms a single chunk. Larger bodies are split by a UDTF and their chunks
    are repartitioned across tasks; only the first chunk retains `body`. A malformed large body yields
    one null chunk. Sizes are checked up front, so tables with no large bodies skip the Python UDTF.
    """
    is_large = F.coalesce(F.octet_length("body") > max_bytes, F.lit(False))
    single_chunk_cols = dict(
        zip(CHUNK_COLUMNS, map(F.lit, BodyChunk(F.col("body"))), strict=True)
    )
    if payloads.filter(is_large).isEmpty():
        return payloads.withColumns(single_chunk_cols)

    @F.udtf(returnType=CHUNK_SCHEMA)
    class SplitBody:
        def eval(self, body: str) -> Iterator[tuple]:
            yield from map(
                tuple, split_body(body, max_bytes // _MAX_BYTES_PER_CHARACTER)
            )

    chunks = (
        payloads.filter(is_large)
        .lateralJoin(SplitBody(F.col("body").outer()))
        .withColumn("body", F.when(F.col("shared_levels") == 0, F.col("body")))
        .repartition("payload_id", "first_position")
    )
    return payloads.filter(~is_large).withColumns(single_chunk_cols).unionByName(chunks)


def split_body(body: str, chunk_size: int) -> list[BodyChunk]:
    """Split `body` into chunks of about `chunk_size` characters. Duplicate keys keep their last value."""
    cursor = _Cursor(body)
    try:
        if cursor.peek() == "[":
            chunks = [
                BodyChunk(f"[{batch}]", min(offset, 1), offset)
                for offset, batch in _batch_children(cursor.children(), chunk_size)
            ]
        else:
            chunks = _split_object(cursor, chunk_size)
        cursor.expect("")
    except (ValueError, RecursionError):
        return [BodyChunk(None)]
    return chunks


def _split_object(cursor: "_Cursor", chunk_size: int) -> list[BodyChunk]:
    """Split an object into a skeleton (unique keys, empty containers) followed by the container contents.

    Scalars come first in the skeleton, so the first chunk shows whether the response is a provider notice.
    """
    skeleton, chunks_by_key = {}, {}
    for key in cursor.names():
        opening, chunks_by_key[key] = cursor.peek(), []
        if opening not in _CLOSING_BRACKETS:
            skeleton[key] = f"{key}:{cursor.value()}"
            continue
        batches, closing = (
            _batch_children(cursor.children(), chunk_size),
            _CLOSING_BRACKETS[opening],
        )
        skeleton[key] = f"{key}:{opening}{closing}"
        chunks_by_key[key] = [
            BodyChunk(f"{{{key}:{opening}{batch}{closing}}}", 2, offset)
            for offset, batch in batches
            if batch
        ]
    members = sorted(
        skeleton.values(), key=lambda member: member[-1] in _CLOSING_BRACKETS.values()
    )
    skeleton_chunks = [
        BodyChunk(f"{{{batch}}}", min(offset, 1), offset)
        for offset, batch in _batch_children(members, chunk_size)
    ]
    return skeleton_chunks + [
        chunk for chunks in chunks_by_key.values() for chunk in chunks
    ]


def _batch_children(
    children: Iterable[str], chunk_size: int
) -> Iterator[tuple[int, str]]:
    """Yield (start index, comma-joined text) for batches of consecutive children. Always yields at least one."""
    offset, batch, batch_length = 0, [], 0
    for child in children:
        if batch and batch_length + len(child) > chunk_size:
            yield offset, ",".join(batch)
            offset = offset + len(batch)
            batch = []
            batch_length = 0
        batch.append(child)
        batch_length += len(child) + 1
    yield offset, ",".join(batch)


class _Cursor:
    """Scanner for the outer containers of a JSON string that delegates nested values to Python's decoder."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        # Numbers are only skipped, so avoid converting them. `int` rejects NaN and Infinity, as JSON requires.
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        )

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def expect(self, character: str) -> None:
        if self.peek() != character:
            raise ValueError(f"expected {character!r} at {self._at}")
        self._at += 1

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        start, (_, self._at) = self._at, self._decoder.raw_decode(self._text, self._at)
        return self._text[start : self._at]

    def names(self) -> Iterator[str]:
        """Yield an object's keys with normalized escaping. The caller must consume each key's value."""
        for _ in self._items("{"):
            if self.peek() != '"':
                raise ValueError(f"expected a name at {self._at}")
            key = json.dumps(json.loads(self.value()))
            self.expect(":")
            yield key

    def children(self) -> Iterable[str]:
        """Return the JSON text of each element or member of the next container."""
        if self.peek() == "[":
            return (self.value() for _ in self._items("["))
        return {key: f"{key}:{self.value()}" for key in self.names()}.values()

    def _items(self, opening: str) -> Iterator[None]:
        self.expect(opening)
        if self.peek() != _CLOSING_BRACKETS[opening]:
            yield
            while self.peek() == ",":
                self.expect(",")
                yield
        self.expect(_CLOSING_BRACKETS[opening])
