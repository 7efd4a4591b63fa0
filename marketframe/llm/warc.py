"""Write pages to deterministic, sharded WARC archives and read them back.

Tasks write the archives through PyArrow, so the folder can be on any filesystem that both PyArrow
and Spark support: HDFS, S3, GCS, or a path mounted on all executors.
"""

import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions.numbers import truncating_divide
from marketframe.llm.frames import materialize_lookup, get_shuffle_partitions
from marketframe.llm.warc_records import (
    PAGE_ID_FIELD,
    RESPONSE,
    CaptureMetadata,
    format_record,
    parse_records,
)
from marketframe.storage.folders import Folder
from marketframe.workspace import truncate_lineage

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"
_RECORD_SCHEMA = """file string, page_id long, url string, record_type string, record_id string,
    refers_to string, payload_digest string, payload binary"""
# The `wbits` value that makes zlib write a gzip member.
_GZIP_MEMBER = 31
_HEADER_BYTES = 500
_BYTES_PER_BATCH = 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    file_bytes: int = 100 * 2**20,
    shard_bytes: int = 2**30,
    min_shards: int = 48,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes the
    response record, and the others become revisit records. All headers and digests are recomputed.

    Records are sorted by id and range-partitioned into about `min_shards` shards of equal size, or more
    if a shard would exceed `shard_bytes` of HTML. Each task writes one shard, with one gzip member per
    record, and rolls over to a new file before exceeding `file_bytes`. File names and contents depend
    only on the pages and these arguments, not on partitioning or retries.

    Each file is written under a temporary name and renamed once complete. The manifest is committed
    last, and only the files it lists belong to the archive. An interrupted run can be retried, but a
    folder that already holds a complete archive raises `FileExistsError`.

    Null HTML becomes an empty payload, and a null or empty URL is written as `about:blank`. A record
    larger than `file_bytes` gets its own file. Pages with a null id sort last and rank lowest among
    duplicate payloads. Pages that share an id are ordered by a hash, so they can span several shards.
    Each duplicate row gets its own record, like any other page with that payload. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")

    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long")
    records = pages.select(
        _page_sort_key(page_id, payload).alias("place"),
        page_id,
        "url",
        payload.alias("payload"),
    )
    page_metadata = truncate_lineage(
        records.groupBy(
            "place",
            "page_id",
            "url",
            _content_hash().alias("content"),
            F.length("payload").alias("bytes"),
        ).agg(F.count("*").alias("rows"))
    )
    bounds = _compute_shard_bounds(page_metadata, shard_bytes, min_shards)

    @F.arrow_udf("int")
    def assign_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, sort_keys.to_numpy(zero_copy_only=False), "right"),
            pa.int32(),
        )

    # Each revisit marker row sorts directly before its page, which avoids shuffling payloads for a join.
    sharded = (
        records.withColumn("content", _content_hash())
        .unionByName(
            _find_duplicate_payloads(page_metadata, min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", assign_shard("place"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(
            "place", "page_id", "url", "content", F.col("original").isNull()
        )
    )
    date = (
        captured_at.replace(tzinfo=captured_at.tzinfo or UTC)
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(
        _compress_records, date=date, min_revisit_bytes=min_revisit_bytes
    )
    write = partial(
        _write_shard,
        folder=target.qualified(),
        compress=compress,
        file_bytes=file_bytes,
    )
    temp_manifest = f"_draft-{MANIFEST}-{uuid.uuid4().hex}"
    sharded.mapInArrow(write, _MANIFEST_SCHEMA).hint("rebalance").write.json(
        target / temp_manifest
    )
    target.rename(temp_manifest, MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete archive's manifest: each `file` with its `shard`, `records`, `bytes` and `sha256`."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(Folder(spark, folder) / MANIFEST)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and validate the files in the manifest, returning one row per record.

    The columns are `file`, `page_id`, `url`, `record_type`, `record_id`, `payload_digest`, `payload`
    (responses only) and `refers_to` (the original's record id, revisits only). A corrupt record or a
    record count that differs from the manifest raises an error.
    """
    manifest = read_manifest(spark, folder)
    n_partitions = max(1, min(manifest.count(), get_shuffle_partitions(manifest)))
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    read = partial(_read_files, folder=Folder(spark, folder).qualified(), schema=schema)
    return (
        manifest.select("file", "records")
        .repartition(n_partitions)
        .mapInArrow(read, _RECORD_SCHEMA)
    )


def _page_sort_key(page_id: Column, payload: Column) -> Column:
    """Build a string key that sorts by page id, nulls last, then by a hash of the URL and payload."""
    hex_id = F.lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0")
    return F.concat(
        F.coalesce(hex_id, F.lit("none")), F.hex(F.xxhash64("url", payload))
    )


def _content_hash() -> Column:
    """Hash the payload for deduplication, using SHA-256 because SHA-1 collisions can be forged."""
    return F.unhex(F.sha2("payload", 256))


def _find_duplicate_payloads(
    page_metadata: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return the pages that duplicate another page's payload, with that page as `original`."""
    capture = F.struct("page_id", "url")
    originals = (
        page_metadata.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(capture).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    lookup = materialize_lookup(
        originals, 1 + F.zeroifnull(F.length("original.url")) / 200
    )
    return (
        page_metadata.join(lookup, "content")
        .where(capture != F.col("original"))
        .drop("bytes", "rows", "copies")
    )


def _compute_shard_bounds(
    page_metadata: DataFrame, shard_bytes: int, min_shards: int
) -> np.ndarray:
    """Return the starting sort key of each shard after the first, using exact running totals rather than sampling."""
    # Include header overhead so that a large number of empty pages still spans several shards.
    sizes = page_metadata.groupBy("place").agg(
        F.sum(F.col("rows") * (F.col("bytes") + _HEADER_BYTES)).alias("bytes")
    )
    ordered = truncate_lineage(
        sizes.repartitionByRange("place").withColumn("part", F.spark_partition_id())
    )
    parts = sorted(ordered.groupBy("part").agg(F.sum("bytes")).collect())
    totals = np.array([total for _, total in parts], np.int64)
    offsets = pa.table(
        {
            "part": np.array([part for part, _ in parts], np.int32),
            "earlier": totals.cumsum() - totals,
        }
    )
    target_bytes = max(1, min(shard_bytes, math.ceil(totals.sum() / min_shards)))

    local_offset = F.sum("bytes").over(
        Window.partitionBy("part").orderBy("place")
    ) - F.col("bytes")
    shard_starts = (
        ordered.join(
            F.broadcast(page_metadata.sparkSession.createDataFrame(offsets)), "part"
        )
        .withColumn(
            "shard", truncating_divide(F.col("earlier") + local_offset, target_bytes)
        )
        .groupBy("shard")
        .agg(F.min("place").alias("place"))
    )
    return np.sort(shard_starts.toArrow()["place"].to_numpy())[1:]


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    compress: Callable[[Iterable[dict]], Iterator[bytes]],
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        members = compress(shard_rows)
        member, file_index = next(members, None), 0
        while member:
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            checksum, size, count = hashlib.sha256(), 0, 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                while member and (not count or size + len(member) <= file_bytes):
                    stream.write(member)
                    checksum.update(member)
                    member, size, count = (
                        next(members, None),
                        size + len(member),
                        count + 1,
                    )

            # The name includes the checksum, so an existing file from another attempt is identical.
            name = f"{shard:06d}-{file_index:04d}-{checksum.hexdigest()[:16]}.warc.gz"
            if fs.get_file_info(f"{path}/{name}").type == FileType.File:
                fs.delete_file(temp_path)
            else:
                fs.move(temp_path, f"{path}/{name}")
            entry = {
                "file": name,
                "shard": shard,
                "records": count,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([entry])
            file_index += 1


def _compress_records(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    for (page_id, url, _), page_rows in groupby(
        rows, lambda row: (row["page_id"], row["url"], row["content"])
    ):
        first_row = next(page_rows)
        original = first_row["original"] and CaptureMetadata(**first_row["original"])
        for copy_index, row in enumerate(
            page_rows if original else chain([first_row], page_rows)
        ):
            capture = CaptureMetadata(page_id, url, copy_index)
            yield zlib.compress(
                format_record(capture, row["payload"], date, original),
                wbits=_GZIP_MEMBER,
            )
            if not original and len(row["payload"]) >= min_revisit_bytes:
                original = capture


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(folder, entry["file"], entry["records"]):
            rows.append(row)
            size += len(row["payload"] or b"") + _HEADER_BYTES
            if size >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(folder: str, name: str, expected_count: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(folder)
    count = 0
    with fs.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    ) as stream:
        for fields, payload in parse_records(gzip.GzipFile(fileobj=stream, mode="rb")):
            count += 1
            page_id = fields.get(PAGE_ID_FIELD.lower())
            yield {
                "file": name,
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields["warc-payload-digest"],
                "payload": payload if fields["warc-type"] == RESPONSE else None,
            }
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but the manifest says {expected_count}"
        )
