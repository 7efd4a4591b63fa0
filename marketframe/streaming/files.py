"""Stream Parquet files from a landing folder into an incremental job.

No watermark is set, because a watermark drops late rows and these results must include all of them.
Deduplication state lives in the job's own date-partitioned tables rather than in executor memory. Spark
replays a batch after an interruption, and applying a batch is idempotent, so every row takes effect
exactly once. Files are tracked by path, so they must not change after they land.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.numbers import truncating_divide
from marketframe.incremental.job import IncrementalJob
from marketframe.sources.landed import LandedTable
from marketframe.storage.folders import Folder
from marketframe.storage.results import require_same_input
from marketframe.streaming.arrivals import land_sorted

BYTES_PER_BATCH = 32 * 2**30


def start_file_stream(
    job: IncrementalJob,
    landing_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start streaming the files in `landing_dir` into the job, resuming from its checkpoint.

    A batch reads as many files as fit in `bytes_per_batch`, or `files_per_batch` if set.
    A larger file is applied in slices of consecutive rows, and a restart skips the completed slices.

    If `every` is a trigger interval such as `"1 minute"`, the stream keeps polling for new files.
    Otherwise, it stops after processing all available files.
    """
    markers_dir = Folder(job.spark, f"{job.folder}/_stream/slices")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_file_size, max_row_index = batch_df.agg(
            F.max("file_size"), F.max("row_index")
        ).first()
        n_slices = math.ceil((max_file_size or 0) / bytes_per_batch)
        for slice_id in range(n_slices):
            if markers_dir.exists(
                marker := f"{batch_id}-{slice_id}-of-{n_slices}.json"
            ):
                continue
            n_rows = max_row_index // n_slices + 1
            job.apply(
                batch_df.filter(
                    truncating_divide("row_index", n_rows) == slice_id
                ).drop("file_size", "row_index")
            )
            # The last slice needs no marker, because Spark's batch commit covers it.
            if slice_id < n_slices - 1:
                markers_dir.publish_json(marker, {"next_row": (slice_id + 1) * n_rows})

    stream_df = read_file_stream(
        job.spark, job.source, landing_dir, files_per_batch, bytes_per_batch
    )
    return start_foreach_batch(
        stream_df.select("*", "_metadata.file_size", "_metadata.row_index"),
        process_batch,
        job.folder,
        every,
    )


def read_file_stream(
    spark: SparkSession,
    table: LandedTable,
    landing_dir: str,
    files_per_batch: int | None,
    bytes_per_batch: int,
) -> DataFrame:
    """Read `landing_dir` as a stream, limiting each batch by file count if given and by bytes otherwise."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # The default maxFileAge would ignore a file moved in with a timestamp over a week older than the newest.
    return (
        spark.readStream.schema(table.schema)
        .options(**rate_limit, maxFileAge="36500d")
        .parquet(str(landing_dir))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and checkpoints under `folder`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{folder}/_stream")
    )


def replay(
    job: IncrementalJob,
    data_dir: str,
    min_batches: int = 3,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Bring a job up to date with its source table, in batches of at most `bytes_per_batch`.

    A small table is still split into `min_batches`, so that results are committed early. A folder is read in
    place. A file stream cannot split a single-file table, so it is first rewritten as several files in the
    job's folder. After an interruption, or when more files have landed, the same call resumes from the checkpoint.
    """
    source = Folder(job.spark, job.source.path(data_dir))
    n_bytes = source.size("")
    if source.is_file(""):
        require_same_input(job.spark, [source.path], job.folder)
        source_df = job.source.read(job.spark, data_dir)
        landing_zone = land_sorted(
            source_df,
            "_metadata.row_index",
            job.folder,
            n_bytes,
            min_batches,
            bytes_per_batch,
        )
        query = start_file_stream(job, *landing_zone)
    else:
        target_bytes = _compute_bytes_per_batch(
            job.spark, source.path, n_bytes, min_batches
        )
        query = start_file_stream(
            job, source.path, bytes_per_batch=min(bytes_per_batch, target_bytes)
        )
    query.awaitTermination()


def _compute_bytes_per_batch(
    spark: SparkSession, landing_dir: str, n_bytes: int, n_batches: int
) -> int:
    """Return a byte limit that splits a folder into `n_batches`, or more if its files are too large for that.

    Whole files underfill an evenly sized batch. The remainder would form an extra batch, whose late rows
    cause as many corrections as those of a full one. Padding the limit by the largest file size avoids this.
    """
    even_limit = max(1, math.ceil(n_bytes / n_batches))
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )
    padded_limit = even_limit + (files_df.agg(F.max("length")).first()[0] or 0)
    return padded_limit if padded_limit * (n_batches - 1) < n_bytes else even_limit
