"""Streaming jobs that keep their progress in Spark's state store and write append-only tables.

Each micro-batch publishes one folder per table via a rename, so any Parquet reader can consume the output:

    <folder>/<table>/batch-00000007/part-*.parquet

After a restart, Spark replays an interrupted batch with the same input and state. Folders published by the
first attempt are kept, so every row is written exactly once and never changes.

A job that takes over from another leaves its predecessor's tables in place and reads them along with its own.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.sources.landed import LandedTable
from marketframe.storage.folders import Folder
from marketframe.storage.results import (
    require_same_input,
    require_same_settings,
    write_result,
)
from marketframe.streaming.arrivals import land_sorted
from marketframe.streaming.files import read_file_stream, start_foreach_batch

# Bounds how much data a single key can send to its task in one batch.
BYTES_PER_BATCH = 256 * 2**20

# Table holding the initial state of a warm-started job.
INITIAL_STATE_DIR = "_seeds"
_PREDECESSORS = "_predecessors.json"
_SUCCESSOR = "_successor.json"


class StatefulStream(ABC):
    """Base class for jobs that stream a landed table's files into append-only tables in `folder`.

    The state depends on `settings`, so reopening the folder with different settings raises an error.
    """

    source: ClassVar[LandedTable]
    # Sort column used to replay a stored table in its original arrival order.
    arrival_order: ClassVar[str]
    # The schema of each table, as DDL.
    tables: ClassVar[Mapping[str, str]]

    def __init__(
        self, spark: SparkSession, folder: str, settings: Mapping[str, object]
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._settings = {"job": type(self).__name__, **settings}
        require_same_settings(self.folder, self._settings)

    @property
    def is_retired(self) -> bool:
        """Whether a successor has taken over from this job, making it read-only."""
        return self.folder.exists(_SUCCESSOR)

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start streaming the files in `landing_dir`, oldest first, resuming from the last checkpoint.

        Each batch reads as many files as fit in `bytes_per_batch`, or `files_per_batch` files if set.
        If `every` is a trigger interval such as `"1 minute"`, the query keeps polling for new files.
        """
        self._require_in_charge()
        source_df = read_file_stream(
            self.spark, self.source, landing_dir, files_per_batch, bytes_per_batch
        )
        return start_foreach_batch(
            self._transform(source_df), self._commit, self.folder.path, every
        )

    def catch_up(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Process the files currently in `landing_dir`, and return the query once it has terminated."""
        query = self.start(landing_dir, files_per_batch, None, bytes_per_batch)
        self._await_end(query)
        return query

    def backfill(
        self, data_dir: str, min_batches: int = 3, where: Column | None = None
    ) -> StreamingQuery:
        """Replay a landed table as a stream ordered by `arrival_order`, regardless of its stored row order.

        `where` filters the rows this job processes. The sorted files are kept in the job's folder,
        so repeating the call after an interruption resumes from them.
        """
        source_df, n_bytes = self._landed(data_dir)
        return self._stream_sorted(
            source_df if where is None else source_df.filter(where),
            n_bytes,
            min_batches,
        )

    @abstractmethod
    def _transform(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming plan that turns `source` rows into the data for all output tables."""

    @abstractmethod
    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of `_transform` output to the tables."""

    def _landed(self, data_dir: str) -> tuple[DataFrame, int]:
        """Return the landed table and its size in bytes. The table must not change between backfill attempts."""
        table_path = self.source.path(data_dir)
        require_same_input(self.spark, [table_path], self.folder.path)
        return self.source.read(self.spark, data_dir), Folder(
            self.spark, table_path
        ).size("")

    def _stream_sorted(
        self, df: DataFrame, n_bytes: int, min_batches: int
    ) -> StreamingQuery:
        landing = land_sorted(
            df,
            self.arrival_order,
            self.folder.path,
            n_bytes,
            min_batches,
            BYTES_PER_BATCH,
        )
        return self.catch_up(*landing)

    def _succeed(self, previous: "StatefulStream") -> None:
        """Retire a stopped job and inherit its tables, which must be consistent with its state."""
        require_same_settings(previous.folder, self._settings)
        job_path = self.folder.absolute()
        lineage = [*previous._predecessors(), previous.folder.absolute()]
        has_started = any(
            map(self.folder.exists, ("_stream", INITIAL_STATE_DIR, _PREDECESSORS))
        )
        if job_path in lineage or has_started and self._predecessors() != lineage:
            raise ValueError(
                f"the job in {self.folder.path} has begun, so it cannot take over from another"
            )
        if previous.is_retired and previous.folder.read_json(_SUCCESSOR) == job_path:
            return
        previous._require_in_charge()
        if previous._has_uncommitted_rows():
            raise ValueError(
                f"the job in {previous.folder.path} stopped within a batch; let it finish that first"
            )
        if not has_started:
            self.folder.publish_json(_PREDECESSORS, lineage)
        previous.folder.publish_json(_SUCCESSOR, job_path)

    def _predecessors(self) -> list[str]:
        return (
            self.folder.read_json(_PREDECESSORS)
            if self.folder.exists(_PREDECESSORS)
            else []
        )

    def _require_in_charge(self) -> None:
        if self.is_retired:
            raise ValueError(
                f"the job in {self.folder.path} was taken over by {self.folder.read_json(_SUCCESSOR)}"
            )

    def _has_uncommitted_rows(self) -> bool:
        """Return whether a batch has published rows that are not reflected in the committed state."""
        batch_id = self._last_commit() + 1
        published = (
            table
            for table in self.tables
            if self.folder.exists(f"{table}/{_batch_folder(batch_id)}")
        )
        return not all(
            self._read(table, range(batch_id, batch_id + 1)).isEmpty()
            for table in published
        )

    def _last_commit(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return max(
            (
                int(name)
                for name in self.folder.names("_stream/commits")
                if name.isdigit()
            ),
            default=-1,
        )

    def _stored_state(self, operator: str) -> DataFrame | None:
        """Read an operator's state (`key`, `value`) as of the last committed batch, or None if there is none."""
        if (batch_id := self._last_commit()) < 0:
            return None
        metadata_df = self.spark.read.format("state-metadata").load(
            self.folder / "_stream"
        )
        operator_id = (
            metadata_df.filter(F.col("operatorName") == operator).first().operatorId
        )
        reader = self.spark.read.format("statestore").options(
            operatorId=operator_id, batchId=batch_id
        )
        return reader.load(self.folder / "_stream")

    def _await_end(self, query: StreamingQuery) -> None:
        query.awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._require_in_charge()
        try:
            # State is saved only if every partition is computed, so materialize even an already published batch.
            batch_df.persist().count()
            self._publish(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        write_result(
            self.spark, lambda: df, self.folder / table, _batch_folder(batch_id)
        )

    def _read(self, table: str, batch_ids: range | None = None) -> DataFrame:
        """Read a full table, including predecessors' output, or only the rows this job appended in `batch_ids`."""
        schema = self.tables[table]
        folders = [
            self.folder,
            *(
                Folder(self.spark, path)
                for path in self._predecessors()
                if batch_ids is None
            ),
        ]
        names = (
            [table]
            if batch_ids is None
            else [f"{table}/{_batch_folder(batch_id)}" for batch_id in batch_ids]
        )
        paths = [
            folder / name
            for folder in folders
            if folder.exists(table)
            for name in names
        ]
        if not paths:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


def _batch_folder(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"
