"""Parquet tables with atomic multi-table transactions.

Every write appends a layer: a new folder containing only the changed rows. A layer is committed once a
small versioned manifest lists it, so a failure at any point leaves the previous snapshot readable:

    <store>/<table>/layer=7/attempt=<id>/<partition>=<value>/part-*.parquet
    <store>/_manifests/3.json

A store supports one writer at a time and any number of readers.
"""

import copy
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.functions.columns import ColumnOrName, as_column
from marketframe.operators.joins import MAX_BROADCAST_ROWS
from marketframe.operators.revisions import latest_per_key
from marketframe.storage.folders import Folder

_MANIFESTS = "_manifests"
# Up to this many partitions, writing one file per task and partition is cheaper than shuffling first.
_FEW_PARTITIONS = 4
# Up to this size, shuffling the stored rows is cheaper than recomputing the batch to filter them.
_SMALL_TABLE_BYTES = 32 * 2**20
_BUCKETS = 4096


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Attributes:
        name: The table's folder name.
        schema: The schema, as a DDL string.
        keys: The primary key columns.
        partition: A date or year column used for partitioning and partition pruning. Its value must be
            the same for all versions of a row.
        append_only: Whether rows are immutable, so reads need no shuffle to find the latest version.
        bucket_by: A key column to hash into buckets. Files are sorted by bucket, so a batch can skip
            the rows of instruments it does not affect.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    partition: str | None = None
    append_only: bool = False
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass(frozen=True)
class Extent:
    """Batch statistics used for pruning: possible partitions, an upper bound on the row count, and buckets."""

    partitions: frozenset[str]
    rows: int
    buckets: frozenset[int] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_col: ColumnOrName | None,
        bucket_by: str | None = None,
    ) -> "Extent":
        """Compute the extent of `df`. The collected data is bounded by the number of dates or years and buckets."""
        partition_set = F.collect_set(
            F.lit("") if partition_col is None else as_column(partition_col)
        ).cast("array<string>")
        partitions, row_count, buckets = df.agg(
            partition_set, F.count("*"), F.collect_set(_bucket_id(bucket_by))
        ).first()
        return cls(
            frozenset(partitions), row_count, frozenset(buckets) if bucket_by else None
        )


@dataclass
class Manifest:
    """The data folders of each table, by partition value, with their sizes in bytes."""

    settings: dict[str, str]
    layers: int = 0
    folders: dict[str, dict[str, dict[str, int]]] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables as of one manifest version."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: Manifest) -> None:
        self._spark = spark
        self._root = root
        self._manifest = manifest

    def read(
        self,
        table: Table,
        partitions: Iterable[object] | None = None,
        buckets: Collection[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of a table, optionally filtered by `partitions`, `buckets` or `keys_df`."""
        versions_df = self._scan(table, self._folders(table, partitions))
        if table.bucket_by and buckets is not None:
            bucket_list = ", ".join(map(str, buckets)) or "NULL"
            versions_df = versions_df.filter(
                f"bucket IS NULL OR bucket IN ({bucket_list})"
            )
        if keys_df is not None:
            versions_df = versions_df.join(keys_df, list(table.keys), "left_semi")
        return _drop_deleted_rows(table, _get_latest_versions(table, versions_df))

    def read_for(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions and buckets that occur in `df`."""
        if table.name not in self._manifest.folders:
            return self.read(table)
        extent = Extent.of(df, table.partition, table.bucket_by)
        return self.read(table, extent.partitions, extent.buckets)

    def read_matching(
        self, table: Table, df: DataFrame, extent: Extent | None
    ) -> DataFrame:
        """Read a superset of the stored rows whose keys occur in `df`, pruning where it is cheap.

        The keys of a small batch are broadcast to filter the scan, which avoids shuffling a large table.
        """
        if extent is None:
            return self.read(table)
        is_large = (
            sum(self._folders(table, extent.partitions).values()) > _SMALL_TABLE_BYTES
        )
        if is_large and extent.rows <= MAX_BROADCAST_ROWS:
            return self.read(
                table,
                extent.partitions,
                extent.buckets,
                F.broadcast(df.select(*table.keys)),
            )
        return self.read(table, extent.partitions, extent.buckets)

    def newer_rows(
        self,
        table: Table,
        df: DataFrame,
        version_cols: Sequence[str],
        extent: Extent | None = None,
    ) -> DataFrame:
        """Return the rows of `df` that have a new key or are newer than the stored row by `version_cols`."""
        row_version = F.struct(*version_cols)
        stored_df = self.read_matching(table, df, extent).select(
            *table.keys, row_version.alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (row_version > F.col("_stored"))
        return (
            df.join(stored_df, list(table.keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def _folders(
        self, table: Table, partitions: Iterable[object] | None
    ) -> dict[str, int]:
        by_partition = self._manifest.folders.get(table.name, {})
        selected = by_partition if partitions is None else map(str, partitions)
        return {
            folder: size
            for value in selected
            for folder, size in by_partition.get(value, {}).items()
        }

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [self._root / folder for folder in folders]
        schema = (
            f"{table.schema}, deleted boolean, bucket int, layer int, attempt string"
        )
        if not paths:
            # limit(0) lets the optimizer recognize an empty relation and eliminate it from joins.
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option(
            "basePath", self._root / table.name
        )
        return reader.parquet(*paths)


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads see the snapshot from the start of the transaction.

    Writes return their rows read back from storage, so downstream steps do not recompute them.
    The optional `extent` describes the batch and is used to reduce scanning and shuffling.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, manifest: Manifest, max_layers: int
    ) -> None:
        super().__init__(spark, root, manifest)
        self.outcome = copy.deepcopy(manifest)
        self._max_layers = max_layers

    def put(
        self, table: Table, df: DataFrame, extent: Extent | None = None
    ) -> DataFrame:
        """Upsert rows by key, or append them if the table is append-only."""
        return self._add_layer(table, df.withColumn("deleted", F.lit(False)), extent)

    def put_new(
        self, table: Table, df: DataFrame, extent: Extent | None = None
    ) -> DataFrame:
        """Deduplicate by key and insert the rows not yet stored. Rows that share a key must be identical."""
        keys = list(table.keys)
        new_df = df.dropDuplicates(keys).join(
            self.read_matching(table, df, extent), keys, "left_anti"
        )
        return self.put(table, new_df, extent)

    def put_newer(
        self,
        table: Table,
        df: DataFrame,
        version_cols: Sequence[str],
        extent: Extent | None = None,
    ) -> DataFrame:
        """Upsert rows, updating a stored row only if the incoming one is newer by `version_cols`."""
        return self.put(table, self.newer_rows(table, df, version_cols, extent), extent)

    def replace(
        self,
        table: Table,
        old_df: DataFrame,
        new_df: DataFrame,
        extent: Extent | None = None,
    ) -> DataFrame:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences."""
        keys = list(table.keys)
        values = F.struct(*(name for name in table.columns if name not in keys))
        changes_df = (
            old_df.select(*keys, values.alias("_old"))
            .join(new_df.select(*keys, values.alias("_new")), keys, "full")
            .filter(~F.equal_null("_old", "_new"))
            .select(*keys, "_new.*", F.isnull("_new").alias("deleted"))
        )
        return self._add_layer(table, changes_df, extent)

    def delete(self, table: Table, df: DataFrame, extent: Extent | None = None) -> None:
        """Write tombstones for the keys in `df`."""
        schema = StructType.fromDDL(table.schema)
        null_cols = {
            col.name: F.lit(None).cast(col.dataType)
            for col in schema
            if col.name not in table.keys
        }
        null_cols.pop(table.partition, None)
        self._add_layer(
            table, df.withColumns({**null_cols, "deleted": F.lit(True)}), extent
        )

    def _add_layer(
        self, table: Table, df: DataFrame, extent: Extent | None
    ) -> DataFrame:
        written_folders = self._write(table, df, extent)
        self._compact(table)
        return _drop_deleted_rows(table, self._scan(table, written_folders))

    def _compact(self, table: Table) -> None:
        """Compact the recent layers of partitions that exceed `max_layers`, to keep reads fast."""
        to_compact = []
        for folders in self.outcome.folders.get(table.name, {}).values():
            if len(folders) > self._max_layers:
                for folder in _select_layers_to_compact(folders):
                    to_compact.append(folder)
                    del folders[folder]
        if to_compact:
            self._write(
                table, _get_latest_versions(table, self._scan(table, to_compact))
            )

    def _write(
        self, table: Table, df: DataFrame, extent: Extent | None = None
    ) -> list[str]:
        """Write a layer, register its non-empty folders in the pending manifest, and return them."""
        self.outcome.layers += 1
        layer_dir = (
            f"{table.name}/layer={self.outcome.layers}/attempt={uuid.uuid4().hex}"
        )
        partition_cols = [table.partition] if table.partition else []
        df = df.select(
            *table.columns, "deleted", _bucket_id(table.bucket_by).alias("bucket")
        )
        if extent is None or len(extent.partitions) > _FEW_PARTITIONS:
            # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
            df = df.hint("rebalance", *partition_cols)
        # Sorting enables data skipping by bucket or key using the Parquet statistics.
        df = df.sortWithinPartitions(*partition_cols, "bucket", *table.keys)
        df.write.partitionBy(*partition_cols).parquet(self._root / layer_dir)

        if partition_cols:
            name_parts = [name.partition("=") for name in self._root.names(layer_dir)]
            written_folders = {
                value: f"{layer_dir}/{column}={value}"
                for column, _, value in name_parts
                if value
            }
        else:
            written_folders = (
                {} if self._scan(table, [layer_dir]).isEmpty() else {"": layer_dir}
            )
        for value, folder in written_folders.items():
            partitions = self.outcome.folders.setdefault(table.name, {})
            partitions.setdefault(value, {})[folder] = self._root.size(folder)
        return list(written_folders.values())


class Store:
    """A set of transactional tables under one root folder.

    `settings` are the job parameters that the stored rows depend on. Opening the store with different
    settings raises `ValueError`, because existing and new rows would be inconsistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Mapping[str, object] | None = None,
        max_layers: int = 32,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, folder)
        self._max_layers = max_layers
        self._settings = {name: str(value) for name, value in (settings or {}).items()}
        versions = [name.removesuffix(".json") for name in self._root.names(_MANIFESTS)]
        self._version = max(
            (int(version) for version in versions if version.isdigit()), default=0
        )
        if (stored_settings := self._manifest().settings) != self._settings:
            raise ValueError(
                f"{folder} was built with {stored_settings}, not with {self._settings}"
            )

    @property
    def version(self) -> int:
        """The number of committed transactions that changed the store."""
        while self._root.exists(f"{_MANIFESTS}/{self._version + 1}.json"):
            self._version += 1
        return self._version

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given partition values."""
        return Snapshot(self._spark, self._root, self._manifest()).read(
            table, partitions
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds and changes at least one row."""
        base_manifest = self._manifest()
        next_manifest_path = f"{_MANIFESTS}/{self._version + 1}.json"
        transaction = Transaction(
            self._spark, self._root, base_manifest, self._max_layers
        )
        yield transaction
        if transaction.outcome.folders != base_manifest.folders:
            self._root.publish_json(next_manifest_path, asdict(transaction.outcome))

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by compaction or interrupted writes, for a retention job to remove.

        In-progress writes are excluded. A reader on an older snapshot may still need some of these folders.
        """
        manifest = self._manifest()
        referenced_folders = {
            folder
            for partitions in manifest.folders.values()
            for folders in partitions.values()
            for folder in folders
        }
        return [
            self._root / folder
            for table in manifest.folders
            for layer in self._root.names(table)
            if int(layer.removeprefix("layer=")) <= manifest.layers
            for folder in self._data_folders(f"{table}/{layer}")
            if folder not in referenced_folders
        ]

    def _data_folders(self, folder: str) -> list[str]:
        subfolders = [
            f"{folder}/{name}" for name in self._root.names(folder) if "=" in name
        ]
        return [
            leaf for subfolder in subfolders for leaf in self._data_folders(subfolder)
        ] or [folder]

    def _manifest(self) -> Manifest:
        if (version := self.version) == 0:
            return Manifest(self._settings)
        return Manifest(**self._root.read_json(f"{_MANIFESTS}/{version}.json"))


def _bucket_id(column: str | None) -> Column:
    return (
        F.pmod(F.hash(column), F.lit(_BUCKETS)) if column else F.lit(None).cast("int")
    )


def _get_latest_versions(table: Table, versions_df: DataFrame) -> DataFrame:
    return (
        versions_df
        if table.append_only
        else latest_per_key(versions_df, table.keys, ["layer"])
    )


def _drop_deleted_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(~F.col("deleted")).select(*table.columns)


def _select_layers_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select a partition's layers to compact, skipping the oldest while it is larger than all newer ones combined.

    This avoids rewriting a large table to merge a few small batches.
    """
    folders = list(sizes)
    while len(folders) > 2 and sizes[folders[0]] > sum(
        sizes[folder] for folder in folders[1:]
    ):
        folders.pop(0)
    return folders
