"""Partitioned and bucketed catalog tables that let queries avoid shuffles.

Rows are shuffled once, on append. After that, filters on the partition column use partition pruning,
and aggregations, windows and joins on the bucket columns need no shuffle.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketframe.storage.folders import Folder
from marketframe.storage.results import require_same_input, require_same_settings


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Attributes:
        name: Base table name, to which a hash of the table's location is appended.
        schema: Table schema as a DDL string.
        partition: Partition column, with one folder per value.
        bucket_by: Columns whose hash determines a row's bucket, and therefore the task that reads it.
        sort_by: Sort columns within each file, which enable data skipping with Parquet statistics.
    """

    name: str
    schema: str
    partition: str
    bucket_by: tuple[str, ...]
    sort_by: tuple[str, ...]


class BucketedTable:
    """An external table stored in `folder` and registered in the catalog as `name`.

    One task reads each bucket, so choose `buckets` for the table's eventual size. Only `compact_into` can
    change it. The folder holds everything needed to register the table without a persistent catalog.
    """

    def __init__(
        self, spark: SparkSession, layout: TableLayout, folder: str, buckets: int
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.buckets = buckets
        self.folder = Folder(spark, folder)
        require_same_settings(
            self.folder,
            {"table": layout.name, "bucket_by": layout.bucket_by, "buckets": buckets},
        )
        self.name = f"{layout.name}_{hashlib.sha256(self.folder.qualified().encode()).hexdigest()[:12]}"
        location = self.folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({layout.schema}) USING parquet
            PARTITIONED BY ({layout.partition})
            CLUSTERED BY ({", ".join(layout.bucket_by)})
            SORTED BY ({", ".join(layout.sort_by)}) INTO {buckets:d} BUCKETS
            LOCATION '{location}'"""
        )
        spark.catalog.recoverPartitions(self.name)

    @property
    def is_filled(self) -> bool:
        """Whether at least one append has completed."""
        return self.folder.exists("_SUCCESS")

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one sorted file per partition and bucket."""
        self._arranged(df).write.insertInto(self.name)

    def compact_into(self, target: "BucketedTable") -> None:
        """Write the deduplicated rows to a new table with the same layout, one file per partition and bucket.

        Each append adds that many files and may add duplicates, so reads slow down over time. No shuffle is
        needed if `target` has the same bucket count. This table is left unchanged for its readers. Safe to
        retry after an interruption; a `target` populated from different input files is rejected.
        """
        if target.layout != self.layout or target.name == self.name:
            raise ValueError(
                f"{target.folder.path} must be another table of {self.layout.name}"
            )
        self.spark.catalog.refreshTable(self.name)
        require_same_input(
            self.spark,
            [self.folder.path],
            target.folder.path,
            is_filled=target.is_filled,
        )
        if not target.is_filled:
            target.append(self.read().distinct())

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self.spark.table(self.name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(self.read().columns).repartition(
            self.buckets, *self.layout.bucket_by
        )
