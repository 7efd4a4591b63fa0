"""Base class and helpers for incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.landed import LandedTable
from marketframe.storage.folders import Folder
from marketframe.storage.store import Store, Transaction
from marketframe.workspace import new_work_folder


class IncrementalJob(ABC):
    """Base class for jobs that incrementally maintain a result in `folder`.

    Updates are idempotent: the result depends only on the set of rows applied, regardless of their
    order, batch boundaries or repeated batches. To recover from an interruption, reapply the batch.
    """

    source: ClassVar[LandedTable]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Mapping[str, object] | None = None,
    ) -> None:
        self.spark, self.folder = spark, str(folder)
        self.store = Store(
            spark, folder, {"job": type(self).__name__, **(settings or {})}
        )

    def apply(self, batch: DataFrame) -> None:
        """Atomically apply a batch of rows from the `source` table."""
        with self.store.transaction() as txn:
            self._merge(txn, batch)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    @abstractmethod
    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        """Merge the batch into the stored tables within the transaction."""


def split_by_date(df: DataFrame, date_col: Column) -> list[DataFrame]:
    """Split a DataFrame into one batch per date, oldest first, to backfill a job.

    The data is written once, partitioned by date, so each batch reads only its own partition.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_work_folder(spark, "batches"))
    rebalanced = df.withColumn("batch", F.to_date(date_col)).hint("rebalance", "batch")
    rebalanced.write.partitionBy("batch").parquet(folder.path)
    partition_dirs = [name for name in folder.names() if name.startswith("batch=")]
    return [
        spark.read.schema(df.schema).parquet(folder / name) for name in partition_dirs
    ]
