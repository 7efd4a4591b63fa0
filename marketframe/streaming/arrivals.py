"""Write existing data to a landing zone so that a file stream reads it in a specified order."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName, as_column
from marketframe.storage.folders import Folder
from marketframe.storage.results import write_result

_BYTES_PER_FILE = 32 * 2**20
_LANDING_DIR = "_arrivals"


class LandingZone(NamedTuple):
    """A landing folder and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


def land_sorted(
    df: DataFrame,
    order_by: ColumnOrName,
    folder: str,
    n_bytes: int,
    min_batches: int,
    bytes_per_batch: int,
) -> LandingZone:
    """Write `df`, of estimated size `n_bytes`, as landing files range-partitioned by `order_by`.

    The files form at least `min_batches` batches of up to roughly `bytes_per_batch` each.
    """
    bytes_per_file = min(_BYTES_PER_FILE, bytes_per_batch)
    n_files = max(min_batches, math.ceil(n_bytes / bytes_per_file))
    partitioned_df = (
        df.withColumn("_order", as_column(order_by))
        .repartitionByRange(n_files, "_order")
        .drop("_order")
    )
    return LandingZone(
        _land_partitions(partitioned_df, folder),
        min(n_files // min_batches, bytes_per_batch // bytes_per_file),
    )


def land_batches(
    df: DataFrame, batch_id: Column, folder: str, n_bytes: int, n_batches: int
) -> LandingZone:
    """Write `df`, of estimated size `n_bytes`, as landing files grouped by the original zero-based `batch_id`.

    Every batch gets the same number of files. One with too few rows to fill them shares a micro-batch with the next.
    """
    files_per_batch = max(1, math.ceil(n_bytes / n_batches / _BYTES_PER_FILE))
    partition_id = batch_id * files_per_batch + F.pmod(
        F.xxhash64(*df.columns), F.lit(files_per_batch)
    )
    partitioned_df = df.repartitionById(
        n_batches * files_per_batch, partition_id.cast("int")
    )
    return LandingZone(_land_partitions(partitioned_df, folder), files_per_batch)


def _land_partitions(df: DataFrame, folder: str) -> str:
    """Write one file per partition. Existing output in `folder` is kept so that its stream can resume."""
    write_result(df.sparkSession, lambda: df, folder, _LANDING_DIR)
    landing_dir = Folder(df.sparkSession, f"{folder}/{_LANDING_DIR}")
    # A file stream orders files by modification time, so set the times in file name (partition) order.
    for mtime, name in enumerate(landing_dir.names(), 1):
        landing_dir.set_time(name, mtime)
    return landing_dir.path
