"""Top-N selection, global ranking and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName
from marketframe.operators.series import Series
from marketframe.workspace import truncate_lineage


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based rank in `rank_column`.

    Spark limits each partition to `n` rows per key before the shuffle, but only for `n` up to
    `windowGroupLimitThreshold`. Above that threshold, the same limit is applied explicitly.
    """

    def limit_per_group(input_df: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return limit_per_group(df, *keys)


def rank_all(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based `rank` without sorting the table in a single partition.

    Rows are range-partitioned on `order_by`, which must have no ties. A row's rank is its local rank
    plus the row count of all preceding partitions. Spark picks range boundaries by sampling, so the
    partitions are checkpointed to ensure that counts and local ranks use the same boundaries.
    """
    partitioned = truncate_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = partitioned.groupBy("_range").count()
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(partition_sizes.select("_range", offset.alias("_before")))
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col("_before") + local_rank).alias("rank")
    )


def with_sample_flag(
    df: DataFrame, series: Series, flag_column: str, n: int, seed: int
) -> DataFrame:
    """Flag exactly `n` random rows per series in `flag_column`, or all rows if the series is shorter.

    Sampling hashes the seed with each row's key, so it does not depend on input order,
    partitioning, task retries or the other series.
    """
    row_key = [*series.keys, series.order]
    order_by = [F.md5(F.concat_ws("|", F.lit(seed), *row_key)), series.order]
    if not series.spans:
        sample_rank = F.row_number().over(
            Window.partitionBy(*series.keys).orderBy(*order_by)
        )
        return df.withColumn(flag_column, sample_rank <= n)
    sampled = top_rows_per_key(
        df.select(*row_key), series.keys, order_by, n, flag_column
    )
    return df.join(sampled, row_key, "left").select(
        *df.columns, F.isnotnull(flag_column).alias(flag_column)
    )
