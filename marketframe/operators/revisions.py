"""Deduplicate records that were downloaded more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the latest row for each key, preserving any nulls in that row.

    `order_by` lists the columns that determine recency, in priority order; rows that tie on all of
    them must be exact duplicates. This uses an aggregate rather than a window, so a heavily
    duplicated key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash instead of sort aggregation and prune unused columns.
        return grouped.agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_columns)
        )
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return grouped.agg(latest.alias("_latest")).select(*keys, "_latest.*")
