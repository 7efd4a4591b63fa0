"""Join a table with skewed join keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 32
# At a few hundred bytes per row, this limits the broadcast to about 100 MB per executor.
MAX_BROADCAST_ROWS = 500_000


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Inner join on salted keys, distributing each key's rows across tasks by the hash of `salt_by`.

    Adaptive query execution can split those tasks further. It cannot split an unsalted join whose
    lookup comes directly from an aggregation on the same keys.
    """
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted = df.withColumn("_salt", F.hash(salt_by).bitwiseAND(_NUM_SALT_BUCKETS - 1))
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    max_lookup_rows: int,
) -> DataFrame:
    """Inner join a narrow lookup of at most `max_lookup_rows` rows: broadcast if small, salted otherwise."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys))
    return salted_join(df, lookup, keys, salt_by)
