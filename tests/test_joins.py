"""Lookup joins on a skewed join key."""

import pytest
from pyspark.sql import functions as F

from marketframe.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.mark.parametrize(
    "lookup_rows", [2, MAX_BROADCAST_ROWS + 1], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, many_partitions, lookup_rows
):
    df = spark.range(8_000, numPartitions=8).withColumn("key", F.least("id", F.lit(2)))
    lookup = make_df(spark, [(1, "rare"), (2, "hot")], "key bigint, label string")
    joined = lookup_join(df, lookup, ["key"], F.col("id"), lookup_rows)
    assert_same_rows(joined, df.join(lookup, "key"))
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2_500
    )
