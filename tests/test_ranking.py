"""Tests for ranking rows and selecting the latest revision per key."""

import random

import pytest
from pyspark.sql import functions as F

from marketframe.operators.ranking import rank_all, top_rows, top_rows_per_key
from marketframe.operators.revisions import latest_per_key
from tests.support import assert_same_rows, collect_column, make_df, collect_rows


def test_ranks_are_consecutive_across_partitions_with_many_ties(spark, many_partitions):
    rng = random.Random(2)
    rows = [(row_id, rng.choice([None, 0, rng.randrange(50)])) for row_id in range(900)]
    ranked = rank_all(
        make_df(spark, rows, "id int, size int"), [F.desc_nulls_last("size"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert_same_rows(ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])


def test_top_rows_respects_limit_with_ties_at_cutoff(spark):
    df = make_df(spark, [(1, 5), (2, 9), (3, 5), (4, 5)], "id int, size int")
    assert collect_rows(top_rows(df, [F.desc("size"), "id"], 2)) == [
        (2, 9, 1),
        (1, 5, 2),
    ]


@pytest.mark.parametrize("n", [3, 1_200])
def test_top_rows_per_key_handles_small_and_large_limits(spark, n):
    df = spark.range(9_001, numPartitions=4).withColumn("key", F.col("id") < 9_000)
    top = top_rows_per_key(df, ["key"], [F.desc("id")], n)
    assert collect_column(top.filter("key"), "id", "rank") == list(
        range(8_999, 8_999 - n, -1)
    )
    assert collect_rows(top.filter("NOT key")) == [(9_000, False, 1)]


@pytest.mark.parametrize(
    ("recency", "expected"),
    [(["minor"], (9, 1, 7)), (["major", "minor"], (None, 2, 3))],
)
def test_latest_per_key_returns_entire_row_including_nulls(spark, recency, expected):
    rows = [("a", 9, 1, 7), ("a", 5, 2, 1), ("a", None, 2, 3), ("a", None, 2, 3)]
    df = make_df(spark, rows, "key string, value int, major int, minor int")
    assert collect_rows(latest_per_key(df, ["key"], recency)) == [("a", *expected)]
