"""Tests that the Bloom prefilter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql import functions as F

from marketframe.llm.bit_filter import bloom_prefilter
from tests.support import get_executed_plan_nodes, make_df, collect_rows


def make_hashes_df(spark, n_rows):
    return spark.range(n_rows).select("id", F.xxhash64("id").alias("hash"))


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(10**6, 0.01), (2000, 0.07), (1, 1)]
)
def test_smaller_filter_allows_more_false_positives_but_no_false_negatives(
    spark, max_words, most_passing
):
    result = bloom_prefilter(
        make_hashes_df(spark, 220_000),
        make_hashes_df(spark, 20_000),
        "hash",
        20_000,
        max_words,
    )
    matches, false_positives = result.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert matches == 20_000 and false_positives <= most_passing * 200_000
    (broadcast,) = (
        node
        for node in get_executed_plan_nodes(result)
        if node.nodeName() == "BroadcastExchange"
    )
    assert broadcast.metrics().apply("numOutputRows").value() <= max_words


def test_handles_extreme_duplicate_and_null_hashes_and_empty_filter(spark):
    df = make_df(
        spark, [(-(2**63),), (-1,), (0,), (0,), (2**63 - 1,), (None,)], "hash long"
    )
    assert (
        sorted(collect_rows(bloom_prefilter(df, df, "hash", 6)))
        == collect_rows(df)[:-1]
    )
    assert bloom_prefilter(df, df.limit(0), "hash", 0).isEmpty()
