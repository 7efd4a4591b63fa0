"""Tests for Python group reducers and the weighted median."""

import pytest

from marketframe.operators.reducers import (
    WEIGHTED_MEDIAN_SCHEMA,
    wrap_pandas_reducer,
    reduce_groups,
    weighted_median_price,
)
from marketframe.operators.trade_analytics import compute_weighted_median_prices
from tests.support import assert_same_rows, collect_rows, make_typed_trades_df


def test_reducer_receives_each_complete_group_in_order(spark):
    n_rows = 70_000
    permuted_step = f"id * 11 % {n_rows} AS step"
    df = spark.range(n_rows, numPartitions=5).selectExpr(
        "nullif(id % 3, 0) AS key", permuted_step
    )
    reducer = wrap_pandas_reducer(lambda group: {"steps": list(group["step"])})
    reduced = reduce_groups(df, ["key"], "step", reducer, "steps array<bigint>")
    expected = {
        key or None: sorted(n * 11 % n_rows for n in range(key, n_rows, 3))
        for key in range(3)
    }
    assert dict(collect_rows(reduced)) == expected


def test_large_group_is_batched_and_can_be_partially_consumed(spark):
    def summarize_first_batch(batches):
        batch = next(batches)
        return {"lowest": batch["id"][0].as_py(), "is_part": batch.num_rows < 50_000}

    df = spark.range(100_000).selectExpr("id", "id % 2 AS key")
    reduced = reduce_groups(
        df, ["key"], "id", summarize_first_batch, "lowest bigint, is_part boolean"
    )
    assert_same_rows(reduced, [(0, 0, True), (1, 1, True)])


@pytest.mark.parametrize(
    "medians",
    [
        lambda df: reduce_groups(
            df, ["symbol"], "trade_id", weighted_median_price, WEIGHTED_MEDIAN_SCHEMA
        ),
        lambda df: compute_weighted_median_prices(df, ["symbol"]),
    ],
    ids=["reducer", "native"],
)
def test_weighted_median_is_exact_at_half_of_total_weight(spark, medians):
    groups = {
        "exactly half": [(20, "0.3"), (10, "0.1"), (10, "0.2")],
        "just short": [(10, "0.29999999"), (20, "0.3")],
        "nothing traded": [(10, 0)],
    }
    rows = [
        (symbol, n, 0, price, qty, 0)
        for symbol, trades in groups.items()
        for n, (price, qty) in enumerate(trades)
    ]
    expected = [
        ("exactly half", 3, 10),
        ("just short", 2, 20),
        ("nothing traded", 1, None),
    ]
    assert_same_rows(medians(make_typed_trades_df(spark, rows)), expected)
