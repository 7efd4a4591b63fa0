"""Tests that mergeable reducers match single-task results while distributing each group across tasks."""

from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from marketframe.operators.mergeable import (
    MergeableReducer,
    PricePath,
    WeightedMedian,
    tree_reduce,
)
from marketframe.operators.series import Series
from marketframe.operators.trade_analytics import compute_weighted_median_prices
from tests.support import assert_same_rows, collect_rows

MULTILEVEL_SERIES = Series(("symbol",), "trade_id", spans=(500, 7))


@pytest.fixture(scope="module")
def trades(spark):
    """Return skewed trades in which one symbol has 90% of the rows."""
    return spark.range(-5000, 25_000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, 'B', 'A') AS symbol",
        "id AS trade_id",
        "CAST(100 + pmod(hash(id), 500) / 100 + sin(id / 3000) * 30 AS decimal(18,8)) AS price",
        "CAST(pmod(hash(id, 1), 9999) * 1000000.00000001 AS decimal(18,8)) AS qty",
    )


def test_custom_reducer_merges_partials_in_order_across_tasks(trades, many_partitions):
    class TaskTrackingReducer(MergeableReducer):
        columns = ()
        schema = "in_order boolean, cnt long, most_in_one_task long"

        def partial(self, rows):
            return [(TaskContext.get().partitionId(), rows["trade_id"].to_pylist())]

        def merge(self, earlier, later):
            return earlier + later

        def finish(self, state):
            ids = [trade_id for _, chunk in state for trade_id in chunk]
            max_task_rows = max(
                sum(len(chunk) for chunk_task, chunk in state if chunk_task == task)
                for task, _ in state
            )
            return {
                "in_order": ids == sorted(ids),
                "cnt": len(ids),
                "most_in_one_task": max_task_rows,
            }

    ((_, in_order, count, max_task_rows),) = collect_rows(
        tree_reduce(trades, MULTILEVEL_SERIES, TaskTrackingReducer()).filter(
            "symbol = 'A'"
        )
    )
    assert in_order and count == 27_000 and max_task_rows < count / 3


def test_price_path_matches_single_task_result(trades):
    single_task_series = Series(MULTILEVEL_SERIES.keys, MULTILEVEL_SERIES.order)
    assert_same_rows(
        tree_reduce(trades, MULTILEVEL_SERIES, PricePath()),
        tree_reduce(trades, single_task_series, PricePath()),
    )


def test_merged_weighted_median_is_exact(trades):
    assert_same_rows(
        tree_reduce(trades, MULTILEVEL_SERIES, WeightedMedian()),
        compute_weighted_median_prices(trades, ["symbol"]),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.floats(0.01, 1000), min_size=1, max_size=4), min_size=1, max_size=9
    )
)
def test_price_path_is_independent_of_batch_boundaries(batches):
    prices = reduce(list.__add__, batches)
    result = PricePath()(pa.record_batch({"price": batch}) for batch in batches)
    assert result == pytest.approx(PricePath()([pa.record_batch({"price": prices})]))
    pairwise_returns = (
        later / earlier - 1 for i, earlier in enumerate(prices) for later in prices[i:]
    )
    assert result["max_drawdown"] == pytest.approx(min(pairwise_returns))
