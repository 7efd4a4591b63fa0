"""Tests for sliding windows over a mergeable reducer: window contents, row order and merge count."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from marketframe.functions.times import EPOCH, MINUTE
from marketframe.operators.mergeable import MergeableReducer, PricePath
from marketframe.operators.series import Series
from marketframe.operators.sliding import reduce_in_windows, merge_trailing_states
from tests.support import assert_same_rows, make_df, collect_rows

MULTILEVEL_SERIES = Series(("symbol",), "trade_id", spans=(20, 7))


@settings(max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda width: st.tuples(st.just(width), st.sets(st.integers(-width, width - 1)))
    )
)
def test_any_window_width_needs_at_most_three_merges_per_pane(case):
    width, panes = case[0], sorted(case[1])
    merge_calls = []

    def merge(earlier, later):
        merge_calls.append(1)
        return earlier + later

    actual = dict(
        merge_trailing_states({pane: [pane] for pane in panes}, 0, width, merge)
    )
    assert actual == {
        last_pane: [pane for pane in panes if last_pane - width < pane <= last_pane]
        for last_pane in panes
        if last_pane >= 0
    }
    assert len(merge_calls) <= len(panes) + len(actual)


def test_windows_preserve_row_order_and_distribute_skewed_pane_across_tasks(
    spark, many_partitions
):
    class TrackingReducer(MergeableReducer):
        columns = ()
        schema = "ids array<bigint>, n_tasks bigint"

        def partial(self, rows):
            return rows["trade_id"].to_pylist(), {TaskContext.get().partitionId()}

        def merge(self, earlier, later):
            return earlier[0] + later[0], earlier[1] | later[1]

        def finish(self, state):
            return {"ids": state[0], "n_tasks": len(state[1])}

    # QUIET starts before the Unix epoch, has a gap longer than one window, and has out-of-order timestamps.
    trades = [
        ("QUIET", n, 30 * n - 200 * (n % 7 == 0))
        for n in range(-40, 60)
        if not 10 < n < 35
    ]
    trades += [("BUSY", n, n % 60) for n in range(2000)]
    rows = [
        (symbol, n, EPOCH + timedelta(seconds=seconds)) for symbol, n, seconds in trades
    ] + [("QUIET", 99, None)]
    df = make_df(spark, rows, "symbol string, trade_id bigint, ts timestamp_ntz")
    actual = collect_rows(
        reduce_in_windows(
            df, MULTILEVEL_SERIES, TrackingReducer(), "ts", 5 * MINUTE, MINUTE
        )
    )

    sorted_trades = sorted((symbol, seconds // 60, n) for symbol, n, seconds in trades)
    expected = [
        (
            symbol,
            EPOCH + (last_pane + 1) * MINUTE,
            [
                n
                for trade_symbol, pane, n in sorted_trades
                if trade_symbol == symbol and 0 <= last_pane - pane < 5
            ],
        )
        for symbol, last_pane in {trade[:2] for trade in sorted_trades}
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert [row[3] for row in actual if row[0] == "BUSY"] == [8]


@pytest.mark.parametrize(("length", "step"), [(5, 2), (1, 2), (0, 1), (1, 0), (-2, -1)])
def test_window_length_must_be_positive_multiple_of_step(spark, length, step):
    with pytest.raises(ValueError, match="whole number of steps"):
        reduce_in_windows(
            spark.range(0),
            MULTILEVEL_SERIES,
            PricePath(),
            "ts",
            length * MINUTE,
            step * MINUTE,
        )
