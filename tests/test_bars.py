"""Test bar aggregation against worked examples and a sequential reference implementation."""

import random
from decimal import Decimal

import pytest

from marketframe.functions.times import MINUTE
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    build_threshold_bars,
    build_time_bars,
    build_multi_interval_bars,
    build_calibrated_bars,
    fill_time_bar_gaps,
)
from marketframe.operators.resetting_bars import build_resetting_bars
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    collect_rows,
    make_typed_trades_df,
)


@pytest.fixture
def trades(spark):
    """Trades covering a minute boundary, an empty minute, tied timestamps and a running total on a threshold."""
    return make_typed_trades_df(
        spark,
        [
            ("A", 1, 5, 100, "0.40", "40.00"),
            ("A", 2, 40, 102, "0.60", "61.20"),
            ("A", 3, 60, 101, "0.50", "50.50"),
            ("A", 4, 190, 99, "2.00", "198.00"),
            ("A", 5, 190, 103, "0.25", "25.75"),
        ],
    )


def test_trade_reaching_threshold_opens_next_bar(trades):
    assert_same_rows(
        build_threshold_bars(trades, VOLUME),
        [
            ("A", 0, at(5), 100, 100, 100, 100, 100.0, Decimal("0.4"), 1),
            ("A", 1, at(60), 102, 102, 101, 101, 111.7 / 1.1, Decimal("1.1"), 2),
            ("A", 3, at(190), 99, 103, 99, 103, 223.75 / 2.25, Decimal("2.25"), 2),
        ],
    )


@pytest.mark.parametrize(
    ("rule", "counts"),
    [
        (TICK.sized(2), {0: 2, 1: 2, 2: 1}),
        (DOLLAR.sized(120), {0: 2, 1: 1, 2: 1, 3: 1}),
        (VOLUME.sized(Decimal("0.75")), {0: 1, 1: 1, 2: 1, 4: 1, 5: 1}),
    ],
)
def test_trades_per_bar(trades, rule, counts):
    assert (
        dict(collect_rows(build_threshold_bars(trades, rule).select("bar_id", "cnt")))
        == counts
    )


def test_running_totals_are_exact(spark):
    reaching_threshold = [("A", n, n, 1, "0.1", 0) for n in range(10)]
    below_threshold = [("B", 1, 1, 1, "0.99999999", 0)]
    bars = build_threshold_bars(
        make_typed_trades_df(spark, reaching_threshold + below_threshold), VOLUME
    )
    assert_same_rows(
        bars.select("symbol", "bar_id", "cnt"), [("A", 0, 9), ("A", 1, 1), ("B", 0, 1)]
    )


def test_open_and_close_are_ordered_by_trade_id_not_timestamp(spark):
    bars = build_time_bars(
        make_typed_trades_df(spark, [("A", 1, 50, 10, 0, 0), ("A", 2, 10, 20, 0, 0)])
    )
    assert collect_rows(bars) == [("A", at(0), 10, 20, 10, 20, None, 0, 2)]


def test_empty_minutes_appear_only_after_gap_filling(trades):
    bars = build_time_bars(trades)
    assert collect_column(bars, "bar_start", "bar_start") == [at(0), at(60), at(180)]
    assert_same_rows(
        fill_time_bar_gaps(bars).select("bar_start", "close", "filled_close", "cnt"),
        [
            (at(0), 102, 102, 2),
            (at(60), 101, 101, 1),
            (at(120), None, 101, 0),
            (at(180), 103, 103, 2),
        ],
    )


def test_rolled_up_bars_match_direct_aggregation(trades):
    multi_interval_bars = build_multi_interval_bars(
        trades, {"1": MINUTE, "3": 3 * MINUTE}
    )
    three_minute_bars = multi_interval_bars.filter("bar_interval = '3'").drop(
        "bar_interval"
    )
    assert_same_rows(three_minute_bars, build_time_bars(trades, 3 * MINUTE))


def test_calibrated_size_is_rounded_up_and_at_least_one(spark):
    rows = [
        ("A", 1, 0, 1, 1, "100"),
        ("A", 2, 86_400, 1, 1, "0.00000001"),
        ("B", 1, 0, 1, 0, 0),
    ]
    bar_sizes = build_calibrated_bars(make_typed_trades_df(spark, rows)).select(
        "symbol", "bar_size"
    )
    assert dict(collect_rows(bar_sizes)) == {"A": 2, "B": 1}


def test_rejects_invalid_bar_sizes(trades):
    with pytest.raises(ValueError, match="positive"):
        TICK.sized(0)
    with pytest.raises(ValueError, match="positive"):
        build_resetting_bars(trades, 0)
    with pytest.raises(ValueError, match="multiple"):
        build_multi_interval_bars(trades, {"2": 2 * MINUTE, "3": 3 * MINUTE})


def reference_resetting_bars(rows, bar_size):
    """Return (symbol, bar ID, is complete, close time, trade count) per bar. `rows` must be in trade order."""
    bars, open_bars = {}, {}
    for symbol, _, seconds, _, _, quote_qty in rows:
        bar_id, running_total, count = open_bars.get(symbol, (0, 0, 0))
        running_total = running_total + Decimal(quote_qty)
        count = count + 1
        bars[symbol, bar_id] = (
            symbol,
            bar_id,
            running_total >= bar_size,
            at(seconds),
            count,
        )
        open_bars[symbol] = (
            (bar_id + 1, 0, 0)
            if running_total >= bar_size
            else (bar_id, running_total, count)
        )
    return list(bars.values())


@pytest.mark.parametrize(
    ("size", "block_trades"), [(100, 1), (100, 7), (100, 64), (9_000_000_000, 50)]
)
def test_resetting_bars_match_sequential_reference(spark, size, block_trades):
    rng = random.Random(block_trades)
    amounts_by_symbol = {
        "mixed": [
            "0",
            "0.00000001",
            "33.33333333",
            "66.66666667",
            "99.99999999",
            "100",
            "250",
        ],
        "even": ["20"],
        "tiny": ["0.5", "0"],
        "idle": ["0"],
        "huge": ["9999999999.99999999", "4000000000"],
    }
    rows = [
        (symbol, trade_id, trade_id, 1, 1, rng.choice(amounts))
        for symbol, amounts in amounts_by_symbol.items()
        for trade_id in sorted(rng.sample(range(-100, 600), 450))
    ]
    bars = build_resetting_bars(
        make_typed_trades_df(spark, rows), size, block_trades=block_trades
    )
    expected = reference_resetting_bars(rows, size)
    assert_same_rows(bars.select("symbol", "bar_id", "complete", "ts", "cnt"), expected)
