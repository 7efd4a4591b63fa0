"""Tests for coin metrics, company metrics and audits, using hand-computed examples."""

from datetime import date, timedelta
from decimal import Decimal

from marketframe.operators.adjustments import (
    adjust_prices,
    compare_adjustments,
    rebuild_adjusted_close,
)
from marketframe.operators.bars import TICK
from marketframe.operators.coins import compute_24h_metrics
from marketframe.operators.companies import compute_valuations, with_price_reaction
from marketframe.operators.quality import find_missing_trade_ids
from marketframe.operators.searches import get_trending_coins
from marketframe.operators.trade_analytics import compare_bar_types
from marketframe.plans.stocks import price_preview
from marketframe.sources.landed import COIN_QUOTES, COIN_SEARCHES
from tests.support import (
    assert_close,
    assert_same_rows,
    at,
    collect_column,
    day,
    make_df,
    collect_rows,
    make_typed_trades_df,
)

NOW = 86_400


def test_24h_window_excludes_start_and_includes_end(spark):
    quotes = [
        (2, 0, 10, 1),
        (1, 0, 99, 2),
        (3, 1, 50, 4),
        (4, NOW, 12, 8),
        (5, NOW + 1, 77, 16),
    ]
    rows = [
        (seq, "coin", "usd", at(second), *map(Decimal, amounts))
        for seq, second, *amounts in quotes
    ]
    metrics = compute_24h_metrics(
        make_df(spark, rows, COIN_QUOTES.schema), "usd", at(NOW)
    )
    assert_same_rows(metrics, [("coin", 12, 12, 0.2, at(NOW))])

    searches = [
        (1, "early", at(0)),
        (2, "b", at(NOW)),
        (3, "a", at(1)),
        (4, "late", at(NOW + 1)),
    ]
    ranked = get_trending_coins(make_df(spark, searches, COIN_SEARCHES.schema), at(NOW))
    assert collect_rows(ranked) == [("a", 1, 1), ("b", 1, 2)]


def test_trailing_earnings_require_four_consecutive_past_quarters(spark):
    quarter_ends = [
        date(2024, 3, 31) - timedelta(days=91 * offset) for offset in range(6)
    ]
    periods_by_symbol = {
        "whole": quarter_ends,
        "gap": quarter_ends[:2] + quarter_ends[3:],
        "short": quarter_ends[:4],
    }
    line_items = [
        (symbol, end, "quarterly", "net_income", Decimal(5))
        for symbol in periods_by_symbol
        for end in periods_by_symbol[symbol]
    ]
    valuations = compute_valuations(
        make_df(
            spark,
            [(symbol, day(10), 8) for symbol in periods_by_symbol],
            "symbol string, date date, close double",
        ),
        make_df(
            spark,
            [(symbol, "100") for symbol in periods_by_symbol],
            "symbol string, shares_outstanding string",
        ),
        make_df(
            spark,
            line_items,
            "symbol string, period_end date, freq string, item string, value decimal(20,2)",
        ),
    )
    assert dict(collect_rows(valuations.select("symbol", "pe_ratio"))) == {
        "whole": 40,
        "gap": None,
        "short": None,
    }


def test_price_reaction_uses_closes_within_a_week_excluding_report_date(spark):
    closes = [("A", day(3), 100), ("A", day(10), 1), ("A", day(17), 110)]
    reactions = with_price_reaction(
        make_df(
            spark,
            [("A", day(10)), ("A", day(25)), ("B", day(10))],
            "symbol string, reported_date date",
        ),
        make_df(spark, closes, "symbol string, date date, adj_close double"),
    )
    nulls = (None, None, None)
    expected = [
        ("A", day(10), day(3), day(17), 0.1),
        ("A", day(25), *nulls),
        ("B", day(10), *nulls),
    ]
    assert_same_rows(reactions, expected)


def test_corporate_actions_roll_forward_to_next_trading_day(spark):
    closes = [("A", day(5), 100, 49), ("A", day(8), 49, 49), ("A", day(9), 50, 50)]
    prices = make_df(
        spark, closes, "symbol string, date date, close double, adj_close double"
    )
    events = [("A", day(6), None, 2), ("A", day(7), 1, None), ("A", day(99), None, 10)]
    actions = make_df(
        spark, events, "symbol string, date date, dividend double, split double"
    )
    expected = [("A", day(8), 1, 2, 1.0, 1.0), ("A", day(9), 0, 1, 50 / 49, 50 / 49)]
    assert_same_rows(compare_adjustments(prices, actions), expected)
    assert_close(
        collect_column(
            rebuild_adjusted_close(prices, actions), "rebuilt_close", "date"
        ),
        [49, 49, 50],
    )


def test_adjust_prices_scales_all_ohlc_columns(spark):
    schema = "open double, high double, low double, close double, adj_close double"
    adjusted = adjust_prices(
        make_df(spark, [(8, 12, 6, 10, 5), (8, 12, 6, 0, 5)], schema)
    )
    assert collect_rows(adjusted) == [(4, 6, 3, 5), (None, None, None, 5)]


def test_price_preview_rounds_half_to_even(spark, odd_data):
    preview = price_preview(spark, odd_data).filter("symbol = 'HALF'")
    assert collect_rows(preview.select("open", "high", "low", "close")) == [
        (0.062, 2.064, 0, 1.002)
    ]


def test_finds_trade_id_gaps_across_blocks(spark):
    ids = [5, 5, 6, 16_383, 16_384, 2**40]
    raw_trades = make_df(
        spark,
        [("A", n, 0) for n in ids],
        "symbol string, trade_id bigint, time_ms bigint",
    )
    gaps = find_missing_trade_ids(raw_trades).select(
        "first_missing_id", "last_missing_id"
    )
    assert_same_rows(gaps, [(7, 16_382), (16_385, 2**40 - 1)])


def test_constant_returns_have_zero_variance_and_null_kurtosis(spark):
    trades = make_typed_trades_df(
        spark, [("A", n * 5_000, 60 * n, 3**n, 1, 1) for n in range(20)]
    )
    comparison = compare_bar_types(trades, rules=[TICK.sized(1)])
    assert sorted(collect_rows(comparison)) == [
        ("A", "tick", 20, 19, 0, None),
        ("A", "time", 20, 19, 0, None),
    ]
