"""Model-based queries on edge-case data, checked against plain Python and pandas reference implementations."""

import math
from datetime import date
from statistics import fmean, median_low

import numpy as np
import pandas as pd
import pytest

from marketframe.plans import learned
from tests.support import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture(scope="module")
def returns(odd_data):
    return run_reference_sql("usable_returns", odd_data).sort_values(["symbol", "date"])


@pytest.fixture(scope="module")
def screened_trades(odd_data):
    """Return each valid trade with its reference outlier score and bad-tick flag, computed over a centered window."""
    scored = []
    for _, trades in (
        run_reference_sql("valid_trades", odd_data)
        .sort_values("trade_id")
        .groupby("symbol")
    ):
        log_prices = [math.log(price) if price else None for price in trades["price"]]
        window_stats = {}
        for n in range(len(log_prices)):
            window = [
                log_price
                for log_price in log_prices[max(n - 4, 0) : n + 5]
                if log_price is not None
            ]
            if len(window) >= 3:
                median = median_low(window)
                window_stats[n] = median, median_low(
                    abs(log_price - median) for log_price in window
                )
        for n, trade in enumerate(trades.itertuples()):
            if n in window_stats and trade.price:
                median, mad = window_stats[n]
                mean_mad = fmean(mad for _, mad in window_stats.values())
                score = abs(log_prices[n] - median) / (mad + mean_mad + 0.001)
                scored.append((trade, score, score > 15))
            else:
                scored.append((trade, None, not trade.price))
    return scored


def test_forecasts_each_month_after_cutoff_with_prior_month_data(
    spark, odd_data, returns
):
    non_null_returns = returns.dropna()
    returns_by_month = non_null_returns.groupby(
        ["symbol", pd.PeriodIndex(non_null_returns["date"], freq="M")]
    )["log_rtn"]
    realized_vol = returns_by_month.agg(
        lambda log_returns: math.sqrt(12 * (log_returns**2).sum())
    ).to_dict()
    expected = [
        (symbol, month.end_time.date(), value, realized_vol[symbol, month - 1])
        for (symbol, month), value in realized_vol.items()
        if (symbol, month - 1) in realized_vol
        and month.end_time.date() >= date(2023, 7, 1)
    ]
    forecasts = collect_rows(learned.volatility_forecast(spark, odd_data))
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert forecasts and all(0 <= forecast < math.inf for *_, forecast in forecasts)


def test_imputes_every_twentieth_valid_price(spark, odd_data, returns):
    expected = []
    for symbol, rows in returns.groupby("symbol"):
        days, closes = list(rows["date"]), list(rows["adj_close"])
        holdout_indices = range(19, len(days) - 1, 20)
        expected += [
            (symbol, days[n], closes[n], (closes[n - 1] + closes[n + 1]) / 2)
            for n in holdout_indices
        ]
    estimates = collect_rows(learned.learned_price_imputation(spark, odd_data))
    assert_same_rows([row[:-1] for row in estimates], expected)
    assert estimates and all(0 < estimate < math.inf for *_, estimate in estimates)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_imputes_every_gap_between_valid_prices(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for symbol, rows in (
        run_reference_sql("current_prices", data_dir)
        .sort_values("date")
        .groupby("symbol")
    ):
        valid_prices = rows["adj_close"].where(rows["adj_close"] > 0)
        filled = valid_prices.interpolate(limit_area="inside")[
            valid_prices.isna()
        ].dropna()
        expected += [(symbol, rows["date"][n], price) for n, price in filled.items()]
    estimates = collect_rows(
        learned.estimated_missing_prices(spark, data_dir).drop("adj_close")
    )
    assert_same_rows([row[:-1] for row in estimates], expected)
    assert estimates and all(
        0.8 < predicted / interpolated < 1.25
        for *_, interpolated, predicted in estimates
    )


def test_assigns_cluster_to_every_stock_with_enough_returns(spark, odd_data, returns):
    expected = [
        (
            symbol,
            float(np.sqrt(252 * (log_returns**2).mean())),
            float(252 * log_returns.mean()),
        )
        for symbol, log_returns in returns.dropna().groupby("symbol")["log_rtn"]
        if len(log_returns) >= 21
    ]
    stocks = collect_rows(learned.risk_return_clusters(spark, odd_data))
    assert_same_rows([row[:-1] for row in stocks], expected)
    assert stocks and {cluster for *_, cluster in stocks} == set(
        range(min(3, len(stocks)))
    )


def test_tick_scores_match_reference_implementation(spark, odd_data, screened_trades):
    expected = [
        (trade.symbol, trade.trade_id, score, is_bad)
        for trade, score, is_bad in screened_trades
    ]
    scored = learned.bad_tick_detection(spark, odd_data)
    assert_same_rows(scored.select("symbol", "trade_id", "score", "is_bad"), expected)


def test_screened_bars_exclude_only_bad_ticks(spark, odd_data, screened_trades):
    clean_trades = pd.DataFrame(
        [trade for trade, _, is_bad in screened_trades if not is_bad]
    )
    expected = [
        (
            symbol,
            minute.to_pydatetime(),
            max(trades["price"]),
            sum(trades["qty"]),
            len(trades),
        )
        for (symbol, minute), trades in clean_trades.groupby(
            ["symbol", clean_trades["ts"].dt.floor("min")]
        )
    ]
    bars = learned.screened_time_bars(spark, odd_data)
    assert_same_rows(bars.select("symbol", "bar_start", "high", "vol", "cnt"), expected)
