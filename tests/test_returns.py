"""Tests for returns, resampling, inflation and volatility, checked against worked examples and pandas."""

import math
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from marketframe.functions.times import MONTH
from marketframe.operators.inflation import (
    compute_real_returns,
    with_inflation_rates,
    with_real_close,
)
from marketframe.operators.resample import fill_weekday_gaps, resample_last
from marketframe.operators.returns import (
    with_drawdown,
    with_returns,
    with_simple_returns,
)
from marketframe.operators.series import STOCK_DAYS
from marketframe.operators.volatility import (
    compute_period_volatility,
    with_ewma_volatility,
    with_rolling_volatility,
)
from tests.support import assert_close, assert_same_rows, collect_column, day, make_df

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)
parametrize_block_spans = pytest.mark.parametrize(
    "series", [STOCK_DAYS, replace(STOCK_DAYS, spans=(2,))]
)


def make_daily_df(spark, values, value_col="adj_close"):
    """Build a single-symbol DataFrame from a date-to-value mapping or a list of consecutive daily values."""
    dated_values = (
        values.items()
        if isinstance(values, dict)
        else ((day(n), v) for n, v in enumerate(values, 1))
    )
    return make_df(
        spark,
        [("A", *row) for row in dated_values],
        f"symbol string, date date, {value_col} double",
    )


def index(spark, cpi_by_date):
    rows = [("headline", *row) for row in cpi_by_date.items()]
    return make_df(spark, rows, "series_id string, date date, cpi double")


def nan_to_none(values):
    return [None if math.isnan(value) else float(value) for value in values]


@parametrize_block_spans
def test_simple_returns_forward_fill_nulls_but_log_returns_do_not(spark, series):
    returns_df = with_returns(
        make_daily_df(spark, [100, 110, None, 121, 60.5]), series=series
    )
    assert_close(
        collect_column(returns_df, "simple_rtn", "date"), [None, 0.1, 0, 0.1, -0.5]
    )
    assert_close(
        collect_column(returns_df, "log_rtn", "date"),
        [None, math.log(1.1), None, None, math.log(0.5)],
    )


def test_simple_returns_are_null_across_gaps_without_padding(spark):
    returns_df = with_simple_returns(
        make_daily_df(spark, [100, 110, None, 121, 60.5]),
        {"rtn": "adj_close"},
        pad=False,
    )
    assert_close(
        collect_column(returns_df, "rtn", "date"), [None, 0.1, None, None, -0.5]
    )


def test_undefined_returns_from_non_positive_prices_are_null(spark):
    returns_df = with_returns(make_daily_df(spark, [10, 0, 5, -5, -10]))
    assert_close(
        collect_column(returns_df, "simple_rtn", "date"), [None, -1, None, -2, 1]
    )
    assert_close(
        collect_column(returns_df, "log_rtn", "date"),
        [None, None, None, None, math.log(2)],
    )


@parametrize_block_spans
def test_monthly_resample_skips_nulls_and_keeps_empty_months(spark, series):
    prices_df = make_daily_df(
        spark, {date(2024, 1, 30): 10, JAN: None, date(2024, 3, 15): 12}
    )
    monthly_df = resample_last(prices_df, ["adj_close"], MONTH, series)
    assert_same_rows(monthly_df, [("A", JAN, 10), ("A", FEB, None), ("A", MAR, 12)])


def test_fill_weekday_gaps_keeps_existing_weekend_rows(spark):
    thursday = day(4)
    saturday = day(6)
    tuesday = day(9)
    filled_df = fill_weekday_gaps(
        make_daily_df(spark, {thursday: 1, saturday: None, tuesday: 3})
    )
    assert collect_column(filled_df, "date", "date") == [
        thursday,
        day(5),
        saturday,
        day(8),
        tuesday,
    ]


def test_real_returns_forward_fill_cpi_for_missing_month(spark):
    cpi_df = index(spark, {date(2023, 12, 31): 199, JAN: 200, FEB: 202})
    monthly_df = compute_real_returns(
        make_daily_df(spark, {JAN: 100, FEB: 110, MAR: 99}), cpi_df
    )
    assert_close(collect_column(monthly_df, "inflation_rate", "date"), [None, 0.01, 0])
    assert_close(
        collect_column(monthly_df, "real_rtn", "date"), [None, 1.1 / 1.01 - 1, -0.1]
    )


def test_inflation_rates_compare_calendar_months_not_rows(spark):
    rates_df = with_inflation_rates(
        index(spark, {date(2023, 2, 28): 100, JAN: 104, FEB: 105.04})
    )
    assert_close(collect_column(rates_df, "monthly_rate", "date"), [None, None, 0.01])
    assert_close(collect_column(rates_df, "yearly_rate", "date"), [None, None, 0.0504])


def test_daily_cpi_is_null_before_first_value_and_forward_filled_after_last(spark):
    prices_df = make_daily_df(
        spark,
        dict.fromkeys([date(2024, 1, 30), JAN, date(2024, 3, 1), date(2025, 1, 1)], 10),
    )
    real_prices_df = with_real_close(
        prices_df, index(spark, {JAN: 100, FEB: None, MAR: 160})
    )
    assert_close(
        collect_column(real_prices_df, "daily_cpi", "date"), [None, 100, 130, 160]
    )
    assert_close(
        collect_column(real_prices_df, "real_close", "date"), [None, 16, 1600 / 130, 10]
    )


def test_drawdown_keeps_earliest_peak_date_on_tie(spark):
    drawdown_df = with_drawdown(make_daily_df(spark, [10, 20, 15, 20, 25]))
    assert collect_column(drawdown_df, "peak_date", "date") == [
        day(1),
        day(2),
        day(2),
        day(2),
        day(5),
    ]
    assert_close(collect_column(drawdown_df, "drawdown", "date"), [0, 0, -0.25, 0, 0])
    assert_close(collect_column(drawdown_df, "growth", "date"), [1, 2, 1.5, 2, 2.5])


def test_realized_volatility_is_not_demeaned_and_is_zero_for_empty_month(spark):
    returns_df = make_daily_df(
        spark,
        {date(2023, 12, 1): None, day(2): 0.03, day(3): -0.04, MAR: 0.12},
        "log_rtn",
    )
    expected = [
        ("A", JAN, 0.05 * math.sqrt(12)),
        ("A", FEB, 0),
        ("A", MAR, 0.12 * math.sqrt(12)),
    ]
    assert_same_rows(compute_period_volatility(returns_df), expected)


@pytest.mark.parametrize("series", [STOCK_DAYS, replace(STOCK_DAYS, spans=(100,))])
def test_rolling_volatility_matches_pandas(spark, series):
    log_returns = pd.Series([math.nan, *np.random.default_rng(1).normal(0, 0.02, 300)])
    actual_df = with_rolling_volatility(
        make_daily_df(spark, nan_to_none(log_returns), "log_rtn"), series=series
    )
    assert_close(
        collect_column(actual_df, "rv", "date"),
        nan_to_none(np.sqrt(12 * (log_returns**2).rolling(21).sum())),
    )


@pytest.mark.parametrize(("decay", "length"), [(0.94, 25_000), (0.2, 1_500)])
def test_ewma_volatility_is_numerically_stable_on_long_series(spark, decay, length):
    rng = random.Random(3)
    log_returns = pd.Series(
        [rng.choice([0.0, rng.gauss(0, 0.02), 5.0]) for _ in range(length)]
    )
    expected = np.sqrt(252 * (log_returns**2).ewm(alpha=1 - decay, adjust=False).mean())
    actual_df = with_ewma_volatility(
        make_daily_df(spark, [None, *log_returns], "log_rtn"), decay
    )
    np.testing.assert_allclose(
        collect_column(actual_df, "volatility", "date"), expected, rtol=1e-10
    )


def test_ewma_rejects_decay_of_one(spark):
    with pytest.raises(ValueError, match="decay"):
        with_ewma_volatility(make_daily_df(spark, [0.1], "log_rtn"), 1.0)
