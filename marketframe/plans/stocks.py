"""Daily stock prices, returns and volatility."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.prices import PRICE_COLUMNS
from marketframe.functions.times import PERIODS
from marketframe.operators.adjustments import adjust_prices
from marketframe.operators.imputation import with_fills
from marketframe.operators.peers import find_closest_peers
from marketframe.operators.ranking import top_rows_per_key
from marketframe.operators.resample import fill_weekday_gaps, resample_ohlcv
from marketframe.operators.returns import with_drawdown, with_log_returns, with_returns
from marketframe.operators.series import STOCK_DAYS
from marketframe.operators.volatility import (
    compute_period_volatility,
    with_ewma_volatility,
    with_rolling_volatility,
)
from marketframe.sources.downloads import current_prices, get_valid_prices
from marketframe.sources.landed import COMPANY_EVENTS, PRICES

_RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: date = date(2010, 1, 1),
    end: date = date(2023, 10, 1),
    adjusted: bool = True,
) -> DataFrame:
    """Return daily prices from `start` (inclusive) to `end` (exclusive), adjusted for splits and dividends.

    If `adjusted` is False, return unadjusted prices with `adj_close` as a separate column.
    """
    prices = current_prices(PRICES.read(spark, data_dir), symbols, start, end).drop(
        "fetched_at"
    )
    return adjust_prices(prices) if adjusted else prices


def price_preview(
    spark: SparkSession, data_dir: str, *, days: int = 5, decimals: int = 3
) -> DataFrame:
    """Return each stock's first `days` rows by date, with prices rounded half to even."""
    prices = current_prices(PRICES.read(spark, data_dir))
    rounded_cols = [
        F.bround(col_name, decimals).alias(col_name) for col_name in PRICE_COLUMNS
    ]
    first_days = top_rows_per_key(prices, ["symbol"], ["date"], days, "position")
    return first_days.select("symbol", "position", "date", *rounded_cols)


def prices_on_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for the dates on which the company had an event of any type."""
    event_dates = (
        COMPANY_EVENTS.read(spark, data_dir).select("symbol", "date").distinct()
    )
    prices = current_prices(PRICES.read(spark, data_dir))
    matched_prices = prices.join(event_dates, ["symbol", "date"], "left_semi")
    return matched_prices.select("symbol", "date", "close", "adj_close", "volume")


def resample_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = ("week", "month", "quarter"),
) -> DataFrame:
    """Resample each stock's prices to weekly, monthly and quarterly bars, including empty periods."""
    prices = current_prices(PRICES.read(spark, data_dir))
    return resample_ohlcv(prices, [PERIODS[name] for name in periods])


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each stock to a weekday calendar and impute gaps by forward fill, backward fill and interpolation."""
    closes = current_prices(PRICES.read(spark, data_dir)).select(
        "symbol", "date", "adj_close"
    )
    return with_fills(fill_weekday_gaps(closes), STOCK_DAYS, "adj_close")


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute simple and log returns from each stock's adjusted close."""
    prices = current_prices(PRICES.read(spark, data_dir), symbols, start, end)
    return with_returns(prices.select("symbol", "date", "adj_close"))


def growth_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's cumulative growth factor and drawdown from its running peak."""
    drawdowns = with_drawdown(get_valid_prices(PRICES.read(spark, data_dir)))
    return drawdowns.select("symbol", "date", "growth", "peak_date", "drawdown")


def annualized_realized_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    period: str = "month",
) -> DataFrame:
    """Compute annualized realized volatility per stock and `period`. Missing prices produce no return."""
    returns = with_log_returns(
        current_prices(PRICES.read(spark, data_dir), symbols, start, end)
    )
    return compute_period_volatility(returns, PERIODS[period])


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, length: int = 21
) -> DataFrame:
    """Compute each stock's annualized realized volatility over a rolling window of `length` daily returns."""
    returns = with_log_returns(get_valid_prices(PRICES.read(spark, data_dir)))
    return with_rolling_volatility(returns.select("symbol", "date", "log_rtn"), length)


def ewma_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute each stock's exponentially weighted volatility, which reacts quickly to large price moves."""
    returns = with_log_returns(get_valid_prices(PRICES.read(spark, data_dir)))
    return with_ewma_volatility(returns.select("symbol", "date", "log_rtn"), decay)


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily log returns per month, across all stocks.

    The relative rank error is at most `1 / accuracy`.
    """
    returns = with_log_returns(get_valid_prices(PRICES.read(spark, data_dir))).dropna(
        subset=["log_rtn"]
    )
    quantiles = F.percentile_approx(
        "log_rtn", list(_RETURN_QUANTILES.values()), accuracy
    )
    return returns.groupBy(F.last_day("date").alias("date")).agg(
        F.count("*").alias("n_returns"),
        *(quantiles[i].alias(name) for i, name in enumerate(_RETURN_QUANTILES)),
    )


def correlated_peers(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_days: int = 60
) -> DataFrame:
    """Return each stock's top `n` peers by correlation of daily returns."""
    return find_closest_peers(
        with_log_returns(get_valid_prices(PRICES.read(spark, data_dir))), n, min_days
    )
