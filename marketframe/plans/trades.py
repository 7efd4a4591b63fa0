"""Bars and other metrics computed from valid, deduplicated exchange trades."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketframe.functions.times import DAY, HOUR, MINUTE, interval_start
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    BarRule,
    build_threshold_bars,
    build_time_bars,
    build_multi_interval_bars,
    build_calibrated_bars,
    fill_time_bar_gaps,
)
from marketframe.operators.closed_bars import (
    GRACE_PERIOD,
    THRESHOLD_RULES,
    ClosingRules,
    build_closed_bars,
)
from marketframe.operators.mergeable import MergeableReducer, PricePath, tree_reduce
from marketframe.operators.reducers import (
    WEIGHTED_MEDIAN_SCHEMA,
    Reducer,
    reduce_groups,
    weighted_median_price,
)
from marketframe.operators.resetting_bars import build_resetting_bars
from marketframe.operators.series import Series
from marketframe.operators.sliding import reduce_in_windows
from marketframe.operators.trade_analytics import (
    compare_bar_types,
    estimate_trade_value_quantiles,
    compute_daily_volatility,
    compute_weighted_median_prices,
    with_prevailing_quote,
)
from marketframe.sources.feeds import filter_valid_quotes
from marketframe.sources.landed import ASSETS, COIN_QUOTES, TRADES
from marketframe.sources.trades import valid_trades

_BAR_INTERVALS = {"5min": 5 * MINUTE, "30min": 30 * MINUTE, "daily": DAY}
_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A task aggregates a block of 65,536 trade IDs for one symbol, or merges 1,024 such partial aggregates.
_REDUCER_SERIES = Series(("symbol",), "trade_id", spans=(2**16, 2**10))
# Each sliding window step has few enough blocks to merge in a single pass.
_SLIDING_REDUCER_SERIES = Series(
    ("symbol",), "trade_id", spans=_REDUCER_SERIES.spans[:1]
)


def time_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    length: timedelta = MINUTE,
) -> DataFrame:
    """Build one bar per symbol and interval (one minute by default), skipping intervals with no trades."""
    return build_time_bars(_read_valid_trades(spark, data_dir, symbols), length)


def tick_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    size: int = TICK.size,
) -> DataFrame:
    """Build one bar for every `size` trades of a symbol (default 50)."""
    return build_threshold_bars(
        _read_valid_trades(spark, data_dir, symbols), TICK.sized(size)
    )


def volume_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    size: Decimal | int = VOLUME.size,
) -> DataFrame:
    """Start a new bar when a symbol's cumulative quantity crosses a multiple of `size` (default 1)."""
    return build_threshold_bars(
        _read_valid_trades(spark, data_dir, symbols), VOLUME.sized(size)
    )


def dollar_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    size: Decimal | int = DOLLAR.size,
) -> DataFrame:
    """Start a new bar when a symbol's cumulative traded value crosses a multiple of `size` (default 50,000)."""
    return build_threshold_bars(
        _read_valid_trades(spark, data_dir, symbols), DOLLAR.sized(size)
    )


def resetting_dollar_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    size: Decimal | int = DOLLAR.size,
) -> DataFrame:
    """Build bars of at least `size` in traded value (default 50,000), resetting the running total after each."""
    return build_resetting_bars(_read_valid_trades(spark, data_dir, symbols), size)


def calibrated_dollar_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    bars_per_day: int = 50,
) -> DataFrame:
    """Build dollar bars sized to each symbol's turnover, so liquid and illiquid symbols are comparable."""
    return build_calibrated_bars(
        _read_valid_trades(spark, data_dir, symbols), bars_per_day
    )


def closed_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    length: timedelta = MINUTE,
    grace: timedelta = GRACE_PERIOD,
    rules: Sequence[BarRule] = THRESHOLD_RULES,
) -> DataFrame:
    """Reproduce the bars and late trades an append-only stream would have emitted, for backtesting."""
    return build_closed_bars(
        _read_valid_trades(spark, data_dir, None),
        ClosingRules(length, grace, tuple(rules)),
    )


def multi_interval_bars(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Build 5-minute, 30-minute and daily bars with consistent totals."""
    return build_multi_interval_bars(
        _read_valid_trades(spark, data_dir, symbols), _BAR_INTERVALS
    )


def time_bars_complete(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    length: timedelta = MINUTE,
) -> DataFrame:
    """Build gap-free time bars per symbol, forward-filling the close over intervals with no trades."""
    bars = fill_time_bar_gaps(
        time_bars(spark, data_dir, symbols=symbols, length=length), length
    )
    return bars.select("symbol", "bar_start", "close", "filled_close", "vol", "cnt")


def bar_type_comparison(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compare time, tick, volume and dollar bars by the normality of their returns."""
    return compare_bar_types(_read_valid_trades(spark, data_dir, symbols))


def intraday_realized_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    length: timedelta = _BAR_INTERVALS["5min"],
) -> DataFrame:
    """Compute daily realized volatility per symbol, from five-minute returns by default."""
    return compute_daily_volatility(
        _read_valid_trades(spark, data_dir, symbols), length
    )


def approx_trade_size_quantiles(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Estimate trade value quantiles per symbol to help choose bar sizes."""
    return estimate_trade_value_quantiles(
        _read_valid_trades(spark, data_dir, symbols), _VALUE_QUANTILES
    )


def trades_with_prevailing_quote(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    tolerance: timedelta = HOUR,
) -> DataFrame:
    """As-of join each trade to the prevailing quote to measure its deviation from the market price."""
    trades = _read_valid_trades(spark, data_dir, symbols).select(
        "symbol", "trade_id", "ts", "price"
    )
    quotes = filter_valid_quotes(COIN_QUOTES.read(spark, data_dir))
    return with_prevailing_quote(
        trades, quotes, ASSETS.read(spark, data_dir), tolerance
    )


def custom_group_reducer(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reducer: Reducer = weighted_median_price,
    schema: str = WEIGHTED_MEDIAN_SCHEMA,
) -> DataFrame:
    """Apply a custom reducer per symbol and hour (default: quantity-weighted median price)."""
    trades = _read_valid_trades(spark, data_dir, symbols).withColumn(
        "hour_start", interval_start("ts", HOUR)
    )
    return reduce_groups(trades, ["symbol", "hour_start"], "trade_id", reducer, schema)


def mergeable_group_reducer(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reducer: MergeableReducer = PricePath(),
) -> DataFrame:
    """Apply a mergeable reducer to each symbol's trades with a positive price (default: volatility and drawdown)."""
    return tree_reduce(
        _read_valid_trades(spark, data_dir, symbols).filter("price > 0"),
        _REDUCER_SERIES,
        reducer,
    )


def sliding_group_reducer(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reducer: MergeableReducer = PricePath(),
    length: timedelta = DAY,
    step: timedelta = HOUR,
) -> DataFrame:
    """Apply a mergeable reducer over sliding windows (default: 24-hour volatility and drawdown, every hour)."""
    priced_trades = _read_valid_trades(spark, data_dir, symbols).filter("price > 0")
    return reduce_in_windows(
        priced_trades, _SLIDING_REDUCER_SERIES, reducer, "ts", length, step
    )


def hourly_weighted_median(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the quantity-weighted median price per symbol and hour, even for groups too large for a reducer."""
    trades = _read_valid_trades(spark, data_dir, symbols).withColumn(
        "hour_start", interval_start("ts", HOUR)
    )
    return compute_weighted_median_prices(trades, ["symbol", "hour_start"])


def _read_valid_trades(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None
) -> DataFrame:
    return valid_trades(TRADES.read(spark, data_dir, symbols))
