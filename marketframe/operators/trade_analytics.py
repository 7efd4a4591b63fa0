"""Trading metrics computed from individual trades."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.finance import amount_ratio, realized_volatility
from marketframe.functions.numbers import (
    AMOUNT,
    AMOUNT_TOTAL,
    UNITS_PER_AMOUNT,
    amount_units,
)
from marketframe.functions.times import HOUR, MINUTE
from marketframe.operators.asof import asof_join
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    BarRule,
    bar_series,
    build_time_bars,
    with_bar_types,
)
from marketframe.operators.returns import with_log_returns
from marketframe.operators.revisions import latest_per_key
from marketframe.operators.series import SYMBOL_TRADES, Series, RunningSum, accumulate

# Blocks of two million milliseconds (about 35 minutes), or 15,000 blocks per year.
_SYMBOL_TIMES = Series(("symbol",), "ts", spans=(2**21,))
# Blocks of 16 million price units, each covering a price range of 0.17.
_PRICE_SPANS = (2**24,)

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8192


def compare_bar_types(
    trades: DataFrame,
    length: timedelta = MINUTE,
    rules: Sequence[BarRule] = (TICK, VOLUME, DOLLAR),
) -> DataFrame:
    """Compute the bar count and the standard deviation and kurtosis of returns per symbol and bar type.

    `kurtosis` is 3 for a normal distribution. All bar types share one pass over the trades.
    """
    # Order non-time bars by trade id: large trades skip so many bar ids that each bar would get its own block.
    sort_key = F.when(F.col("bar_type") == "time", F.col("bar_id")).otherwise(
        F.max("trade_id")
    )
    closes = (
        with_bar_types(trades, length, rules)
        .groupBy("symbol", "bar_type", "bar_id")
        .agg(
            F.nullifzero(F.max_by("price", "trade_id")).alias("close"),
            sort_key.alias("place"),
        )
    )
    series = Series(("symbol", "bar_type"), "place", SYMBOL_TRADES.spans)
    # Force 0 when all returns are equal, since merging partial moments can leave floating-point error.
    stddev = F.stddev_samp("log_rtn") * (F.min("log_rtn") < F.max("log_rtn")).cast(
        "int"
    )
    return (
        with_log_returns(closes, "close", series)
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_bars"),
            F.count("log_rtn").alias("n_returns"),
            stddev.alias("sd"),
            F.when(stddev > 0, F.kurtosis("log_rtn") + 3).alias("kurtosis"),
        )
    )


def compute_daily_volatility(
    trades: DataFrame, length: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute each symbol's daily realized volatility (not annualized) from time bar closes.

    Each return is relative to the previous non-empty bar, even across midnight.
    """
    bars = build_time_bars(trades.filter(F.col("price") > 0), length)
    return (
        with_log_returns(bars, "close", bar_series(length))
        .groupBy("symbol", F.to_date("bar_start").alias("date"))
        .agg(
            F.count("log_rtn").alias("n_returns"),
            realized_volatility("log_rtn").alias("rv"),
        )
    )


def estimate_trade_value_quantiles(
    trades: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate named quantiles of `quote_qty` per symbol using mergeable KLL sketches.

    The sketches store integers, so each estimate is an actual trade value with no loss of precision.
    """
    sketch = F.kll_sketch_agg_bigint(amount_units("quote_qty"), _SKETCH_SIZE)

    def estimate(quantile: float) -> Column:
        units = F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        return (units.cast("decimal(18,0)") / UNITS_PER_AMOUNT).cast(AMOUNT)

    sketches = trades.groupBy("symbol").agg(
        F.count("*").alias("n_trades"), sketch.alias("sketch")
    )
    return sketches.withColumns(
        {name: estimate(p) for name, p in quantiles.items()}
    ).drop("sketch")


def compute_weighted_median_prices(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `cnt` and the lowest price at or below which half of its quantity traded.

    Unlike a Python reducer, this distributes a group across tasks. Trades are aggregated to one row
    per price, and cumulative quantity is computed over blocks of ascending price.
    """
    price_levels = trades.groupBy(*keys, "price").agg(F.sum("qty").alias("qty"))
    totals = trades.groupBy(*keys).agg(
        F.count("*").alias("cnt"), F.sum("qty").alias("total")
    )
    cumulative = accumulate(
        price_levels.withColumn("units", amount_units("price")),
        Series(tuple(keys), "units", _PRICE_SPANS),
        {"held": RunningSum("qty", AMOUNT_TOTAL)},
        per_key=totals,
    )
    reaches_median = (F.col("total") > 0) & (2 * F.col("held") >= F.col("total"))
    return cumulative.groupBy(*keys, "cnt").agg(
        F.min(F.when(reaches_median, F.col("price"))).alias("weighted_median")
    )


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, assets: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """As-of join each trade to its prevailing quote, adding `quote_ts`, `quote_price` and `price_ratio`.

    A quote's join key is its coin's ticker concatenated with its currency, in upper case.
    """
    pair_symbol = F.concat(F.upper("symbol"), F.upper("currency")).alias("symbol")
    pair_quotes = quotes.join(assets, "asset_id").select(
        pair_symbol, "ts", "seq", "price"
    )
    latest_quotes = latest_per_key(pair_quotes, ["symbol", "ts"], ["seq"]).drop("seq")
    return asof_join(trades, latest_quotes, _SYMBOL_TIMES, "quote", tolerance).select(
        *trades.columns,
        F.col("quote.ts").alias("quote_ts"),
        F.col("quote.price").alias("quote_price"),
        amount_ratio("price", "quote.price").alias("price_ratio"),
    )
