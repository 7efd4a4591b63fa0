"""Prices adjusted for splits and dividends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.imputation import backward_fill
from marketframe.operators.series import STOCK_DAYS, with_previous


def adjust_prices(prices: DataFrame) -> DataFrame:
    """Replace `close` with `adj_close`, and scale open, high and low by the same factor."""
    scaled = {
        name: F.try_divide(F.col(name) * F.col("adj_close"), "close")
        for name in ("open", "high", "low")
    }
    return prices.withColumns({**scaled, "close": F.col("adj_close")}).drop("adj_close")


def compare_adjustments(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each day's `adjusted_ratio` and the `implied_ratio` derived from recorded corporate actions.

    Both ratios are relative to the previous day with a positive `close` and `adj_close`.
    """
    daily = _with_actions(prices.filter(F.col("adj_close") > 0), actions)
    lagged = with_previous(
        daily, STOCK_DAYS, {"_close": "close", "_adj_close": "adj_close"}
    )
    return lagged.filter(F.col("_close").isNotNull()).select(
        "symbol",
        "date",
        "dividend",
        "split",
        (_pre_action_share_value() / F.col("_close")).alias("implied_ratio"),
        (F.col("adj_close") / F.col("_adj_close")).alias("adjusted_ratio"),
    )


def rebuild_adjusted_close(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust every positive `close` for subsequent corporate actions, up to the stock's last day.

    Returns `close`, the provider's `adj_close` and the result, `rebuilt_close`.
    """
    following_window = (
        STOCK_DAYS.reversed().window().rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.product(F.col("close") / _pre_action_share_value()).over(
        following_window
    )
    rebuilt_close = (F.col("close") * F.coalesce(factor, F.lit(1.0))).alias(
        "rebuilt_close"
    )
    return _with_actions(prices, actions).select(
        "symbol", "date", "close", "adj_close", rebuilt_close
    )


def _pre_action_share_value() -> Column:
    """Return the closing value of one share held before the day's split and dividend."""
    return (F.col("close") + F.col("dividend")) * F.col("split")


def _with_actions(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the days with a positive close, each with the `dividend` and `split` effective that day.

    `actions` must have one row per symbol and date. An action on a day without a positive close
    rolls forward to the next day that has one.
    """
    joined = prices.filter(F.col("close") > 0).join(actions, ["symbol", "date"], "full")
    trading_date = F.when(F.col("close").isNotNull(), F.col("date"))
    dividend = F.col("dividend")
    split = F.col("split")
    return (
        backward_fill(joined, STOCK_DAYS, {"_effective": trading_date})
        .groupBy("symbol", F.col("_effective").alias("date"))
        .agg(
            F.max("close").alias("close"),
            F.max("adj_close").alias("adj_close"),
            F.sum(F.when(dividend > 0, dividend).otherwise(0.0)).alias("dividend"),
            F.product(F.when(split > 0, split).otherwise(1.0)).alias("split"),
        )
        .filter(F.col("date").isNotNull())
    )
