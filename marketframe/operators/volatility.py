"""Volatility of daily series that already have a `log_rtn` column."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketframe.functions.finance import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    realized_volatility,
    squared,
)
from marketframe.functions.numbers import truncating_divide
from marketframe.functions.times import MONTH, Period
from marketframe.operators.resample import resample
from marketframe.operators.series import STOCK_DAYS, Series, with_bounded_window

# The reciprocal of this weight is still finite, with headroom to multiply and sum without overflow.
_MIN_WEIGHT = 1e-280


def compute_period_volatility(
    returns: DataFrame, period: Period = MONTH, series: Series = STOCK_DAYS
) -> DataFrame:
    """Compute annualized realized volatility `rv` per period, from the first to the last with a return.

    Intermediate periods with no returns are filled with 0.
    """
    rv = annualize(realized_volatility("log_rtn"), period.per_year)
    non_null_returns = returns.filter(F.col("log_rtn").isNotNull())
    return resample(non_null_returns, [period], {"rv": rv}, {"rv": 0.0}, series).drop(
        "freq"
    )


def with_rolling_volatility(
    returns: DataFrame, length: int = 21, series: Series = STOCK_DAYS
) -> DataFrame:
    """Add `rv`, the annualized realized volatility of the last `length` returns, or null if any is missing."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, Window.currentRow)
        volatility = F.sqrt(F.sum(squared("log_rtn")).over(frame))
        is_full_window = F.count("log_rtn").over(frame) == length
        return {
            "rv": F.when(
                is_full_window, annualize(volatility, TRADING_DAYS_PER_YEAR / length)
            )
        }

    return with_bounded_window(returns, series, length - 1, build_columns)


def with_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add each stock's annualized, exponentially weighted `volatility`; drop rows without a return.

    The variance starts at the first squared return and then follows
    `v[t] = decay * v[t-1] + (1 - decay) * r[t]**2`. That equals `decay**t` times a running sum of
    terms divided by `decay**t`, which a window can compute. The powers would underflow in a long
    history, so the sum restarts in fixed-length segments, each seeded with the previous segment's
    variance. Returns more than a full segment old have a weight below `_MIN_WEIGHT`.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    segment_length = max(1, int(math.log(_MIN_WEIGHT, decay)))
    window = STOCK_DAYS.window()
    segment_window = STOCK_DAYS.window("_era").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    offset = F.col("_at") % segment_length
    weight = F.pow(F.lit(decay), offset)
    term = squared("log_rtn") * F.when(F.col("_at") == 0, 1.0).otherwise(1 - decay)
    seed_variance = F.last(
        F.when(offset == segment_length - 1, F.col("_own")), ignorenulls=True
    ).over(preceding_window)
    variance = F.col("_own") + F.coalesce(seed_variance, F.lit(0.0)) * decay * weight
    return (
        returns.filter(F.col("log_rtn").isNotNull())
        .withColumn("_at", F.row_number().over(window) - 1)
        .withColumn("_era", truncating_divide("_at", segment_length))
        .withColumn("_own", weight * F.sum(term / weight).over(segment_window))
        .withColumn("volatility", annualize(F.sqrt(variance), TRADING_DAYS_PER_YEAR))
        .drop("_at", "_era", "_own")
    )
