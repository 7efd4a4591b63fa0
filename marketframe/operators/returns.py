"""Compute returns from price series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.finance import log_return, simple_return
from marketframe.operators.imputation import forward_fill
from marketframe.operators.series import STOCK_DAYS, Series, with_bounded_window


def with_simple_returns(
    df: DataFrame,
    columns: Mapping[str, str],
    series: Series = STOCK_DAYS,
    pad: bool = True,
) -> DataFrame:
    """Add simple returns relative to the previous row; `columns` maps output names to source columns.

    With `pad`, nulls are forward-filled: a missing value's return is 0 and the next return spans
    the gap. Without it, both are null.
    """
    if pad:
        df = forward_fill(df, series, columns)
        columns = {name: name for name in columns}
    return with_bounded_window(
        df,
        series,
        reach=1,
        columns=lambda window: {
            name: simple_return(value, F.lag(value).over(window))
            for name, value in columns.items()
        },
    )


def with_log_returns(
    df: DataFrame, column: str = "adj_close", series: Series = STOCK_DAYS
) -> DataFrame:
    """Add `log_rtn`, the log return relative to the previous row. Nulls are not forward-filled."""
    value = F.col(column).cast("double")
    return with_bounded_window(
        df,
        series,
        reach=1,
        columns=lambda window: {
            "log_rtn": log_return(value, F.lag(value).over(window))
        },
    )


def with_returns(
    df: DataFrame, column: str = "adj_close", series: Series = STOCK_DAYS
) -> DataFrame:
    """Add both `simple_rtn` (with missing prices forward-filled) and `log_rtn`."""
    return with_log_returns(
        with_simple_returns(df, {"simple_rtn": column}, series), column, series
    )


def with_drawdown(prices: DataFrame, column: str = "adj_close") -> DataFrame:
    """Add `growth` since a stock's first day, the running `peak_date`, and `drawdown` from that peak.

    Prices must be positive. A price equal to an earlier peak does not update `peak_date`.
    """
    price = F.col(column)
    cumulative_window = STOCK_DAYS.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = STOCK_DAYS.window().rowsBetween(Window.unboundedPreceding, -1)
    is_new_peak = F.coalesce(price > F.col("_peak"), F.lit(True))
    metrics = {
        "growth": price / F.first(price).over(cumulative_window),
        "peak_date": F.max(F.when(is_new_peak, F.col("date"))).over(cumulative_window),
        "drawdown": simple_return(price, F.greatest(price, "_peak")),
    }
    return (
        prices.withColumn("_peak", F.max(price).over(preceding_window))
        .withColumns(metrics)
        .drop("_peak")
    )
