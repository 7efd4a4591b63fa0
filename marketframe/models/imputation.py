"""Impute missing daily prices from neighboring days and the returns of other stocks.

The baseline is log-linear interpolation between the nearest observed closes. A linear model predicts
the residual from two features: the interpolation residual of the rest of the market, and the stock's
opening gap on its next observed day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.finance import log_return
from marketframe.models.linear import fit_linear
from marketframe.operators.series import (
    STOCK_DAYS,
    Series,
    with_next,
    with_row_number,
    with_previous,
)
from marketframe.workspace import truncate_lineage

_FEATURES = ("market_bend", "next_open_gap")
# Shrink the daily market return as if this many extra stocks had a zero return, so that a small
# sample is not treated as representative of the market.
_MARKET_SHRINKAGE_STOCKS = 5
# Larger absolute log returns are mostly bad data. Clip them so that outliers cannot dominate the fit.
_MAX_ABS_MOVE = 0.2


def _clip_move(move: Column) -> Column:
    return F.signum(move) * F.least(F.abs(move), F.lit(_MAX_ABS_MOVE))


def mask_every_nth_row(prices: DataFrame, step: int) -> DataFrame:
    """Flag every `step`-th row of each stock as `hidden`, excluding the stock's last row."""
    if step < 2:
        raise ValueError(
            f"step must be at least 2 to leave visible neighbors, got {step}"
        )
    numbered = with_next(
        with_row_number(prices, STOCK_DAYS, "_at"), STOCK_DAYS, {"_next": "date"}
    )
    is_hidden = (F.col("_at") % step == 0) & F.col("_next").isNotNull()
    return numbered.select(*prices.columns, is_hidden.alias("hidden"))


def impute_hidden_prices(prices: DataFrame) -> DataFrame:
    """Impute `adj_close` for `hidden` rows by model (`method_model`) and interpolation (`method_interpolate`).

    Observed prices must be positive. Every hidden row between two observed rows is imputed, regardless
    of gap length. Hidden values never leak into the features or the fit.
    """
    examples = truncate_lineage(_with_features(_with_market_level(prices)))
    train_df = examples.filter(F.col("offset").isNotNull())
    offset = _clip_move(fit_linear(train_df, _FEATURES, "offset").prediction())
    return examples.filter("hidden").select(
        "symbol",
        "date",
        "adj_close",
        "method_interpolate",
        (F.col("line") * F.exp(offset)).alias("method_model"),
    )


def _with_market_level(prices: DataFrame) -> DataFrame:
    """Add row number `at`, observed `price` and `open`, and the other stocks' cumulative log return `market`."""
    observed_price = F.when(~F.col("hidden"), F.col("adj_close"))
    df = with_previous(
        with_row_number(prices, STOCK_DAYS, "at"),
        STOCK_DAYS,
        {"previous": observed_price},
    )
    df = truncate_lineage(
        df.select(
            "symbol",
            "date",
            "adj_close",
            "hidden",
            "at",
            observed_price.alias("price"),
            F.try_divide(F.col("open") * observed_price, "close").alias("open"),
            _clip_move(log_return(observed_price, "previous")).alias("move"),
        )
    )
    # Sum as decimals so that the result does not depend on task order.
    return_sum = F.sum(F.col("move").cast("decimal(8,8)")).cast("double")
    daily_totals = df.groupBy("date").agg(
        return_sum.alias("total"), F.count("move").alias("stocks")
    )
    n_peers = F.col("stocks") - F.col("move").isNotNull().cast("int")
    peer_return = F.zeroifnull(
        (F.col("total") - F.zeroifnull("move")) / (n_peers + _MARKET_SHRINKAGE_STOCKS)
    )
    # Safe to broadcast: there is only one row per day.
    return df.join(F.broadcast(daily_totals), "date").withColumn(
        "market", F.sum(peer_return).over(STOCK_DAYS.window())
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Compute the features for each row between two observed rows.

    `line` is the log-linearly interpolated price, and `offset` is an observed row's log residual from it.
    """
    observation = F.when(~F.col("hidden"), F.struct("at", "price", "open", "market"))

    def previous_observation(series: Series) -> Column:
        return F.last(observation, ignorenulls=True).over(
            series.window().rowsBetween(Window.unboundedPreceding, -1)
        )

    before, after = F.col("before"), F.col("after")
    steps = F.col("at") - before["at"]
    span = after["at"] - before["at"]

    def interpolate(start: Column, end: Column, steps: Column = steps) -> Column:
        return start * (1 - steps / span) + end * (steps / span)

    def log_linear_price(steps: Column) -> Column:
        return F.exp(interpolate(F.ln(before["price"]), F.ln(after["price"]), steps))

    # The next open is a strong signal for the last missing close and a weaker one for earlier closes.
    opening_gap = F.zeroifnull(
        _clip_move(log_return(after["open"], log_linear_price(span - 1)))
    )
    return (
        df.withColumns(
            {
                "before": previous_observation(STOCK_DAYS),
                "after": previous_observation(STOCK_DAYS.reversed()),
            }
        )
        .dropna(subset=["before", "after"])
        .select(
            "symbol",
            "date",
            "adj_close",
            "hidden",
            interpolate(before["price"], after["price"]).alias("method_interpolate"),
            log_linear_price(steps).alias("line"),
            _clip_move(log_return("price", log_linear_price(steps))).alias("offset"),
            (F.col("market") - interpolate(before["market"], after["market"])).alias(
                "market_bend"
            ),
            (opening_gap * steps / (span - 1)).alias("next_open_gap"),
        )
    )
