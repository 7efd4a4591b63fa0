"""Detect erroneous trades with a Hampel filter scaled per symbol.

A bad tick is an isolated spike, whereas a real jump persists in the trades that follow. Each price
is therefore compared with the median of the surrounding trades, and the deviation is scaled by the
typical price variation there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.joins import salted_join
from marketframe.operators.series import SYMBOL_TRADES, with_bounded_window

# Always tolerate a 0.1% move, so a one-tick change in a nearly flat symbol is not flagged.
_MIN_PRICE_MOVE = 0.001
_MIN_OBSERVATIONS = 3

# A run of up to this many bad prints is still a minority of its window.
NEIGHBOR_RADIUS = 4
OUTLIER_THRESHOLD = 15.0


def with_tick_scores(
    trades: DataFrame,
    radius: int = NEIGHBOR_RADIUS,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Score each trade against a centered window of itself and `radius` trades on each side.

    Adds `expected_price`, the window median; `normal_move`, the median absolute deviation (MAD) of
    each window's log prices, averaged per symbol; `score`, the log distance from the median in units
    of the local plus the average MAD; and `is_bad`, true for a score above `threshold` or a price
    of 0. The score is null if the window has fewer than three valid prices.
    """
    offsets = {
        f"_log{offset + radius}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }
    log_prices = [F.col(name) for name in ("_log", *offsets)]
    windowed = with_bounded_window(
        trades.withColumn("_log", F.ln("price")),
        SYMBOL_TRADES,
        radius,
        lambda window: {
            name: F.lag("_log", offset).over(window) for name, offset in offsets.items()
        },
    )
    windowed = windowed.withColumn("_median", _median(log_prices))
    windowed = windowed.withColumn(
        "_deviation", _median([F.abs(value - F.col("_median")) for value in log_prices])
    )
    symbol_mad = windowed.groupBy("symbol").agg(
        F.avg("_deviation").alias("normal_move")
    )

    scale = F.col("_deviation") + F.col("normal_move") + _MIN_PRICE_MOVE
    score = F.abs(F.col("_log") - F.col("_median")) / scale
    return salted_join(
        windowed, symbol_mad, ["symbol"], SYMBOL_TRADES.block_of(windowed)
    ).select(
        *trades.columns,
        F.exp("_median").alias("expected_price"),
        "normal_move",
        score.alias("score"),
        F.coalesce(score > threshold, F.col("price") == 0).alias("is_bad"),
    )


def _median(values: Sequence[Column]) -> Column:
    """Return the lower median of the non-null values, or null if there are fewer than `_MIN_OBSERVATIONS`."""
    n_non_null = sum(value.isNotNull().cast("int") for value in values)
    nulls_last = F.sort_array(F.array(*values), asc=False)
    return F.when(
        n_non_null >= _MIN_OBSERVATIONS, F.get(nulls_last, F.shiftright(n_non_null, 1))
    )
