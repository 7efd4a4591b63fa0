"""Inflation rates and inflation-adjusted prices and returns.

A price index is a table with columns `series_id`, `date` (month end) and `cpi`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.finance import real_return, simple_return
from marketframe.functions.times import MONTH
from marketframe.operators.resample import resample_last
from marketframe.operators.returns import with_simple_returns
from marketframe.operators.series import INDEX_MONTHS, with_next

HEADLINE_SERIES_ID = "headline"


def with_inflation_rates(cpi: DataFrame) -> DataFrame:
    """Add `monthly_rate` and `yearly_rate`, null where the comparison month is missing."""
    month_window = Window.partitionBy("series_id").orderBy("_month")

    def inflation_rate(months: int) -> Column:
        return simple_return(
            "cpi", F.max("cpi").over(month_window.rangeBetween(-months, -months))
        )

    numbered = cpi.withColumn("_month", MONTH.number("date"))
    return numbered.withColumns(
        {"monthly_rate": inflation_rate(1), "yearly_rate": inflation_rate(12)}
    ).drop("_month")


def compute_real_returns(
    prices: DataFrame,
    cpi: DataFrame,
    series_id: str = HEADLINE_SERIES_ID,
    pad: bool = True,
) -> DataFrame:
    """Return month-end `close`, `cpi`, `simple_rtn`, `inflation_rate` and `real_rtn` per stock.

    Inflation is computed over each stock's own months, so it is null for the stock's first month.
    With `pad`, a missing price or CPI value is treated as unchanged from the previous month.
    """
    closes = prices.select("symbol", "date", F.col("adj_close").alias("close"))
    # Safe to broadcast: a single index has only one row per month.
    monthly_cpi = F.broadcast(
        cpi.filter(F.col("series_id") == series_id).select("date", "cpi")
    )
    monthly = resample_last(closes, ["close"], MONTH).join(monthly_cpi, "date", "left")
    rates = with_simple_returns(
        monthly, {"simple_rtn": "close", "inflation_rate": "cpi"}, pad=pad
    )
    real_rtn = real_return("simple_rtn", "inflation_rate").alias("real_rtn")
    return rates.select(
        "symbol", "date", "close", "cpi", "simple_rtn", "inflation_rate", real_rtn
    )


def interpolate_daily_index(cpi: DataFrame) -> DataFrame:
    """Interpolate a null-free monthly index to `daily_cpi` for every day from its first date to its last."""
    intervals = with_next(cpi, INDEX_MONTHS, {"_until": "date", "_target": "cpi"})
    n_days = F.coalesce(F.datediff("_until", "date"), F.lit(1))
    cpi_change = F.coalesce(F.col("_target") - F.col("cpi"), F.lit(0.0))
    return intervals.withColumn(
        "_day", F.explode(F.sequence(F.lit(0), n_days - 1))
    ).select(
        "series_id",
        F.date_add("date", "_day").alias("date"),
        (F.col("cpi") + cpi_change * F.col("_day") / n_days).alias("daily_cpi"),
    )


def with_real_close(
    prices: DataFrame, cpi: DataFrame, series_id: str = HEADLINE_SERIES_ID
) -> DataFrame:
    """Add `daily_cpi` and `real_close`, which is `adj_close` adjusted to the latest month's price level.

    Both are null before the first CPI date. After the last CPI date, the latest CPI is carried forward.
    """
    monthly_cpi = cpi.filter((F.col("series_id") == series_id) & (F.col("cpi") > 0))
    latest_cpi = monthly_cpi.agg(F.max(F.struct("date", "cpi"))).scalar()
    # Safe to broadcast: a single index has only one row per day.
    daily_cpi = F.broadcast(interpolate_daily_index(monthly_cpi).drop("series_id"))
    is_after_latest = F.col("date") > F.col("_latest.date")
    real_close = F.col("adj_close") * F.col("_latest.cpi") / F.col("daily_cpi")
    return (
        prices.join(daily_cpi, "date", "left")
        .withColumn("_latest", latest_cpi)
        .withColumn(
            "daily_cpi",
            F.when(is_after_latest, F.col("_latest.cpi")).otherwise(F.col("daily_cpi")),
        )
        .select(*prices.columns, "daily_cpi", real_close.alias("real_close"))
    )
