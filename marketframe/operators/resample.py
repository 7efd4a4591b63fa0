"""Resample time series and fill in missing periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import first_known, last_known
from marketframe.functions.times import Period
from marketframe.operators.series import STOCK_DAYS, Series, with_next


def fill_series_gaps(
    df: DataFrame,
    series: Series,
    fill_values: Mapping[str, Column | float] | None = None,
) -> DataFrame:
    """Add a row for every integer missing from `series.order` between a series' first and last row.

    Added rows are null except for the columns in `fill_values`, whose expressions are evaluated on the
    last row before the gap. Each row generates the gap that follows it, avoiding a calendar table join.
    """
    fill_values = fill_values or {}
    order_column = F.col(series.order)
    intervals = with_next(df, series, {"_next": order_column})
    first = order_column
    last = F.coalesce(F.col("_next") - 1, order_column)
    if series.spans:
        # Split long gaps into chunks and repartition to avoid building one huge array in a single task.
        # Set the partition count explicitly, or Spark would coalesce the partitions due to their small input.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        span = series.spans[0]
        chunks = intervals.withColumn(
            "_first", F.explode(F.sequence(first, last, F.lit(span)))
        )
        intervals = chunks.repartition(n_partitions, *series.keys, "_first")
        first = F.col("_first")
        last = F.least(F.col("_first") + (span - 1), last)

    is_original = F.col("_step") == order_column
    value_columns = [
        name for name in df.columns if name not in (*series.keys, series.order)
    ]
    return intervals.withColumn("_step", F.explode(F.sequence(first, last))).select(
        *series.keys,
        F.col("_step").alias(series.order),
        *(
            F.when(is_original, F.col(name))
            .otherwise(fill_values.get(name))
            .alias(name)
            for name in value_columns
        ),
    )


def fill_weekday_gaps(df: DataFrame, series: Series = STOCK_DAYS) -> DataFrame:
    """Add a null row for every weekday missing from a daily series. Existing weekend rows are kept."""
    date_column = series.order
    numbered = df.withColumns(
        {date_column: F.unix_date(date_column), "_real": F.lit(True)}
    )
    return (
        fill_series_gaps(numbered, series)
        .withColumn(date_column, F.date_from_unix_date(date_column))
        .filter(F.col("_real") | (F.weekday(date_column) < 5))
        .drop("_real")
    )


def resample(
    df: DataFrame,
    periods: Sequence[Period],
    aggregates: Mapping[str, Column],
    empty: Mapping[str, float] | None = None,
    series: Series = STOCK_DAYS,
) -> DataFrame:
    """Aggregate a daily series by calendar period, including empty periods within its date range.

    Returns the keys, `freq` (the period name), the period end date in the original date column, and
    the aggregates. For empty periods, the aggregates are null unless `empty` provides a default.
    """
    period_keys = F.array(
        *(
            F.struct(
                F.lit(period.name).alias("freq"),
                period.number(series.order).alias("_period"),
            )
            for period in periods
        )
    )
    if not series.spans:
        # Each series fits in one task, so the aggregation and downstream windows can share one shuffle.
        df = df.repartition(*series.keys)
    aggregated = (
        df.select("*", F.inline(period_keys))
        .groupBy(*series.keys, "freq", "_period")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    last_day = F.coalesce(
        *(
            F.when(F.col("freq") == period.name, period.last_day("_period"))
            for period in periods
        )
    )
    filled = fill_series_gaps(
        aggregated, Series((*series.keys, "freq"), "_period"), empty
    )
    return filled.select(
        *series.keys, "freq", last_day.alias(series.order), *aggregates
    )


def resample_last(
    df: DataFrame, columns: Sequence[str], period: Period, series: Series = STOCK_DAYS
) -> DataFrame:
    """Return the last non-null value of each column per period, dated at the period end."""
    aggregates = {name: last_known(name, series.order) for name in columns}
    return resample(df, [period], aggregates, series=series).drop("freq")


def resample_ohlcv(prices: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Resample daily prices to lower-frequency OHLCV bars, ignoring nulls in each column independently."""
    aggregates = {
        "open": first_known("open", "date"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": last_known("close", "date"),
        "adj_close": last_known("adj_close", "date"),
        "volume": F.coalesce(F.sum("volume"), F.lit(0)),
        "n_days": F.count("*"),
    }
    bars = resample(prices, periods, aggregates, empty={"volume": 0, "n_days": 0})
    return bars.withColumnRenamed("date", "period_end")
