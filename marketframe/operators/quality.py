"""Data quality reports on missing, invalid and inconsistent raw data."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import finite
from marketframe.functions.prices import PRICE_COLUMNS, finite_prices
from marketframe.functions.times import from_epoch, time_literal
from marketframe.operators.series import STOCK_DAYS, SYMBOL_TRADES, with_previous


def summarize_price_coverage(raw_prices: DataFrame) -> DataFrame:
    """Summarize raw row counts, date coverage and missing or invalid daily prices per stock."""
    latest_prices = raw_prices.groupBy("symbol", "date").agg(
        F.count("*").alias("downloads"),
        *(F.max_by(name, "fetched_at").alias(name) for name in PRICE_COLUMNS),
    )
    is_incomplete = F.exists(F.array(*PRICE_COLUMNS), F.isnull)
    return (
        with_previous(
            latest_prices.withColumns(finite_prices()),
            STOCK_DAYS,
            {"day_before": "date"},
        )
        .groupBy("symbol")
        .agg(
            F.sum("downloads").alias("raw_rows"),
            F.count("*").alias("observations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(is_incomplete).alias("missing_prices"),
            F.count_if(F.least(*PRICE_COLUMNS) <= 0).alias("non_positive_prices"),
            F.count_if(F.col("high") < F.col("low")).alias("inverted_ranges"),
            F.max(F.datediff("date", "day_before")).alias("longest_gap_days"),
        )
    )


def get_prices_as_of(raw_prices: DataFrame, as_of_date: date) -> DataFrame:
    """Return the price history as known at the end of `as_of_date`, alongside the current values."""
    was_known = F.col("fetched_at") <= time_literal(
        datetime.combine(as_of_date, time.max)
    )
    known_at = F.when(was_known, F.col("fetched_at"))
    return (
        raw_prices.filter(F.col("date") <= as_of_date)
        .groupBy("symbol", "date")
        .agg(
            F.max_by(finite("adj_close"), known_at).alias("adj_close"),
            F.max(known_at).alias("fetched_at"),
            F.max_by(finite("adj_close"), "fetched_at").alias("current_adj_close"),
        )
        .filter(F.col("fetched_at").isNotNull())
        .withColumn("revised", ~F.equal_null("adj_close", "current_adj_close"))
    )


def reconcile_closes(
    first: DataFrame, second: DataFrame, tolerance: float
) -> DataFrame:
    """Count the days per stock on which closes match, differ or exist in only one of two sources.

    `tolerance` is relative to the first source's close.
    """

    def select_closes(source: DataFrame, name: str) -> DataFrame:
        return source.select("symbol", "date", F.col("close").alias(name)).dropna()

    first_close = F.col("first")
    second_close = F.col("second")
    is_match = F.abs(first_close - second_close) <= tolerance * F.abs(first_close)
    return (
        select_closes(first, "first")
        .join(select_closes(second, "second"), ["symbol", "date"], "full")
        .groupBy("symbol")
        .agg(
            F.count_if(is_match).alias("matching"),
            F.count_if(~is_match).alias("differing"),
            F.count_if(second_close.isNull()).alias("only_first"),
            F.count_if(first_close.isNull()).alias("only_second"),
        )
    )


def find_missing_trade_ids(raw_trades: DataFrame) -> DataFrame:
    """Return the gaps in each symbol's trade ID sequence. Malformed trades count as present."""
    distinct_trades = raw_trades.select("symbol", "trade_id", "time_ms").distinct()
    lagged = with_previous(
        distinct_trades,
        SYMBOL_TRADES,
        {"id_before": "trade_id", "time_before": "time_ms"},
    )
    first_missing = F.col("id_before") + 1
    trade_id = F.col("trade_id")
    return lagged.filter(first_missing < trade_id).select(
        "symbol",
        first_missing.alias("first_missing_id"),
        (trade_id - 1).alias("last_missing_id"),
        (trade_id - first_missing).alias("missing"),
        from_epoch("time_before").alias("ts_before"),
        from_epoch("time_ms").alias("ts_after"),
    )
