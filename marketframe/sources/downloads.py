"""Derive the current state of tables that retain their full download history.

The latest download for each key replaces the entire record. Invalid values are dropped only after
deduplication, so a retracted value never falls back to an older download.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import is_allowed, in_date_range
from marketframe.functions.numbers import finite
from marketframe.functions.prices import finite_prices
from marketframe.operators.revisions import latest_per_key


def current_prices(
    raw_df: DataFrame,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the latest row per symbol and date, optionally filtered to `symbols` and [`start`, `end`).

    Rows with missing or implausible prices are retained.
    """
    filtered_df = raw_df.filter(
        is_allowed("symbol", symbols) & in_date_range("date", start, end)
    )
    return latest_per_key(filtered_df, ["symbol", "date"]).withColumns(finite_prices())


def get_valid_prices(raw_df: DataFrame) -> DataFrame:
    """Return current prices with a positive `adj_close`, so that returns are always defined."""
    return current_prices(raw_df).filter(F.col("adj_close") > 0)


def get_valid_rates(raw_df: DataFrame) -> DataFrame:
    """Return the current exchange rates that are finite and positive."""
    rates = latest_per_key(raw_df, ["base", "quote", "date"])
    return rates.filter(finite("rate") > 0).drop("fetched_at")


def get_monthly_index(raw_df: DataFrame) -> DataFrame:
    """Return the latest `cpi` per series and month, dated at month end to align with monthly prices."""
    monthly_df = raw_df.filter(F.col("period_type") == "monthly").select(
        "series_id",
        F.last_day("date").alias("date"),
        finite("value").alias("cpi"),
        "fetched_at",
        F.col("date").alias("_dated"),
    )
    latest_df = latest_per_key(
        monthly_df, ["series_id", "date"], ["fetched_at", "_dated"]
    )
    return latest_df.select("series_id", "date", "cpi")


def get_current_events(raw_df: DataFrame) -> DataFrame:
    """Return the latest row per company, date and event kind, setting a non-finite `value` to null."""
    return latest_per_key(raw_df, ["symbol", "date", "kind"]).withColumn(
        "value", finite("value")
    )


def get_current_fundamentals(raw_df: DataFrame) -> DataFrame:
    """Return one row per financial statement line item, with restatements applied."""
    return latest_per_key(raw_df, ["symbol", "freq", "period_end", "item"])


def get_current_profiles(raw_df: DataFrame, *columns: Column) -> DataFrame:
    """Return the latest non-empty snapshot for each company.

    Snapshots can be large, so `columns` are projected before the shuffle. By default the entire
    `attributes` map is kept.
    """
    snapshots = raw_df.filter(F.size("attributes") > 0)
    return latest_per_key(
        snapshots.select("symbol", "fetched_at", *(columns or ["attributes"])),
        ["symbol"],
    )
