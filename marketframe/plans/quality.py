"""Data quality checks for landed data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.adjustments import (
    compare_adjustments,
    rebuild_adjusted_close,
)
from marketframe.operators.companies import pivot_corporate_actions
from marketframe.operators.quality import (
    find_missing_trade_ids,
    summarize_price_coverage,
    get_prices_as_of,
    reconcile_closes,
)
from marketframe.sources.downloads import get_current_events, current_prices
from marketframe.sources.json_responses import daily_stock_bars
from marketframe.sources.landed import COMPANY_EVENTS, PAYLOADS, PRICES, TRADES


def price_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock's observation count and its days with a missing price, an invalid price or no row."""
    return summarize_price_coverage(PRICES.read(spark, data_dir))


def prices_point_in_time(
    spark: SparkSession, data_dir: str, *, cut: date = date(2024, 1, 15)
) -> DataFrame:
    """Return point-in-time prices for backtesting, as of end of day on `cut`, with later revisions flagged."""
    return get_prices_as_of(PRICES.read(spark, data_dir), cut)


def adjustment_audit(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Return the days on which the adjusted close is inconsistent with recorded dividends and splits."""
    actions = pivot_corporate_actions(
        get_current_events(COMPANY_EVENTS.read(spark, data_dir))
    )
    ratios = compare_adjustments(current_prices(PRICES.read(spark, data_dir)), actions)
    return ratios.filter(
        F.abs(F.col("implied_ratio") - F.col("adjusted_ratio")) > tolerance
    )


def rebuilt_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the adjusted close from raw closes, dividends and splits, alongside the provider's value."""
    actions = pivot_corporate_actions(
        get_current_events(COMPANY_EVENTS.read(spark, data_dir))
    )
    return rebuild_adjusted_close(current_prices(PRICES.read(spark, data_dir)), actions)


def provider_price_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Reconcile closes in the price table against the daily stock responses."""
    prices = current_prices(PRICES.read(spark, data_dir))
    counts = reconcile_closes(
        prices, daily_stock_bars(PAYLOADS.read(spark, data_dir)), tolerance
    )
    return counts.withColumnsRenamed(
        {"only_first": "only_prices", "only_second": "only_payloads"}
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade ID ranges missed by polling, which should be backfilled before building bars."""
    return find_missing_trade_ids(TRADES.read(spark, data_dir))
