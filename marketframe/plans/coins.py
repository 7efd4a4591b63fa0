"""Queries for coin listings, market metrics, search interest and exchanges."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import is_allowed
from marketframe.functions.numbers import finite
from marketframe.functions.times import HOUR, time_literal
from marketframe.operators.coins import (
    build_quote_candles,
    compute_daily_turnover,
    compute_24h_metrics,
    compute_hourly_prices,
    get_latest_quotes,
    rank_by_market_cap,
    summarize_sectors,
    with_market_cap,
)
from marketframe.operators.ranking import top_rows
from marketframe.operators.searches import (
    NUM_TRENDING_COINS,
    estimate_distinct_coins_searched,
    count_searches_by_hour_start,
    get_trending_coins,
)
from marketframe.plans import AS_OF
from marketframe.sources.downloads import get_valid_rates
from marketframe.sources.feeds import (
    deduplicate_quotes,
    deduplicate_searches,
    filter_valid_quotes,
    filter_successful_searches,
)
from marketframe.sources.landed import (
    ASSETS,
    COIN_QUOTES,
    COIN_SEARCHES,
    EXCHANGES,
    FX_RATES,
)


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, ticker and name of every listed coin."""
    return ASSETS.read(spark, data_dir).select("asset_id", "symbol", "name")


def top_exchanges(spark: SparkSession, data_dir: str, *, n: int = 250) -> DataFrame:
    """Return the top `n` exchanges by trading volume."""
    exchanges = EXCHANGES.read(spark, data_dir).withColumn("volume", finite("volume"))
    ranked = top_rows(exchanges, [F.desc_nulls_last("volume"), "exchange_id"], n)
    return ranked.select("exchange_id", "rank", "name", "volume")


def spot_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    asset_ids: Sequence[str] | None = None,
    currencies: Sequence[str] = ("usd", "eur"),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the current price of every coin in each of the given currencies."""
    is_selected = is_allowed("asset_id", asset_ids) & is_allowed("currency", currencies)
    quotes = filter_valid_quotes(COIN_QUOTES.read(spark, data_dir))
    return get_latest_quotes(
        quotes.filter(is_selected & (F.col("ts") <= time_literal(as_of)))
    ).drop("seq")


def spot_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    asset_ids: Sequence[str] | None = None,
    currency: str = "usd",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each quoted coin's price, market cap, 24-hour volume and change, and last update time."""
    coins = _load_coin_metrics(spark, data_dir, currency, as_of, "left", asset_ids)
    return coins.select(
        "asset_id", "price", "market_cap", "vol_24h", "change_24h", "last_updated_at"
    )


def market_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = "eur",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return all listed coins with a quote, ranked by market cap."""
    return rank_by_market_cap(
        _load_coin_metrics(spark, data_dir, currency, as_of)
    ).select(
        "asset_id",
        "rank",
        "symbol",
        "name",
        "price",
        "market_cap",
        "vol_24h",
        "change_24h",
    )


def sector_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = "usd",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the market cap, market share, volume and largest coin of each sector, such as DeFi."""
    return summarize_sectors(_load_coin_metrics(spark, data_dir, currency, as_of))


def quote_candles(
    spark: SparkSession, data_dir: str, *, length: timedelta = 4 * HOUR
) -> DataFrame:
    """Build candles from the quote feed. Useful for coins whose candles were never downloaded."""
    return build_quote_candles(
        deduplicate_quotes(COIN_QUOTES.read(spark, data_dir)), length
    )


def daily_turnover_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily traded value across all quote currencies, in USD."""
    quotes = deduplicate_quotes(COIN_QUOTES.read(spark, data_dir))
    return compute_daily_turnover(
        quotes, get_valid_rates(FX_RATES.read(spark, data_dir)), "USD"
    )


def trending_assets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n: int = NUM_TRENDING_COINS,
) -> DataFrame:
    """Return the most searched coins in the last 24 hours, including unlisted coins."""
    trending = get_trending_coins(
        deduplicate_searches(COIN_SEARCHES.read(spark, data_dir)), as_of, n
    )
    enriched = trending.join(ASSETS.read(spark, data_dir), "asset_id", "left")
    return enriched.select("rank", "asset_id", "symbol", "name", "searches")


def search_interest_and_price(
    spark: SparkSession, data_dir: str, *, currency: str = "usd"
) -> DataFrame:
    """Return each coin's hourly search count, price and turnover, for hours with searches or quotes."""
    searches = count_searches_by_hour_start(
        deduplicate_searches(COIN_SEARCHES.read(spark, data_dir))
    )
    prices = compute_hourly_prices(
        deduplicate_quotes(COIN_QUOTES.read(spark, data_dir)), currency
    )
    hourly_metrics = searches.join(prices, ["asset_id", "hour_start"], "full")
    return hourly_metrics.fillna(0, ["searches", "turnover"])


def approx_searched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coins searched in each hour and in the 24 hours ending with it."""
    return estimate_distinct_coins_searched(
        filter_successful_searches(COIN_SEARCHES.read(spark, data_dir))
    )


def _load_coin_metrics(
    spark: SparkSession,
    data_dir: str,
    currency: str,
    as_of: datetime,
    how: str = "inner",
    asset_ids: Sequence[str] | None = None,
) -> DataFrame:
    metrics = compute_24h_metrics(
        deduplicate_quotes(COIN_QUOTES.read(spark, data_dir, asset_ids)),
        currency,
        as_of,
    )
    return with_market_cap(metrics, ASSETS.read(spark, data_dir, asset_ids), how)
