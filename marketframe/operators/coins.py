"""Market metrics for coins, computed from quotes with a positive price."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.finance import amount_ratio
from marketframe.functions.numbers import sum_amounts
from marketframe.functions.times import DAY, HOUR, interval_start, time_literal
from marketframe.operators.currency import forward_fill_rates
from marketframe.operators.ranking import rank_all
from marketframe.operators.revisions import latest_per_key

# Quotes can share a timestamp, so the message sequence number breaks ties.
QUOTE_RECENCY = ("ts", "seq")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the `price`, `ts` and `seq` of the latest quote for each coin and currency."""
    keys = ["asset_id", "currency"]
    return latest_per_key(
        quotes.select(*keys, "price", *QUOTE_RECENCY), keys, QUOTE_RECENCY
    )


def compute_24h_metrics(quotes: DataFrame, currency: str, as_of: datetime) -> DataFrame:
    """Compute each coin's `price`, `vol_24h`, `change_24h` and `last_updated_at` in one currency.

    The 24-hour window excludes its start and includes `as_of`. The change is relative to the last
    price before the window, regardless of its age.
    """
    is_in_window = F.col("ts") > time_literal(as_of - DAY)
    sort_key = F.struct(*QUOTE_RECENCY)
    latest_price = F.max_by("price", sort_key)
    reference_price = F.max_by("price", F.when(~is_in_window, sort_key))
    return (
        quotes.filter(
            (F.col("currency") == currency) & (F.col("ts") <= time_literal(as_of))
        )
        .groupBy("asset_id")
        .agg(
            latest_price.alias("price"),
            sum_amounts(F.when(is_in_window, F.col("quote_qty"))).alias("vol_24h"),
            (amount_ratio(latest_price, reference_price) - 1).alias("change_24h"),
            F.max("ts").alias("last_updated_at"),
        )
    )


def with_market_cap(
    metrics: DataFrame, assets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the asset catalog and add price times supply as `exact_cap` (decimal) and `market_cap` (double)."""
    # Without the explicit cast, Spark widens a bigint to 20 digits and the product loses a decimal place.
    market_cap = F.col("price") * F.col("supply").cast("decimal(19,0)")
    joined = metrics.join(assets, "asset_id", how)
    return joined.withColumns(
        {"exact_cap": market_cap, "market_cap": market_cap.cast("double")}
    )


def rank_by_market_cap(coins: DataFrame) -> DataFrame:
    """Rank all coins by descending market cap, with nulls last and ties broken by `asset_id`."""
    return rank_all(coins, [F.desc_nulls_last("exact_cap"), F.asc("asset_id")])


def summarize_sectors(coins: DataFrame) -> DataFrame:
    """Compute the coin count, market cap, market share, volume and largest coin per normalized sector name."""
    sector = F.coalesce(
        F.nullif(F.lower(F.trim("sector")), F.lit("")), F.lit("unknown")
    )
    sort_key = F.struct(-F.zeroifnull("exact_cap"), "asset_id")
    sectors = coins.groupBy(sector.alias("sector")).agg(
        F.count("*").alias("n_assets"),
        F.sum(F.zeroifnull("market_cap")).alias("market_cap"),
        sum_amounts("vol_24h").alias("vol_24h"),
        F.min_by("asset_id", sort_key).alias("top_asset_id"),
    )
    cap_share = F.try_divide(
        "market_cap", coins.agg(F.sum("market_cap")).scalar()
    ).alias("cap_share")
    return sectors.select(
        "sector", "n_assets", "market_cap", cap_share, "vol_24h", "top_asset_id"
    )


def build_quote_candles(quotes: DataFrame, length: timedelta) -> DataFrame:
    """Build OHLC candles with `turnover` per coin, currency and non-empty time interval."""
    sort_key = F.struct(*QUOTE_RECENCY)
    return (
        quotes.withColumn("bar_start", interval_start("ts", length))
        .groupBy("asset_id", "currency", "bar_start")
        .agg(
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            sum_amounts("quote_qty").alias("turnover"),
        )
    )


def compute_hourly_prices(quotes: DataFrame, currency: str) -> DataFrame:
    """Compute each coin's hourly `close`, `turnover` and `rtn`, which is null if the previous hour has no close."""
    candles = build_quote_candles(quotes.filter(F.col("currency") == currency), HOUR)
    hourly = candles.select(
        "asset_id", F.col("bar_start").alias("hour_start"), "close", "turnover"
    )
    # There is one row per hour, so the time range bounds the size of each window partition.
    window = Window.partitionBy("asset_id").orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(window) == F.col("hour_start") - F.lit(
        HOUR
    )
    return hourly.withColumn(
        "rtn",
        F.when(is_consecutive, amount_ratio("close", F.lag("close").over(window)) - 1),
    )


def compute_daily_turnover(quotes: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Compute each coin's daily traded value across all currencies, converted to `base`.

    Quotes without an effective exchange rate are counted in `n_unconverted` and excluded from the turnover.
    """
    daily_totals = quotes.groupBy(
        "asset_id", F.to_date("ts").alias("date"), F.upper("currency").alias("quote")
    ).agg(F.count("quote_qty").alias("n_quotes"), F.sum("quote_qty").alias("value"))
    daily_rates = forward_fill_rates(rates.filter(F.col("base") == base))
    rate = F.when(F.col("quote") == base, 1.0).otherwise(F.col("rate"))
    return (
        daily_totals.filter(F.col("n_quotes") > 0)
        .join(daily_rates, ["quote", "date"], "left")
        .groupBy("asset_id", "date")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.sum(F.when(rate.isNull(), F.col("n_quotes")).otherwise(0)).alias(
                "n_unconverted"
            ),
            F.zeroifnull(F.sum(F.col("value") / rate)).alias(
                f"turnover_{base.lower()}"
            ),
        )
    )
