"""Exchange rates and currency conversion of stock prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import in_date_range
from marketframe.functions.finance import compound
from marketframe.functions.prices import OHLC
from marketframe.operators.currency import (
    RATE_LIFETIME_DAYS,
    chain_rates,
    convert_currency,
    is_pair,
    rebase_rates,
    with_rate,
)
from marketframe.operators.returns import with_simple_returns
from marketframe.operators.revisions import latest_per_key
from marketframe.plans import AS_OF_DATE
from marketframe.sources.downloads import (
    current_prices,
    get_valid_prices,
    get_valid_rates,
)
from marketframe.sources.landed import FX_RATES, PRICES


def fx_history(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = "USD",
    quote: str = "EUR",
    start: date = date(2000, 1, 1),
    end: date = date(2010, 12, 31),
) -> DataFrame:
    """Return daily rates for a currency pair from `start` (inclusive) to `end` (exclusive)."""
    predicate = is_pair(base, quote) & in_date_range("date", start, end)
    return get_valid_rates(FX_RATES.read(spark, data_dir)).filter(predicate)


def latest_fx_rates(
    spark: SparkSession, data_dir: str, *, base: str = "USD", as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the latest valid `base` rate per quote currency, regardless of age, with the currency count."""
    rates = get_valid_rates(FX_RATES.read(spark, data_dir))
    rates_as_of = rates.filter((F.col("base") == base) & (F.col("date") <= as_of)).drop(
        "base"
    )
    latest_rates = latest_per_key(rates_as_of, ["quote"], ["date"])
    return latest_rates.withColumn(
        "n_currencies", latest_rates.agg(F.count("*")).scalar()
    )


def fx_cross_rates(
    spark: SparkSession, data_dir: str, *, old_base: str = "USD", new_base: str = "EUR"
) -> DataFrame:
    """Derive daily `new_base` cross rates for each currency from same-day `old_base` rates."""
    return rebase_rates(
        get_valid_rates(FX_RATES.read(spark, data_dir)), old_base, new_base
    )


def chained_fx_rates(
    spark: SparkSession, data_dir: str, *, origin: str = "USD"
) -> DataFrame:
    """Derive daily `origin` rates, chaining through intermediate currencies where there is no direct quote."""
    return chain_rates(get_valid_rates(FX_RATES.read(spark, data_dir)), origin)


def prices_in_eur(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    currency: str = "EUR",
    lifetime_days: int = RATE_LIFETIME_DAYS,
) -> DataFrame:
    """Return unadjusted OHLC prices both in USD and converted to `currency` at the daily rate."""
    prices = current_prices(PRICES.read(spark, data_dir), symbols, start, end).select(
        "symbol", "date", *OHLC
    )
    rates = get_valid_rates(FX_RATES.read(spark, data_dir))
    return convert_currency(prices, rates, OHLC, "USD", currency.upper(), lifetime_days)


def eur_return_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily EUR returns into the USD stock return and the USD/EUR FX return."""
    prices = get_valid_prices(PRICES.read(spark, data_dir))
    rates = get_valid_rates(FX_RATES.read(spark, data_dir))
    prices_with_rate = with_rate(prices, rates, "USD", "EUR").filter(
        F.col("usd_eur").isNotNull()
    )
    returns = with_simple_returns(
        prices_with_rate, {"usd_rtn": "adj_close", "fx_rtn": "usd_eur"}, pad=False
    )
    eur_rtn = compound("usd_rtn", "fx_rtn").alias("eur_rtn")
    return returns.select("symbol", "date", "usd_eur", "usd_rtn", "fx_rtn", eur_rtn)
