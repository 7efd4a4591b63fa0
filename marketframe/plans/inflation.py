"""Consumer price index (CPI) series and inflation-adjusted stock prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.numbers import finite
from marketframe.operators.imputation import compare_fills, score_fills
from marketframe.operators.inflation import (
    HEADLINE_SERIES_ID,
    compute_real_returns,
    with_inflation_rates,
    with_real_close,
)
from marketframe.operators.ranking import top_rows_per_key
from marketframe.operators.revisions import latest_per_key
from marketframe.operators.series import INDEX_MONTHS
from marketframe.sources.downloads import current_prices, get_monthly_index
from marketframe.sources.landed import CPI, PRICES


def monthly_cpi(
    spark: SparkSession, data_dir: str, *, first_year: int = 2010, last_year: int = 2021
) -> DataFrame:
    """Return each CPI series with month-end dates, for joining to monthly prices."""
    return get_monthly_index(
        CPI.read(spark, data_dir).filter(F.col("year").between(first_year, last_year))
    )


def cpi_first_observations(
    spark: SparkSession, data_dir: str, *, first_year: int = 2010, n: int = 12
) -> DataFrame:
    """Return the first `n` monthly observations of each CPI series, with dates as published."""
    predicate = (F.col("period_type") == "monthly") & (F.col("year") >= first_year)
    observations = latest_per_key(
        CPI.read(spark, data_dir).filter(predicate), ["series_id", "date"]
    )
    first_observations = top_rows_per_key(
        observations, ["series_id"], ["date"], n, "position"
    )
    return first_observations.select(
        "series_id", "position", "date", finite("value").alias("value")
    )


def cpi_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year inflation for each CPI series, without filling gaps."""
    return with_inflation_rates(get_monthly_index(CPI.read(spark, data_dir)))


def cpi_imputation_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2016,
    last_year: int = 2020,
    blanks: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Mask random months in each CPI series and compare three imputation methods with the actual values."""
    cpi = monthly_cpi(spark, data_dir, first_year=first_year, last_year=last_year)
    return compare_fills(cpi, INDEX_MONTHS, "cpi", blanks, seed)


def imputation_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each imputation method's error per CPI series, to guide method selection."""
    return score_fills(
        get_monthly_index(CPI.read(spark, data_dir)), INDEX_MONTHS, "cpi"
    )


def real_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    series_id: str = HEADLINE_SERIES_ID,
    pad: bool = True,
) -> DataFrame:
    """Compute nominal and real monthly returns for each stock."""
    prices = current_prices(PRICES.read(spark, data_dir), symbols, start, end)
    return compute_real_returns(
        prices, get_monthly_index(CPI.read(spark, data_dir)), series_id, pad
    )


def constant_dollar_prices(
    spark: SparkSession, data_dir: str, *, series_id: str = HEADLINE_SERIES_ID
) -> DataFrame:
    """Convert daily adjusted closes to constant dollars, using the latest CPI month as the base period."""
    closes = current_prices(PRICES.read(spark, data_dir)).select(
        "symbol", "date", "adj_close"
    )
    return with_real_close(
        closes, get_monthly_index(CPI.read(spark, data_dir)), series_id
    )
