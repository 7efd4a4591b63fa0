"""Model-based queries: forecasting, imputation, clustering and outlier detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.models.bad_ticks import (
    NEIGHBOR_RADIUS,
    OUTLIER_THRESHOLD,
    with_tick_scores,
)
from marketframe.models.clusters import compute_risk_and_return, with_cluster
from marketframe.models.imputation import mask_every_nth_row, impute_hidden_prices
from marketframe.models.volatility import forecast_volatility
from marketframe.operators.bars import build_time_bars
from marketframe.operators.returns import with_log_returns
from marketframe.sources.downloads import current_prices, get_valid_prices
from marketframe.sources.landed import PRICES, TRADES
from marketframe.sources.trades import valid_trades


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Return out-of-sample forecasts of monthly realized volatility with the actual values."""
    return forecast_volatility(
        with_log_returns(get_valid_prices(PRICES.read(spark, data_dir))), test_from
    )


def learned_price_imputation(
    spark: SparkSession, data_dir: str, *, step: int = 20
) -> DataFrame:
    """Mask every `step`-th price and return its actual, model-imputed and interpolated values."""
    return impute_hidden_prices(
        mask_every_nth_row(get_valid_prices(PRICES.read(spark, data_dir)), step)
    )


def estimated_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to impute missing or invalid adjusted closes that lie between two valid ones."""
    is_valid = F.coalesce(F.col("adj_close") > 0, F.lit(False))
    prices = current_prices(PRICES.read(spark, data_dir)).withColumn(
        "hidden", ~is_valid
    )
    return impute_hidden_prices(prices)


def risk_return_clusters(
    spark: SparkSession, data_dir: str, *, classes: int = 3
) -> DataFrame:
    """Cluster stocks by volatility and mean return. Cluster 0 has the lowest volatility."""
    features = compute_risk_and_return(
        with_log_returns(get_valid_prices(PRICES.read(spark, data_dir)))
    )
    return with_cluster(features, "volatility", "mean_rtn", classes)


def bad_tick_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reach: int = NEIGHBOR_RADIUS,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Estimate each trade's expected price from neighboring trades and flag outliers as bad ticks."""
    scored_trades = with_tick_scores(
        valid_trades(TRADES.read(spark, data_dir, symbols)), reach, threshold
    )
    return scored_trades.drop("qty", "quote_qty")


def screened_time_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reach: int = NEIGHBOR_RADIUS,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Build one-minute bars, excluding bad ticks so that price spikes do not distort highs and lows."""
    scored_trades = with_tick_scores(
        valid_trades(TRADES.read(spark, data_dir, symbols)), reach, threshold
    )
    return build_time_bars(scored_trades.filter(~F.col("is_bad")))
