"""Forecast next month's realized volatility.

The model is a heterogeneous autoregression (Corsi, 2009), pooled over all stocks: a linear combination
of a stock's volatility over the last month, the last quarter, the last year and its full history.
A ridge penalty shrinks it toward a simple regression on the last month, with stronger shrinkage for
smaller training sets.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.finance import annualize, realized_volatility
from marketframe.functions.times import MONTH
from marketframe.models.linear import fit_linear
from marketframe.workspace import truncate_lineage

# Each feature is the mean over a window from this month offset through the previous month.
_HORIZONS = {
    "previous_rv": -1,
    "quarter_rv": -3,
    "year_rv": -12,
    "lifetime_rv": Window.unboundedPreceding,
}
_RIDGE_EXAMPLES = 10


def volatility_examples(returns: DataFrame) -> DataFrame:
    """Compute `rv` and its trailing mean at every horizon, for each stock-month whose previous month has returns."""
    monthly_rv = (
        returns.filter(F.col("log_rtn").isNotNull())
        .groupBy("symbol", MONTH.number("date").alias("month"))
        .agg(annualize(realized_volatility("log_rtn"), MONTH.per_year).alias("rv"))
    )
    window = Window.partitionBy("symbol").orderBy("month")
    features = {
        name: F.avg("rv").over(window.rangeBetween(start, -1))
        for name, start in _HORIZONS.items()
    }
    return (
        monthly_rv.withColumns(features)
        .filter(F.col("previous_rv").isNotNull())
        .select("symbol", MONTH.last_day("month").alias("date"), "rv", *features)
    )


def forecast_volatility(returns: DataFrame, test_start: date) -> DataFrame:
    """Train on the months that end before `test_start` and return a `forecast` for each remaining month.

    Falls back to the previous month's volatility if the training set is empty or its `previous_rv` is constant.
    """
    examples = truncate_lineage(volatility_examples(returns)).withColumn(
        "intercept", F.lit(1.0)
    )
    is_training = F.col("date") < test_start
    train_df = examples.filter(is_training)
    baseline_model = fit_linear(train_df, ["intercept", "previous_rv"], "rv")
    if "previous_rv" in baseline_model.constant_features:
        forecast = F.col("previous_rv")
    else:
        residuals = train_df.withColumn(
            "error", F.col("rv") - baseline_model.prediction()
        )
        residual_model = fit_linear(
            residuals, ["intercept", *_HORIZONS], "error", _RIDGE_EXAMPLES
        )
        forecast = baseline_model.prediction() + residual_model.prediction()
    forecast = F.greatest(forecast, F.lit(0.0))
    test_df = examples.filter(~is_training)
    return test_df.select(
        "symbol", "date", "rv", "previous_rv", forecast.alias("forecast")
    )
