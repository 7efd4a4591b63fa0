"""Point-in-time panel with one row per stock and month, for analysis and model training."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import last_known
from marketframe.operators.series import STOCK_DAYS

_MONTH_COLUMNS = ("close", "simple_rtn", "real_rtn")


def get_announced_quarters(earnings: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each reported `quarter` with its line items, dated at the later of period end and report date."""
    quarterly_statements = statements.filter(F.col("freq") == "quarterly")
    return (
        earnings.dropna(subset=["reported_date"])
        .join(quarterly_statements, ["symbol", "period_end"], "left")
        .select(
            "symbol",
            F.greatest("period_end", "reported_date").alias("date"),
            F.struct("period_end", "reported_eps", "revenue", "net_income").alias(
                "quarter"
            ),
        )
    )


def monthly_panel(
    months: DataFrame,
    volatility: DataFrame,
    actions: DataFrame,
    converted: DataFrame,
    quarters: DataFrame,
) -> DataFrame:
    """Enrich `months` with each month's `rv`, `dividends`, last `usd_eur` and latest announced quarter.

    The only look-ahead column is the prediction target `next_rtn`, the following month's return. Sources
    are unioned and aggregated once instead of joined, so none of them can drop or duplicate a month.
    """
    # Pre-aggregate the daily rates by month, because the combined aggregation has to sort wide rows.
    monthly_rates = converted.groupBy("symbol", F.last_day("date").alias("month")).agg(
        last_known("usd_eur", "date").alias("usd_eur")
    )
    sources = (
        months.select(
            "symbol", "date", *_MONTH_COLUMNS, F.lit(True).alias("is_listed")
        ),
        volatility.select("symbol", "date", "rv"),
        actions.select("symbol", "date", "dividend"),
        monthly_rates.withColumnRenamed("month", "date"),
        quarters,
    )
    expanding_window = STOCK_DAYS.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("symbol", F.last_day("date").alias("month"))
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_MONTH_COLUMNS, "is_listed", "rv", "quarter")
            ),
            F.zeroifnull(F.sum("dividend")).alias("dividends"),
            last_known("usd_eur", "date").alias("usd_eur"),
        )
        .withColumnRenamed("month", "date")
        .withColumn("quarter", F.max("quarter").over(expanding_window))
        .filter("is_listed")
        .withColumn("next_rtn", F.lead("simple_rtn").over(STOCK_DAYS.window()))
        .select(
            "symbol",
            "date",
            *_MONTH_COLUMNS,
            "rv",
            "dividends",
            "usd_eur",
            "quarter.*",
            "next_rtn",
        )
    )
