"""Company metrics derived from the current state of events, financial statements and profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import fully_matches
from marketframe.functions.finance import simple_return
from marketframe.functions.times import MONTH
from marketframe.operators.ranking import top_rows_per_key
from marketframe.operators.resample import resample_last
from marketframe.operators.returns import with_simple_returns
from marketframe.operators.revisions import latest_per_key

ACTION_KINDS = ("dividend", "split")
STATEMENT_FREQUENCIES = ("annual", "quarterly")
INCOME_STATEMENT = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
)

# Four consecutive quarter ends span about 275 days; a longer span means that a quarter is missing.
_TRAILING_QUARTERS = 4
_TRAILING_SPAN_DAYS = 300


def get_attribute(name: str) -> Column:
    """Return an attribute of a profile snapshot, or null if it is absent."""
    return F.try_element_at("attributes", F.lit(name)).alias(name)


def _pivot_values(
    df: DataFrame, keys: Sequence[str], pivot_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Pivot `value` on `pivot_col`, assuming one value per cell. Uses one less shuffle than `pivot`."""
    return df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(pivot_col) == name, F.col("value"))).alias(name)
            for name in output_cols
        )
    )


def pivot_corporate_actions(events: DataFrame) -> DataFrame:
    """Pivot events to one row per company and date with a `dividend`, a `split` or both."""
    actions = events.filter(
        F.col("kind").isin(*ACTION_KINDS) & F.col("value").isNotNull()
    )
    return _pivot_values(actions, ["symbol", "date"], "kind", ACTION_KINDS)


def pivot_statements(
    fundamentals: DataFrame,
    items: Sequence[str] = INCOME_STATEMENT,
    frequencies: Sequence[str] = STATEMENT_FREQUENCIES,
) -> DataFrame:
    """Pivot `items` into columns, with one row per company, frequency and period that has any line item."""
    line_items = fundamentals.filter(F.col("freq").isin(*frequencies))
    return _pivot_values(line_items, ["symbol", "freq", "period_end"], "item", items)


def get_next_events(events: DataFrame, as_of: date) -> DataFrame:
    """Return the `next_date` and `value` of the first event on or after `as_of`, per company and kind."""
    return (
        events.filter(F.col("date") >= as_of)
        .groupBy("symbol", "kind")
        .agg(F.min("date").alias("next_date"), F.min_by("value", "date").alias("value"))
    )


def _with_trailing_earnings(companies: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Add trailing twelve-month net income as of each `date`; null unless the last four quarters are consecutive."""
    is_quarterly_income = (F.col("freq") == "quarterly") & (
        F.col("item") == "net_income"
    )
    quarterly_income = fundamentals.filter(
        is_quarterly_income & F.col("value").isNotNull()
    ).select(F.col("symbol").alias("reporter"), "period_end", "value")
    join_condition = (F.col("reporter") == F.col("symbol")) & (
        F.col("period_end") <= F.col("date")
    )
    quarters = companies.join(quarterly_income, join_condition, "left")
    span_days = F.datediff(F.max("period_end"), F.min("period_end"))
    is_full_year = (F.count("*") == _TRAILING_QUARTERS) & (
        span_days <= _TRAILING_SPAN_DAYS
    )
    return (
        top_rows_per_key(
            quarters, ["symbol"], [F.desc("period_end")], _TRAILING_QUARTERS
        )
        .groupBy(*companies.columns)
        .agg(F.when(is_full_year, F.sum("value")).alias("trailing_earnings"))
    )


def compute_valuations(
    prices: DataFrame, profiles: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Compute market capitalization and price-earnings ratio at each company's last positive close.

    `profiles` must have one row per symbol, with `shares_outstanding` as a string.
    """
    valid_closes = prices.filter(F.col("close") > 0).select("symbol", "date", "close")
    last_closes = latest_per_key(valid_closes, ["symbol"], ["date"])
    raw_shares = F.col("shares_outstanding")
    shares = F.when(
        fully_matches(raw_shares, "[0-9]{1,18}"), raw_shares.try_cast("long")
    )
    market_cap = F.col("close") * shares
    earnings = F.col("trailing_earnings")
    return (
        _with_trailing_earnings(last_closes, fundamentals)
        .join(profiles, "symbol", "left")
        .select(
            *last_closes.columns,
            shares.alias("shares"),
            market_cap.alias("market_cap"),
            earnings,
            F.when((market_cap > 0) & (earnings > 0), market_cap / earnings).alias(
                "pe_ratio"
            ),
        )
    )


def with_price_reaction(
    reports: DataFrame, prices: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Add `reaction`, the `adj_close` return from `date_before` to `date_after` around each `reported_date`.

    These are the nearest dates with a price within `tolerance_days`. The report date itself is excluded,
    since a report may be released before the open or after the close.
    """
    report_date = F.col("reported_date")
    candidate_dates = F.sequence(
        F.date_sub(report_date, tolerance_days), F.date_add(report_date, tolerance_days)
    )
    price_date = F.when(F.col("adj_close").isNotNull(), F.col("date"))
    date_before = F.when(price_date < report_date, price_date)
    date_after = F.when(price_date > report_date, price_date)
    reaction = simple_return(
        F.min_by("adj_close", date_after), F.max_by("adj_close", date_before)
    )
    return (
        reports.withColumn("date", F.explode_outer(candidate_dates))
        .join(prices, ["symbol", "date"], "left")
        .groupBy(*reports.columns)
        .agg(
            F.max(date_before).alias("date_before"),
            F.min(date_after).alias("date_after"),
            reaction.alias("reaction"),
        )
    )


def summarize_sector_returns(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of stock returns per `sector` and month.

    A stock has a monthly return only if both that month and the previous one have a price.
    """
    monthly_prices = resample_last(prices, ["adj_close"], MONTH)
    return (
        with_simple_returns(monthly_prices, {"rtn": "adj_close"}, pad=False)
        .filter(F.col("rtn").isNotNull())
        .join(profiles, "symbol", "left")
        .groupBy(F.coalesce("sector", F.lit("unknown")).alias("sector"), "date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.avg("rtn").alias("mean_rtn"),
            F.min("rtn").alias("min_rtn"),
            F.max("rtn").alias("max_rtn"),
        )
    )
