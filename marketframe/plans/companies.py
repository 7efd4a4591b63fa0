"""Company profiles, events, financial statements and valuations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.companies import (
    INCOME_STATEMENT,
    STATEMENT_FREQUENCIES,
    pivot_corporate_actions,
    get_attribute,
    get_next_events,
    summarize_sector_returns,
    pivot_statements,
    compute_valuations,
    with_price_reaction,
)
from marketframe.plans import AS_OF_DATE
from marketframe.sources.downloads import (
    get_current_events,
    get_current_fundamentals,
    current_prices,
    get_current_profiles,
    get_valid_prices,
)
from marketframe.sources.json_responses import earnings_reports
from marketframe.sources.landed import (
    COMPANY_EVENTS,
    FUNDAMENTALS,
    PAYLOADS,
    PRICES,
    PROFILES,
)


def company_profiles(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return each company's latest profile, with one row per attribute."""
    profiles = get_current_profiles(PROFILES.read(spark, data_dir, symbols))
    return profiles.select(
        "symbol", F.explode("attributes").alias("attribute", "value"), "fetched_at"
    )


def corporate_actions(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return historical and scheduled dividends and splits, pivoted to one row per company and date."""
    return pivot_corporate_actions(
        get_current_events(COMPANY_EVENTS.read(spark, data_dir, symbols))
    )


def event_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Return the next scheduled event for each company and event type."""
    return get_next_events(
        get_current_events(COMPANY_EVENTS.read(spark, data_dir, symbols)), as_of
    )


def financial_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    items: Sequence[str] = INCOME_STATEMENT,
    frequencies: Sequence[str] = STATEMENT_FREQUENCIES,
) -> DataFrame:
    """Return annual and quarterly income statements with one column per line item and restatements applied."""
    return pivot_statements(
        get_current_fundamentals(FUNDAMENTALS.read(spark, data_dir, symbols)),
        items,
        frequencies,
    )


def earnings_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    frequencies: Sequence[str] = STATEMENT_FREQUENCIES,
) -> DataFrame:
    """Return annual and quarterly revenue and earnings for periods where at least one is reported."""
    items = ["revenue", "net_income"]
    line_items = get_current_fundamentals(FUNDAMENTALS.read(spark, data_dir, symbols))
    reported_items = line_items.filter(
        F.col("item").isin(items) & F.col("value").isNotNull()
    )
    return pivot_statements(reported_items, items, frequencies).withColumnRenamed(
        "net_income", "earnings"
    )


def company_valuation(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compute each company's market capitalization and P/E ratio at its latest close."""
    return compute_valuations(
        current_prices(PRICES.read(spark, data_dir, symbols)),
        get_current_profiles(
            PROFILES.read(spark, data_dir, symbols), get_attribute("shares_outstanding")
        ),
        get_current_fundamentals(FUNDAMENTALS.read(spark, data_dir, symbols)),
    )


def earnings_price_reaction(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    reach_days: int = 7,
) -> DataFrame:
    """Compute each quarterly earnings surprise and the stock's return around the announcement."""
    surprise = (F.col("reported_eps") - F.col("estimated_eps")).alias("surprise")
    reports = (
        earnings_reports(PAYLOADS.read(spark, data_dir, symbols))
        .filter(F.col("reported_date").isNotNull())
        .select("symbol", "period_end", "reported_date", surprise)
    )
    return with_price_reaction(
        reports, get_valid_prices(PRICES.read(spark, data_dir, symbols)), reach_days
    )


def sector_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average monthly stock returns by sector."""
    sectors = get_current_profiles(
        PROFILES.read(spark, data_dir), get_attribute("sector")
    )
    return summarize_sector_returns(
        get_valid_prices(PRICES.read(spark, data_dir)), sectors
    )
