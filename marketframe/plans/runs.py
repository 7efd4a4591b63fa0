"""Runs that write a whole set of results, and can be resumed or repeated."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.times import MINUTE
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    bars_of_all_types,
    select_bar_type,
)
from marketframe.operators.consolidation import choose_records, judge_records
from marketframe.plans import coins, companies, currencies, inflation, responses, stocks
from marketframe.sources.downloads import current_prices
from marketframe.sources.landed import CPI, FX_RATES, PAYLOADS, PRICES, TRADES
from marketframe.sources.trades import valid_trades
from marketframe.storage.results import (
    require_same_input,
    write_all,
    write_result,
    write_results,
)
from marketframe.workspace import truncate_lineage, new_work_folder

PREPARATION = (
    stocks.daily_returns,
    inflation.real_monthly_returns,
    stocks.annualized_realized_volatility,
    inflation.cpi_imputation_comparison,
    currencies.prices_in_eur,
)
BAR_TYPES = ("time", TICK.name, VOLUME.name, DOLLAR.name)
ACQUISITION = (
    responses.stock_daily_series,
    responses.crypto_daily_series,
    responses.intraday_series,
    responses.series_metadata,
    responses.exchange_rate_quotes,
    responses.quarterly_earnings,
    responses.ipo_calendar,
    responses.ohlc_candles,
    responses.recent_trades,
    responses.trending_response_coins,
    responses.flatten_wide_prices,
)


def preparation_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write returns, volatility, imputations, EUR prices and bars, and count each result's rows.

    The input schemas are checked before anything is written. Results that an earlier run into the
    same `output` finished are kept, and it is an error if the input files have changed since. The
    trades are read once, into `all_bars`, from which each type of bar is then taken.
    """
    tables = (PRICES, CPI, FX_RATES, TRADES)
    for table in tables:
        table.check(spark, data_dir)
    output = output or new_work_folder(spark, "preparation")
    require_same_input(spark, [table.path(data_dir) for table in tables], output)
    trades = valid_trades(TRADES.read(spark, data_dir))
    one_at_a_time = Lock()

    def bars(bar_type: str) -> DataFrame:
        with one_at_a_time:
            all_bars = write_result(
                spark, partial(bars_of_all_types, trades), output, "all_bars"
            )
        return select_bar_type(all_bars, bar_type)

    jobs = {query.__name__: partial(query, spark, data_dir) for query in PREPARATION}
    return write_results(
        spark,
        jobs | {f"{name}_bars": partial(bars, name) for name in BAR_TYPES},
        output,
    )


def acquisition_run(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every typed table that the raw responses hold and the rejects, and count their rows.

    The requests and bodies of the rejects go to `rejected_responses`. Results that an earlier run
    into the same `output` finished are kept, and it is an error if the input files have changed since.
    """
    PAYLOADS.check(spark, data_dir)
    output = output or new_work_folder(spark, "acquisition")
    require_same_input(spark, [PAYLOADS.path(data_dir)], output)
    jobs = {query.__name__: partial(query, spark, data_dir) for query in ACQUISITION}
    jobs["payload_rejects"] = partial(
        responses.payload_rejects, spark, data_dir, folder=output
    )
    return write_results(spark, jobs, output)


def polled_trade_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    symbols: Sequence[str] | None = None,
    length: timedelta = MINUTE,
    tick_size: int = TICK.size,
    volume_size: Decimal | int = VOLUME.size,
    dollar_size: Decimal | int = DOLLAR.size,
) -> DataFrame:
    """Turn all raw trade polls into time, tick, volume and dollar bars, stored as `bars`.

    A time bar's id counts intervals of `length` from the epoch. A rerun replaces the table.
    """
    rules = (
        TICK.sized(tick_size),
        VOLUME.sized(volume_size),
        DOLLAR.sized(dollar_size),
    )
    trades = responses.recent_trades(spark, data_dir, symbols=symbols, n=None)
    output = output or new_work_folder(spark, "polled-bars")
    return write_result(
        spark,
        partial(bars_of_all_types, trades, length, rules),
        output,
        "bars",
        replace=True,
    )


def consolidated_daily_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Merge the daily stock prices of all providers into `prices`, with unusable records in `quarantine`.

    The price table is preferred to the daily responses, and those to the multi-ticker downloads.
    A rerun replaces both tables.
    """
    sources = {
        "prices": current_prices(PRICES.read(spark, data_dir)),
        "stock_daily": responses.stock_daily_series(spark, data_dir),
        "wide_prices": responses.flatten_wide_prices(spark, data_dir),
    }
    records = truncate_lineage(judge_records(sources))
    jobs = {
        "prices": partial(choose_records, records, tolerance),
        "quarantine": lambda: records.dropna(subset=["reason"]).drop("preference"),
    }
    return write_all(
        spark, jobs, output or new_work_folder(spark, "consolidation"), replace=True
    )["prices"]


def watchlist_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    symbols: Sequence[str] | None = None,
    asset_ids: Sequence[str] | None = None,
    pairs: Sequence[str] | None = None,
    currency: str = "EUR",
) -> DataFrame:
    """Write prices, company data, coin figures and recent trades of chosen instruments, and count their rows.

    `symbols` are stocks, `asset_ids` coins and `pairs` trading pairs. Prices are converted to
    `currency`. A rerun replaces every result, so none keeps rows of an earlier choice.
    """
    for_stocks = (
        stocks.price_history,
        companies.company_profiles,
        companies.corporate_actions,
        companies.financial_statements,
        companies.earnings_summary,
        companies.event_calendar,
    )
    choices = {
        responses.recent_trades: {"symbols": pairs},
        coins.spot_stats: {"asset_ids": asset_ids},
        currencies.prices_in_eur: {"symbols": symbols, "currency": currency},
        **{query: {"symbols": symbols} for query in for_stocks},
    }
    jobs = {
        query.__name__: partial(query, spark, data_dir, **choice)
        for query, choice in choices.items()
    }
    results = write_all(
        spark, jobs, output or new_work_folder(spark, "watchlist"), replace=True
    )
    instruments = (
        rows.select(F.lit(job).alias("job"), rows[0].alias("instrument"))
        for job, rows in results.items()
    )
    return (
        reduce(DataFrame.union, instruments)
        .groupBy("job", "instrument")
        .agg(F.count("*").alias("row_count"))
    )
