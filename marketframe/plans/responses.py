"""Parse raw provider responses into typed tables. Failed responses never cause a query to fail."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import is_allowed
from marketframe.functions.times import DAY, time_literal
from marketframe.operators.ranking import top_rows_per_key
from marketframe.plans import AS_OF
from marketframe.sources import csv_responses, json_responses
from marketframe.sources.json_responses import DEFAULT_LAYOUT, SeriesLayout
from marketframe.sources.landed import PAYLOADS
from marketframe.sources.large_bodies import chunk_payloads
from marketframe.sources.response_fields import infer_records
from marketframe.sources.responses import (
    RESPONSE_RECENCY,
    failed_responses,
    member_counts,
    param,
    select_reject_reasons,
    get_failed_requests,
)
from marketframe.storage.results import write_result
from marketframe.workspace import new_work_folder


def stock_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return daily stock bars, using the latest response for each symbol and date."""
    bars = json_responses.daily_stock_bars(
        PAYLOADS.read(spark, data_dir, symbols), layout
    )
    return bars.drop("payload_id")


def daily_series_in_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    max_body_bytes: int = 2**14,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return daily stock bars, chunking large payloads to parallelize parsing across tasks."""
    payloads = PAYLOADS.read(spark, data_dir).filter(F.col("dataset") == "stock_daily")
    return json_responses.daily_stock_bars(
        chunk_payloads(payloads, max_body_bytes), layout
    ).drop("payload_id")


def crypto_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return daily crypto bars, using the latest response for each coin, market and date."""
    bars = json_responses.parse_daily_coin_bars(
        PAYLOADS.read(spark, data_dir, symbols), layout
    )
    return bars.drop("payload_id")


def intraday_series(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return intraday bars for stocks and coins in a single table."""
    bars = json_responses.parse_intraday_bars(
        PAYLOADS.read(spark, data_dir, symbols), layout
    )
    return bars.drop(*RESPONSE_RECENCY)


def series_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the metadata of each time series response, with one row per field."""
    fields = json_responses.series_fields(
        PAYLOADS.read(spark, data_dir, symbols), layout
    )
    return fields.select("payload_id", "field", "dataset", "value")


def exchange_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quoted rate for each coin and currency pair."""
    return json_responses.parse_rate_quotes(PAYLOADS.read(spark, data_dir))


def exchange_rate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each pair's latest exchange rate response into field/value rows."""
    return json_responses.unpivot_rate_fields(PAYLOADS.read(spark, data_dir))


def quarterly_earnings(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return reported and estimated earnings per share for each company and quarter."""
    return json_responses.earnings_reports(PAYLOADS.read(spark, data_dir, symbols))


def inferred_response_records(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "earnings",
    path: str = "$.quarterlyEarnings",
) -> DataFrame:
    """Parse the records at `path`, inferring a merged schema from the JSON types in all of a dataset's responses."""
    return infer_records(PAYLOADS.read(spark, data_dir), dataset, path)


def ipo_calendar(
    spark: SparkSession, data_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Return the latest announcement for each IPO."""
    return csv_responses.stock_listings(PAYLOADS.read(spark, data_dir), multiline)


def ohlc_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    asset_ids: Sequence[str] | None = None,
    days: int = 14,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each coin's OHLC candles for the `days` days ending at `as_of`."""
    is_recent = (F.col("ts") > time_literal(as_of - days * DAY)) & (
        F.col("ts") <= time_literal(as_of)
    )
    payloads = PAYLOADS.read(spark, data_dir).filter(is_allowed(param("id"), asset_ids))
    return json_responses.candles(payloads).filter(is_recent)


def recent_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    n: int | None = 500,
) -> DataFrame:
    """Return the latest `n` trades per symbol from the polled responses, or all trades if `n` is None."""
    trades = json_responses.polled_trades(PAYLOADS.read(spark, data_dir, symbols))
    return (
        trades
        if n is None
        else top_rows_per_key(trades, ["symbol"], [F.desc("trade_id")], n).drop("rank")
    )


def trending_response_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins in each trending list, as ranked by the provider."""
    return json_responses.trending_coins(PAYLOADS.read(spark, data_dir))


def flatten_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide multi-ticker downloads to one row per symbol and date."""
    return csv_responses.wide_price_rows(PAYLOADS.read(spark, data_dir))


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level keys in each dataset's responses to detect schema drift."""
    return member_counts(PAYLOADS.read(spark, data_dir))


def payload_rejects(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the responses with no usable data and their rejection reasons.

    Rejected responses are written with their request and body to `<folder>/rejected_responses`
    for inspection and retry. A rerun overwrites that table.
    """
    folder = folder or new_work_folder(spark, "rejects")
    rejects = failed_responses(PAYLOADS.read(spark, data_dir))
    return select_reject_reasons(
        write_result(spark, lambda: rejects, folder, "rejected_responses", replace=True)
    )


def requests_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests that have not been retried successfully."""
    return get_failed_requests(PAYLOADS.read(spark, data_dir))
