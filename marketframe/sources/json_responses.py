"""Decode JSON responses into typed rows.

Each decoder takes the full payload table and filters it to the relevant datasets. Failed responses
produce no rows and unparseable fields become null. Where requests overlap, the latest record
replaces earlier ones entirely.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import parse_count, parse_integer, parse_number
from marketframe.functions.prices import OHLC, OHLCV
from marketframe.functions.times import (
    EPOCH,
    MILLISECOND,
    from_epoch,
    parse_date,
    parse_time,
)
from marketframe.operators.revisions import latest_per_key
from marketframe.sources.responses import (
    RECORD_RECENCY,
    RESPONSE_RECENCY,
    decode_document,
    json_integer,
    json_text,
    drop_null_decoded,
    get_latest_records,
    members,
    param,
    with_parsed_document,
    with_elements,
    with_failure_reason,
)
from marketframe.sources.trades import has_valid_amounts, typed_columns

DAILY_DATASETS = ("stock_daily", "crypto_daily")
INTRADAY_DATASETS = ("stock_intraday", "crypto_intraday")

# Providers encode numeric values as JSON strings or numbers, so leaf fields are read as strings and
# parsed later. Fields whose JSON type matters are read as variants.
_METADATA_SCHEMA = "map<string,string>"
_RATE_SCHEMA = "struct<base:variant,quote:variant,rate:string,ts:string>"
_EARNINGS_SCHEMA = """array<struct<period_end:string,reported_date:string,reported_eps:string,
    estimated_eps:string>>"""
_CANDLES_SCHEMA = "array<array<string>>"
_TRADES_SCHEMA = (
    "array<struct<id:variant,time:variant,price:variant,qty:variant,quoteQty:variant>>"
)
_TRENDING_SCHEMA = "array<struct<item:struct<id:string,name:string,symbol:string,market_cap_rank:string>>>"

_VALID_MILLIS_RANGE = (
    (datetime.min - EPOCH) // MILLISECOND,
    (datetime.max - EPOCH) // MILLISECOND,
)


@dataclass(frozen=True)
class SeriesLayout:
    """Provider-specific JSON keys of a time series response.

    Attributes:
        series: Key of the map from timestamp to bar; `%s` is replaced with `daily` or the interval.
        metadata: Key of the series metadata.
        fields: Keys of a bar's open, high, low, close and volume, in that order.
    """

    series: str = "Series (%s)"
    metadata: str = "Meta"
    fields: tuple[str, ...] = OHLCV

    def entries(self, interval: Column) -> Column:
        """Extract the map from timestamp to bar from the parsed document."""
        bar_fields_ddl = ",".join(f"`{name}`:string" for name in self.fields)
        series = decode_document(f"map<string,map<string,struct<{bar_fields_ddl}>>>")
        return F.try_element_at(series, F.format_string(self.series, interval))


DEFAULT_LAYOUT = SeriesLayout()


def _get_parsed_responses(
    payloads: DataFrame, datasets: Sequence[str], **request_cols: Column
) -> DataFrame:
    """Parse the responses for `datasets`, adding `request_cols` and dropping rows where any is null."""
    filtered_df = payloads.filter(F.col("dataset").isin(*datasets))
    for name, value in request_cols.items():
        filtered_df = filtered_df.withColumn(name, value).filter(
            F.col(name).isNotNull()
        )
    return with_parsed_document(filtered_df)


def _parse_latest_bars(
    responses: DataFrame,
    keys: Sequence[str],
    interval: Column,
    time_col: str,
    layout: SeriesLayout,
) -> DataFrame:
    """Return the latest bar per `keys` and `time_col` (`date` for daily series, `ts` for intraday)."""
    entries = responses.select(
        *keys, *RESPONSE_RECENCY, F.explode(layout.entries(interval))
    )
    bar_time = (parse_date if time_col == "date" else parse_time)("key").alias(time_col)
    fields = [
        parse_number(F.col("value")[source_field]).alias(name)
        for source_field, name in zip(layout.fields, OHLCV, strict=True)
    ]
    bars = entries.select(*keys, bar_time, *fields, *RESPONSE_RECENCY).dropna(
        subset=[time_col]
    )
    return latest_per_key(bars, [*keys, time_col], RESPONSE_RECENCY)


def daily_stock_bars(
    payloads: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest bar per symbol and date, with its response's `fetched_at` and `payload_id`."""
    responses = _get_parsed_responses(payloads, ["stock_daily"], symbol=param("symbol"))
    return _parse_latest_bars(responses, ["symbol"], F.lit("daily"), "date", layout)


def daily_stock_failures(
    payloads: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return daily stock responses that failed or are `incomplete` (missing the symbol or series)."""
    is_incomplete = param("symbol").isNull() | layout.entries(F.lit("daily")).isNull()
    responses = with_failure_reason(payloads.filter(F.col("dataset") == "stock_daily"))
    reason = F.coalesce("reason", F.when(is_incomplete, "incomplete"))
    return drop_null_decoded(responses.withColumn("reason", reason), "reason").drop(
        "document"
    )


def parse_daily_coin_bars(
    payloads: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest bar per symbol, market and date, with its response's `fetched_at` and `payload_id`."""
    request_cols = {"symbol": param("symbol"), "market": param("market")}
    responses = _get_parsed_responses(payloads, ["crypto_daily"], **request_cols)
    return _parse_latest_bars(
        responses, list(request_cols), F.lit("daily"), "date", layout
    )


def parse_intraday_bars(
    payloads: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest bar per dataset, symbol, market, interval and timestamp. Market defaults to USD."""
    request_cols = {
        "symbol": param("symbol"),
        "market": F.coalesce(param("market"), F.lit("USD")),
        "bar_interval": param("interval"),
    }
    responses = _get_parsed_responses(payloads, INTRADAY_DATASETS, **request_cols)
    return _parse_latest_bars(
        responses, ["dataset", *request_cols], F.col("bar_interval"), "ts", layout
    )


def series_fields(
    payloads: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Explode the metadata of each series response into `field` and `value` rows."""
    fields = F.explode(
        decode_document(_METADATA_SCHEMA, f"$['{layout.metadata}']")
    ).alias("field", "value")
    responses = _get_parsed_responses(payloads, DAILY_DATASETS + INTRADAY_DATASETS)
    return responses.select("payload_id", "dataset", fields)


def parse_rate_quotes(payloads: DataFrame) -> DataFrame:
    """Return the latest rate per currency pair by quote time, ignoring stale quotes fetched later."""
    quotes = _get_parsed_responses(payloads, ["rate"]).select(
        "payload_id", F.inline(F.array(decode_document(_RATE_SCHEMA)))
    )
    pair_cols = {name: json_text(F.col(name)) for name in ("base", "quote")}
    typed_df = quotes.withColumns(
        {**pair_cols, "rate": parse_number("rate"), "ts": parse_time("ts")}
    ).dropna()
    return latest_per_key(typed_df, ["base", "quote"], ["ts", "payload_id"]).drop(
        "payload_id"
    )


def unpivot_rate_fields(payloads: DataFrame) -> DataFrame:
    """Unpivot the latest response for each currency pair into one row per string or null field."""
    base, quote = (
        json_text(decode_document("variant", f"$.{name}")) for name in ("base", "quote")
    )
    pair = F.struct(base.alias("base"), quote.alias("quote"))
    responses = _get_parsed_responses(payloads, ["rate"]).select(
        F.when(base.isNotNull() & quote.isNotNull(), pair).alias("pair"),
        members().alias("members"),
        *RESPONSE_RECENCY,
    )
    latest_df = latest_per_key(
        drop_null_decoded(responses, "pair"), ["pair"], RESPONSE_RECENCY
    )
    return (
        latest_df.select("pair.*", F.explode("members").alias("field", "member"))
        .withColumn("value", json_text(F.col("member")))
        .filter(F.col("value").isNotNull() | F.is_variant_null("member"))
        .drop("member")
    )


def earnings_reports(payloads: DataFrame) -> DataFrame:
    """Return the latest reported and estimated earnings per share for each company and quarter."""
    reports = (
        _get_parsed_responses(payloads, ["earnings"], symbol=param("symbol"))
        .transform(
            with_elements,
            ["symbol", *RESPONSE_RECENCY],
            decode_document(_EARNINGS_SCHEMA, "$.quarterlyEarnings"),
            "quarter",
        )
        .select(
            "symbol",
            parse_date("quarter.period_end").alias("period_end"),
            parse_date("quarter.reported_date").alias("reported_date"),
            parse_number("quarter.reported_eps").alias("reported_eps"),
            parse_number("quarter.estimated_eps").alias("estimated_eps"),
            *RECORD_RECENCY,
        )
    )
    return get_latest_records(reports, ["symbol", "period_end"])


def candles(payloads: DataFrame) -> DataFrame:
    """Parse [time, open, high, low, close] arrays into one candle per coin, currency and timestamp."""
    price_cols = [
        parse_number(F.get("candle", index)).alias(name)
        for index, name in enumerate(OHLC, 1)
    ]
    timestamp = from_epoch(_valid_millis(parse_count(F.get("candle", 0)))).alias("ts")
    parsed_candles = (
        _get_parsed_responses(
            payloads, ["candles"], asset_id=param("id"), currency=param("vs_currency")
        )
        .transform(
            with_elements,
            ["asset_id", "currency", *RESPONSE_RECENCY],
            decode_document(_CANDLES_SCHEMA),
            "candle",
        )
        .filter(F.size("candle") == 1 + len(OHLC))
        .select("asset_id", "currency", timestamp, *price_cols, *RECORD_RECENCY)
    )
    return get_latest_records(parsed_candles, ["asset_id", "currency", "ts"])


def polled_trades(payloads: DataFrame) -> DataFrame:
    """Parse and deduplicate polled trades, using the same column types as the trade table.

    A record is valid only if its ID and time are JSON integers and its amounts are JSON strings.
    """
    raw_trades = (
        _get_parsed_responses(payloads, ["trades"], symbol=param("symbol"))
        .transform(
            with_elements,
            ["symbol", *RESPONSE_RECENCY],
            decode_document(_TRADES_SCHEMA),
            "trade",
        )
        .select(
            "symbol",
            json_integer(F.col("trade.id")).alias("trade_id"),
            json_integer(F.col("trade.time")).alias("time_ms"),
            json_text(F.col("trade.price")).alias("price"),
            json_text(F.col("trade.qty")).alias("qty"),
            json_text(F.col("trade.quoteQty")).alias("quote_qty"),
            *RECORD_RECENCY,
        )
    )
    valid_trades = raw_trades.filter(
        F.col("time_ms").between(*_VALID_MILLIS_RANGE) & has_valid_amounts()
    )
    return get_latest_records(
        valid_trades.select(*typed_columns(), *RECORD_RECENCY), ["symbol", "trade_id"]
    )


def trending_coins(payloads: DataFrame) -> DataFrame:
    """Return one row per trending response and coin, with its 1-based position. Image URLs are omitted."""
    return (
        _get_parsed_responses(payloads, ["trending"])
        .transform(
            with_elements,
            ["payload_id", "fetched_at"],
            decode_document(_TRENDING_SCHEMA, "$.coins"),
            "coin",
        )
        .filter(F.col("coin.item").isNotNull())
        .select(
            "payload_id",
            (F.col("position") + 1).alias("position"),
            "fetched_at",
            F.col("coin.item.id").alias("asset_id"),
            "coin.item.name",
            "coin.item.symbol",
            parse_integer("coin.item.market_cap_rank")
            .try_cast("int")
            .alias("market_cap_rank"),
        )
    )


def _valid_millis(millis: Column) -> Column:
    """Replace epoch milliseconds outside the years 1 to 9999 with null to prevent overflow."""
    return F.when(millis.between(*_VALID_MILLIS_RANGE), millis)
