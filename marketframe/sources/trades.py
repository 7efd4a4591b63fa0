"""Validate and parse polled trades.

Polls overlap, so a trade can be ingested many times, always as an exact duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import AMOUNT, are_amounts
from marketframe.functions.times import from_epoch

AMOUNT_COLUMNS = ("price", "qty", "quote_qty")
TYPED_TRADE_SCHEMA = """symbol string, trade_id bigint, ts timestamp_ntz, price decimal(18,8), qty decimal(18,8),
    quote_qty decimal(18,8)"""


def has_valid_amounts() -> Column:
    """Return whether price, quantity and quote quantity are all valid amounts."""
    return are_amounts(*AMOUNT_COLUMNS)


def typed_columns() -> list[Column]:
    """Return the column expressions that convert a valid raw trade to the typed schema."""
    amounts = [F.col(name).try_cast(AMOUNT).alias(name) for name in AMOUNT_COLUMNS]
    return [
        F.col("symbol"),
        F.col("trade_id"),
        from_epoch("time_ms").alias("ts"),
        *amounts,
    ]


def parse_trades(raw_df: DataFrame) -> DataFrame:
    """Return the valid trades with UTC timestamp `ts`, decimal amounts and no flags. Duplicates are kept."""
    return raw_df.filter(has_valid_amounts()).select(*typed_columns())


def valid_trades(raw_df: DataFrame) -> DataFrame:
    """Return the valid trades, deduplicated."""
    return parse_trades(raw_df).distinct()


def get_rejected_trades(raw_df: DataFrame) -> DataFrame:
    """Return the rejected trades with their raw values and a `reason` listing each missing or invalid amount."""
    reasons = [
        F.when(F.col(name).isNull(), f"missing {name}").when(
            ~are_amounts(name), f"unreadable {name}"
        )
        for name in AMOUNT_COLUMNS
    ]
    return (
        raw_df.filter(~F.coalesce(has_valid_amounts(), F.lit(False)))
        .select("symbol", "trade_id", "time_ms", *AMOUNT_COLUMNS)
        .withColumn("reason", F.concat_ws(", ", *reasons))
    )
