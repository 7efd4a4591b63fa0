"""Deduplicate and store polled trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.times import from_epoch
from marketframe.incremental.job import IncrementalJob
from marketframe.sources.landed import TRADES
from marketframe.sources.trades import parse_trades, get_rejected_trades
from marketframe.storage.store import Extent, Table, Transaction

STORED_TRADES = Table(
    "trades",
    """symbol string, trade_id bigint, trade_date date, ts timestamp_ntz, price decimal(18,8),
    qty decimal(18,8), quote_qty decimal(18,8)""",
    keys=("symbol", "trade_id"),
    partition="trade_date",
    append_only=True,
    bucket_by="symbol",
)
QUARANTINE = Table(
    "quarantine",
    """symbol string, trade_id bigint, trade_date date, time_ms bigint, price string, qty string,
    quote_qty string, reason string""",
    keys=("symbol", "trade_id"),
    partition="trade_date",
    append_only=True,
    bucket_by="symbol",
)


def get_trade_extent(batch: DataFrame) -> Extent:
    """Return the dates and symbols covered by a batch of raw trades.

    A duplicate is an exact copy, so it has the same date as the original. Deduplication only needs
    to scan these date partitions, no matter how late the duplicate arrives.
    """
    return Extent.of(batch, _trade_date(), "symbol")


def store_new_trades(txn: Transaction, batch: DataFrame, extent: Extent) -> DataFrame:
    """Insert and return the batch's valid trades that are not already stored."""
    trades = parse_trades(batch).withColumn("trade_date", F.to_date("ts"))
    return txn.put_new(STORED_TRADES, trades, extent)


def _trade_date() -> Column:
    return F.to_date(from_epoch("time_ms"))


class TradeLog(IncrementalJob):
    """Store parsed trades partitioned by date and quarantine malformed ones."""

    source = TRADES

    def read(self) -> DataFrame:
        return self.store.read(STORED_TRADES)

    def quarantined(self) -> DataFrame:
        """Return the trades that failed to parse, with their raw values and rejection reason."""
        return self.store.read(QUARANTINE)

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        extent = get_trade_extent(batch)
        store_new_trades(txn, batch, extent)
        txn.put_new(
            QUARANTINE,
            get_rejected_trades(batch).withColumn("trade_date", _trade_date()),
            extent,
        )
