"""Bucketed trade and price tables, optimized for repeated reads.

Duplicates and revisions are appended as they arrive and resolved at read time without a shuffle.
Appending a batch twice, or retrying after an interruption, therefore does not change any results.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import is_allowed, in_date_range
from marketframe.functions.times import DAY
from marketframe.operators.series import SYMBOL_TRADES
from marketframe.sources.downloads import current_prices
from marketframe.sources.landed import PRICES, TRADES
from marketframe.sources.trades import TYPED_TRADE_SCHEMA, parse_trades
from marketframe.storage.bucketed import BucketedTable, TableLayout

# Variant of `SYMBOL_TRADES` for trades with a precomputed block column.
BUCKETED_TRADES = replace(SYMBOL_TRADES, block="id_block")

_TRADE_LAYOUT = TableLayout(
    "trades",
    f"{TYPED_TRADE_SCHEMA}, id_block bigint, trade_date date",
    partition="trade_date",
    bucket_by=("symbol", "id_block"),
    sort_by=("symbol", "trade_id"),
)
_PRICE_LAYOUT = TableLayout(
    "prices",
    f"{PRICES.schema}, year int",
    partition="year",
    bucket_by=("symbol",),
    sort_by=("symbol", "date"),
)


class BucketedTrades(BucketedTable):
    """Typed trades, partitioned by day and bucketed by symbol and trade ID block.

    This spreads high-volume symbols across all buckets while co-locating duplicate and adjacent trades.
    """

    source = TRADES

    def __init__(self, spark: SparkSession, folder: str, buckets: int) -> None:
        super().__init__(spark, _TRADE_LAYOUT, folder, buckets)

    def land(self, raw_df: DataFrame) -> None:
        """Parse raw trades and append the valid ones."""
        trades = parse_trades(raw_df)
        self.append(
            trades.withColumns(
                {
                    "id_block": SYMBOL_TRADES.block_of(trades),
                    "trade_date": F.to_date("ts"),
                }
            )
        )

    def current(
        self,
        symbols: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return deduplicated trades in [`start`, `end`), for use with the `BUCKETED_TRADES` series."""
        filtered_df = self.read().filter(
            is_allowed("symbol", symbols) & in_date_range("trade_date", start, end)
        )
        return filtered_df.drop("trade_date").distinct()


class BucketedPrices(BucketedTable):
    """All price downloads, partitioned by year and bucketed by symbol. Daily granularity limits skew."""

    source = PRICES

    def __init__(self, spark: SparkSession, folder: str, buckets: int) -> None:
        super().__init__(spark, _PRICE_LAYOUT, folder, buckets)

    def land(self, raw_df: DataFrame) -> None:
        """Append a batch of price downloads."""
        self.append(raw_df.withColumn("year", F.year("date")))

    def current(
        self,
        symbols: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return the latest download per symbol and date in [`start`, `end`)."""
        year_filter = F.col("year").between(
            (start or date.min).year, ((end or date.max) - DAY).year
        )
        return current_prices(
            self.read().filter(year_filter) if start or end else self.read(),
            symbols,
            start,
            end,
        )
