"""Incrementally update tables from the coin quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.incremental.job import IncrementalJob
from marketframe.operators.coins import QUOTE_RECENCY, get_latest_quotes
from marketframe.operators.currency import convert_currency
from marketframe.sources.feeds import filter_valid_quotes
from marketframe.sources.landed import COIN_QUOTES
from marketframe.storage.store import Extent, Table, Transaction

SPOT_PRICES = Table(
    "spot_prices",
    "asset_id string, currency string, price decimal(18,8), ts timestamp_ntz, seq bigint",
    keys=("asset_id", "currency"),
    bucket_by="asset_id",
)


class SpotPrices(IncrementalJob):
    """Upsert the latest price for each coin and currency. Prices of inactive coins never expire."""

    source = COIN_QUOTES

    def read(self) -> DataFrame:
        return self.store.read(SPOT_PRICES)

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        quotes = filter_valid_quotes(batch)
        extent = Extent.of(quotes, None, SPOT_PRICES.bucket_by)
        txn.put_newer(SPOT_PRICES, get_latest_quotes(quotes), QUOTE_RECENCY, extent)


class ConvertedQuotes(IncrementalJob):
    """Store deduplicated quotes in the `base` currency, with prices converted to `quote` at the daily rate."""

    source = COIN_QUOTES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates: DataFrame,
        base: str = "USD",
        quote: str = "EUR",
    ) -> None:
        super().__init__(spark, folder, {"base": base, "quote": quote})
        self._rates = rates
        self._base = base
        self._quote = quote
        self._table = Table(
            "quotes",
            f"""seq bigint, asset_id string, ts timestamp_ntz, price decimal(18,8),
            {base.lower()}_{quote.lower()} double, price_{quote.lower()} double, date date""",
            keys=("seq",),
            partition="date",
            append_only=True,
        )

    def read(self) -> DataFrame:
        return self.store.read(self._table).drop("date")

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        quotes = filter_valid_quotes(batch).filter(
            F.col("currency") == self._base.lower()
        )
        dated_quotes = quotes.withColumn("date", F.to_date("ts"))
        converted_quotes = convert_currency(
            dated_quotes, self._rates, ["price"], self._base, self._quote
        )
        txn.put_new(self._table, converted_quotes, Extent.of(dated_quotes, "date"))
