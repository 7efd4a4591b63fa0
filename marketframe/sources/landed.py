"""Raw landing tables and their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketframe.functions.columns import is_allowed


class SchemaError(ValueError):
    """Raised when a declared column is missing from a landed table or has the wrong type."""


@dataclass(frozen=True)
class LandedTable:
    """A Parquet file or directory named `<name>.parquet` inside a data directory.

    `instrument` is the column that identifies a row's stock, coin or pair, if the table has one.
    """

    name: str
    schema: str
    instrument: str = "symbol"

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        instruments: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table with its declared schema, optionally filtered to `instruments`."""
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return (
            df
            if instruments is None
            else df.filter(is_allowed(self.instrument, instruments))
        )

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the total size of the table's files in bytes."""
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path(data_dir))
        )
        return files.groupBy().sum("length").first()[0] or 0

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise `SchemaError` on a schema mismatch, since a scan silently reads missing columns as null."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.read(spark, data_dir).dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")


TRADES = LandedTable(
    "trades",
    """symbol string, trade_id bigint, time_ms bigint, price string, qty string, quote_qty string,
    is_buyer_maker boolean, is_best_match boolean""",
)
PRICES = LandedTable(
    "prices",
    """symbol string, date date, open double, high double, low double, close double,
    adj_close double, volume bigint, fetched_at timestamp_ntz""",
)
CPI = LandedTable(
    "cpi",
    """series_id string, date date, year int, period_type string, value double,
    fetched_at timestamp_ntz""",
)
FX_RATES = LandedTable(
    "fx_rates",
    "base string, quote string, date date, rate double, fetched_at timestamp_ntz",
)
PROFILES = LandedTable(
    "profiles", "symbol string, fetched_at timestamp_ntz, attributes map<string,string>"
)
COMPANY_EVENTS = LandedTable(
    "company_events",
    "symbol string, date date, kind string, value double, fetched_at timestamp_ntz",
)
FUNDAMENTALS = LandedTable(
    "fundamentals",
    """symbol string, period_end date, freq string, item string, value decimal(20,2),
    fetched_at timestamp_ntz""",
)
ASSETS = LandedTable(
    "assets",
    "asset_id string, symbol string, name string, sector string, supply bigint",
    "asset_id",
)
COIN_QUOTES = LandedTable(
    "coin_quotes",
    """seq bigint, asset_id string, currency string, ts timestamp_ntz, price decimal(18,8),
    quote_qty decimal(18,8)""",
    "asset_id",
)
COIN_SEARCHES = LandedTable(
    "coin_searches", "search_id bigint, asset_id string, ts timestamp_ntz", "asset_id"
)
EXCHANGES = LandedTable("exchanges", "exchange_id bigint, name string, volume double")
PAYLOADS = LandedTable(
    "payloads",
    """payload_id bigint, dataset string, params map<string,string>, fetched_at timestamp_ntz,
    body string""",
    "params.symbol",
)
