"""Incrementally update a price table from raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.incremental.job import IncrementalJob
from marketframe.sources.json_responses import daily_stock_bars, daily_stock_failures
from marketframe.sources.landed import PAYLOADS
from marketframe.sources.responses import RESPONSE_RECENCY
from marketframe.storage.store import Extent, Table, Transaction
from marketframe.workspace import truncate_lineage

DAILY_SERIES = Table(
    "daily_series",
    """symbol string, date date, open double, high double, low double, close double, volume double,
    payload_id bigint, fetched_at timestamp_ntz, year int""",
    keys=("symbol", "date"),
    partition="year",
)
REJECTS = Table(
    "rejects",
    f"{PAYLOADS.schema}, reason string, message string, year int",
    keys=("payload_id",),
    partition="year",
    append_only=True,
)


class DailySeries(IncrementalJob):
    """Upsert daily stock bars from the latest responses and write failed responses to a rejects table."""

    source = PAYLOADS

    def read(self) -> DataFrame:
        return self.store.read(DAILY_SERIES).drop("fetched_at", "year")

    def rejected(self) -> DataFrame:
        """Return the responses that contained no series, with their request, body and rejection reason."""
        return self.store.read(REJECTS).drop("year")

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        # Materialize both DataFrames: each is read several times below, and parsing is expensive.
        bars = truncate_lineage(
            daily_stock_bars(batch).withColumn("year", F.year("date"))
        )
        failures = truncate_lineage(
            daily_stock_failures(batch).withColumn("year", F.year("fetched_at"))
        )
        txn.put_newer(DAILY_SERIES, bars, RESPONSE_RECENCY, Extent.of(bars, "year"))
        txn.put_new(REJECTS, failures, Extent.of(failures, "year"))
