"""Incrementally update hourly rankings of the most searched coins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.incremental.job import IncrementalJob
from marketframe.operators.searches import (
    NUM_TRENDING_COINS,
    explode_24_hours,
    count_searches_by_hour_end,
    rank_trending_by_window,
)
from marketframe.sources.feeds import filter_successful_searches
from marketframe.sources.landed import COIN_SEARCHES
from marketframe.storage.store import Extent, Table, Transaction

SEARCHES = Table(
    "searches",
    f"{COIN_SEARCHES.schema}, date date",
    keys=("search_id",),
    partition="date",
    append_only=True,
)
# Each batch appends partial counts; sum them by coin and hour to get the totals.
HOURLY_COUNTS = Table(
    "hourly_counts",
    "asset_id string, hour_end timestamp_ntz, searches bigint, date date",
    keys=("asset_id", "hour_end"),
    partition="date",
    append_only=True,
)
RANKINGS = Table(
    "rankings",
    "window_end timestamp_ntz, rank int, asset_id string, searches bigint, date date",
    keys=("window_end", "rank"),
    partition="date",
)


class TrendingCoins(IncrementalJob):
    """Rank the `n` most searched coins over a 24-hour window that slides hourly.

    Each batch uses the hourly counts to recompute only the windows that contain its new searches.
    """

    source = COIN_SEARCHES

    def __init__(
        self, spark: SparkSession, folder: str, n: int = NUM_TRENDING_COINS
    ) -> None:
        super().__init__(spark, folder, {"n": n})
        self._n = n

    def read(self) -> DataFrame:
        return self.store.read(RANKINGS).drop("date")

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        searches = filter_successful_searches(batch).withColumn("date", F.to_date("ts"))
        extent = Extent.of(searches, "date")
        counts = count_searches_by_hour_end(txn.put_new(SEARCHES, searches, extent))
        new_counts = txn.put(
            HOURLY_COUNTS, counts.withColumn("date", F.to_date("hour_end")), extent
        )

        affected_hours = new_counts.select("hour_end", "date").distinct()
        # At most 24 rows per calendar hour, which bounds the broadcast size.
        windows = F.broadcast(
            affected_hours.select(explode_24_hours("hour_end").alias("window_end"))
        )
        dates_to_read = F.explode(
            F.sequence(F.date_sub("date", 1), F.date_add("date", 1))
        )
        stored_counts = txn.read_for(
            HOURLY_COUNTS, affected_hours.select(dates_to_read.alias("date"))
        )

        # Counts only increase, so a window never has fewer ranks than before and no deletes are needed.
        rankings = rank_trending_by_window(
            stored_counts.union(new_counts), windows, self._n
        )
        txn.put(RANKINGS, rankings.withColumn("date", F.to_date("window_end")), extent)
