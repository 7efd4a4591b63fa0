"""Incrementally update stored prices and returns as downloads and revisions arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.incremental.job import IncrementalJob
from marketframe.operators.returns import with_returns
from marketframe.operators.revisions import latest_per_key
from marketframe.operators.series import STOCK_DAYS, Series
from marketframe.sources.downloads import current_prices
from marketframe.sources.landed import PRICES
from marketframe.storage.store import Extent, Table, Transaction
from marketframe.workspace import truncate_lineage

STORED_PRICES = Table(
    "prices", f"{PRICES.schema}, year int", keys=("symbol", "date"), partition="year"
)
RETURNS = Table(
    "returns",
    """symbol string, date date, adj_close double, simple_rtn double, log_rtn double,
    fetched_at timestamp_ntz, year int""",
    keys=("symbol", "date"),
    partition="year",
)
# Tracks the stored years for each stock and whether each year has a non-null price.
STOCK_YEARS = Table(
    "stock_years", "symbol string, year int, priced boolean", keys=("symbol", "year")
)


class PriceTable(IncrementalJob):
    """The latest prices per stock and date. An upsert replaces a stored row only with a newer download."""

    source = PRICES

    def read(self) -> DataFrame:
        return self.store.read(STORED_PRICES).drop("year")

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        prices = current_prices(batch).withColumn("year", F.year("date"))
        txn.put_newer(
            STORED_PRICES, prices, ["fetched_at"], Extent.of(batch, F.year("date"))
        )


class ReturnsTable(IncrementalJob):
    """Daily simple and log returns.

    A return depends on the rows back to the previous non-null price, so a price change affects the
    rows up to the next non-null price. Only the year partitions containing those rows are read, and
    only the affected rows are written.
    """

    source = PRICES

    def read(self) -> DataFrame:
        return self.store.read(RETURNS).drop("fetched_at", "year")

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        columns = [
            "symbol",
            "date",
            "adj_close",
            "fetched_at",
            F.year("date").alias("year"),
        ]
        incoming = current_prices(batch).select(*columns)
        extent = Extent.of(batch, F.year("date"))
        changed = truncate_lineage(
            txn.newer_rows(RETURNS, incoming, ["fetched_at"], extent)
        )

        years = _get_years_to_recompute(txn.read(STOCK_YEARS), changed)
        stored = txn.read_for(RETURNS, years).join(
            years, ["symbol", "year"], "left_semi"
        )
        combined = (
            stored.select(*changed.columns, F.lit(False).alias("changed"))
            .union(changed.withColumn("changed", F.lit(True)))
            .repartition("symbol")
        )
        prices = latest_per_key(combined, RETURNS.keys)

        txn.put(RETURNS, _filter_affected_returns(with_returns(prices)))
        stock_years = prices.groupBy("symbol", "year").agg(
            (F.count("adj_close") > 0).alias("priced")
        )
        txn.put(STOCK_YEARS, stock_years)


def _get_years_to_recompute(stored_years: DataFrame, changed: DataFrame) -> DataFrame:
    """Return each stock's changed years, extended in both directions to the nearest year with a non-null price."""
    series = Series(("symbol",), "year")
    changed_years = changed.select(
        "symbol", "year", F.lit(True).alias("touched")
    ).distinct()
    # A change propagates through years without a price, up to and including the first year that has one.
    propagates = F.when(F.col("touched"), True).when(F.col("priced"), False)
    is_needed = F.col("touched")
    for direction in (series, series.reversed()):
        preceding_window = direction.window().rowsBetween(Window.unboundedPreceding, -1)
        is_needed |= F.last(propagates, ignorenulls=True).over(preceding_window)
    years = stored_years.join(changed_years, ["symbol", "year"], "full")
    return (
        years.withColumn("needed", is_needed).filter("needed").select("symbol", "year")
    )


def _filter_affected_returns(returns: DataFrame) -> DataFrame:
    """Keep rows with a change between the previous non-null price and the current row, inclusive."""
    cumulative_window = STOCK_DAYS.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = STOCK_DAYS.window().rowsBetween(Window.unboundedPreceding, -1)
    last_change_date = F.max(F.when(F.col("changed"), F.col("date"))).over(
        cumulative_window
    )
    previous_price_date = F.max(
        F.when(F.col("adj_close").isNotNull(), F.col("date"))
    ).over(preceding_window)
    is_affected = last_change_date >= F.coalesce(previous_price_date, last_change_date)
    return returns.withColumn("affected", is_affected).filter("affected")
