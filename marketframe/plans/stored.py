"""Backfill incremental tables from landed data in batches, and read them back.

Tables are stored in `folder`, which defaults to a new directory under `spark.checkpoint.dir`.
Rerunning a query on the same directory is idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.times import from_epoch, time_literal
from marketframe.incremental.bars import ThresholdBars
from marketframe.incremental.job import split_by_date
from marketframe.incremental.prices import PriceTable, ReturnsTable
from marketframe.incremental.trades import TradeLog
from marketframe.operators.bars import DOLLAR
from marketframe.sources.landed import PRICES, TRADES
from marketframe.workspace import new_work_folder


def trades_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Validate, cast and deduplicate trades, store them by day, and quarantine malformed records."""
    job = TradeLog(spark, folder or new_work_folder(spark, "trades"))
    job.apply(TRADES.read(spark, data_dir))
    return job.read()


def price_store_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert monthly download batches into a price table, with revisions overwriting older values.

    The oldest batch is replayed at the end to simulate a retried upload.
    """
    job = PriceTable(spark, folder or new_work_folder(spark, "prices"))
    monthly_batches = split_by_date(
        PRICES.read(spark, data_dir), F.last_day("fetched_at")
    )
    for batch in monthly_batches + monthly_batches[:1]:
        job.apply(batch)
    return job.read()


def returns_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    update_from: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Build a returns table from prices fetched before `update_from`, then apply later revisions and new rows."""
    job = ReturnsTable(spark, folder or new_work_folder(spark, "returns"))
    prices = PRICES.read(spark, data_dir)
    is_update = F.col("fetched_at") >= time_literal(update_from)
    job.apply(prices.filter(~is_update))
    job.apply(prices.filter(is_update))
    return job.read()


def dollar_bars_incremental(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Build dollar bars incrementally in daily batches, each resuming from the previous batch's stored state."""
    job = ThresholdBars(
        spark, folder or new_work_folder(spark, "dollar-bars"), [DOLLAR]
    )
    for batch in split_by_date(TRADES.read(spark, data_dir), from_epoch("time_ms")):
        job.apply(batch)
    return job.read().drop("bar_type")
