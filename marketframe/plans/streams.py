"""Stream a landed table through an incremental job and return the job's final output.

Each job stores its tables and checkpoint in `folder`, which defaults to a new directory under
`spark.checkpoint.dir`. To run a job continuously on a live folder, see
`marketframe.streaming.files.start_file_stream`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.times import DAY, MINUTE
from marketframe.incremental.bars import ThresholdBars, TimeBars
from marketframe.incremental.job import IncrementalJob
from marketframe.incremental.quotes import ConvertedQuotes, SpotPrices
from marketframe.incremental.responses import DailySeries
from marketframe.incremental.searches import TrendingCoins
from marketframe.incremental.trades import TradeLog
from marketframe.operators.closed_bars import build_late_bars
from marketframe.session import with_shuffle_partitions
from marketframe.sources.downloads import get_valid_rates
from marketframe.sources.landed import FX_RATES, TRADES
from marketframe.streaming.closed_bars import ClosedBars
from marketframe.streaming.files import replay
from marketframe.streaming.watermarked_bars import DELAY, WatermarkedBars
from marketframe.workspace import new_work_folder

STREAM_FROM = datetime(2024, 2, 29, 12)
ROLLUPS = (5 * MINUTE, 30 * MINUTE, DAY)


def stream_trades_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse, deduplicate and store polled trades as they arrive, quarantining malformed records."""
    return _run_stream(
        TradeLog(spark, folder or new_work_folder(spark, "trades")), data_dir
    )


def stream_time_bars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain one-minute bars from a trade stream, updating them when late trades arrive."""
    return _run_stream(
        TimeBars(spark, folder or new_work_folder(spark, "time-bars")), data_dir
    )


def stream_threshold_bars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain tick, volume and dollar bars from an out-of-order trade stream."""
    return _run_stream(
        ThresholdBars(spark, folder or new_work_folder(spark, "threshold-bars")),
        data_dir,
    )


def stream_closed_bars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Emit time, tick, volume and dollar bars once on close, plus a separate bar for each late trade."""
    job = ClosedBars(spark, folder or new_work_folder(spark, "closed-bars"))
    job.backfill(data_dir)
    return job.read().union(build_late_bars(job.late_trades()))


def warm_started_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    stream_from: datetime = STREAM_FROM,
) -> DataFrame:
    """Compute the output of `stream_closed_bars`, bootstrapping the stream's state from a batch backfill."""
    job = ClosedBars(spark, folder or new_work_folder(spark, "warm-bars"))
    job.warm_backfill(data_dir, stream_from)
    return job.read().union(build_late_bars(job.late_trades()))


def rescaled_closed_bars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute the output of `stream_closed_bars`, migrating state to twice as many partitions mid-stream."""
    folder = folder or new_work_folder(spark, "rescaled-bars")
    mean_id = (
        TRADES.read(spark, data_dir)
        .agg(F.avg(F.col("trade_id").cast("decimal(19,0)")))
        .first()[0]
    )
    is_before_rescale = F.col("trade_id") <= int(mean_id or 0)
    downscaled_spark = with_shuffle_partitions(
        spark, max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2)
    )
    old_job = ClosedBars(downscaled_spark, f"{folder}/first")
    new_job = ClosedBars(spark, f"{folder}/second")
    if not old_job.is_retired:
        old_job.backfill(data_dir, min_batches=2, where=is_before_rescale)
    new_job.take_over(old_job)
    new_job.backfill(data_dir, min_batches=2, where=~is_before_rescale)
    return new_job.read().union(build_late_bars(new_job.late_trades()))


def stream_open_bars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Read the time, tick, volume and dollar bars that are still open from the streaming state."""
    job = ClosedBars(spark, folder or new_work_folder(spark, "open-bars"))
    job.backfill(data_dir)
    return job.open_bars()


def stream_watermarked_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delay: timedelta = DELAY,
) -> DataFrame:
    """Emit each one-minute bar once, when the global watermark (ten-minute delay by default) passes it."""
    job = WatermarkedBars(
        spark, folder or new_work_folder(spark, "watermarked-bars"), delay=delay
    )
    job.backfill(data_dir)
    return job.read()


def stream_multi_interval_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    rollups: Sequence[timedelta] = ROLLUPS,
) -> DataFrame:
    """Emit 5-minute, 30-minute and daily bars once each, keeping only one-minute bars in streaming state."""
    job = WatermarkedBars(
        spark, folder or new_work_folder(spark, "longer-bars"), rollups=rollups
    )
    job.backfill(data_dir)
    return job.longer_bars()


def stream_spot_prices(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the latest price per coin and currency from the quote stream."""
    return _run_stream(
        SpotPrices(spark, folder or new_work_folder(spark, "spot-prices")), data_dir
    )


def stream_quotes_in_eur(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Convert streaming USD coin quotes to EUR using the stored daily exchange rates."""
    rates = get_valid_rates(FX_RATES.read(spark, data_dir))
    return _run_stream(
        ConvertedQuotes(spark, folder or new_work_folder(spark, "eur-quotes"), rates),
        data_dir,
    )


def stream_trending_assets(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """For each hour, rank the seven most searched coins over the preceding 24 hours."""
    return _run_stream(
        TrendingCoins(spark, folder or new_work_folder(spark, "trending")), data_dir
    )


def stream_daily_series_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert daily stock responses into a price table as they arrive, quarantining failed responses."""
    return _run_stream(
        DailySeries(spark, folder or new_work_folder(spark, "daily-series")), data_dir
    )


def _run_stream(job: IncrementalJob, data_dir: str) -> DataFrame:
    replay(job, data_dir)
    return job.read()
