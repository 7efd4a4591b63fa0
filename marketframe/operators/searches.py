"""Search interest metrics, computed from searches that matched a coin."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.times import DAY, HOUR, interval_start, time_literal
from marketframe.operators.ranking import top_rows, top_rows_per_key

NUM_TRENDING_COINS = 7

# 2**14 registers give a standard error of 0.8% in a HyperLogLog sketch of at most 8 KB.
_SKETCH_BITS = 14


def _trending_order() -> list[Column]:
    return [F.desc("searches"), F.asc("asset_id")]


def explode_24_hours(start_column: str) -> Column:
    """Explode an hour into 24 rows: that hour and the following 23."""
    offsets = F.sequence(F.lit(0), F.lit(DAY // HOUR - 1))
    return F.explode(
        F.transform(offsets, lambda offset: F.col(start_column) + F.lit(HOUR) * offset)
    )


def get_trending_coins(
    searches: DataFrame, as_of: datetime, n: int = NUM_TRENDING_COINS
) -> DataFrame:
    """Return the `n` coins with the most `searches` in the 24 hours up to and including `as_of`."""
    is_recent = (F.col("ts") > time_literal(as_of - DAY)) & (
        F.col("ts") <= time_literal(as_of)
    )
    counts = (
        searches.filter(is_recent)
        .groupBy("asset_id")
        .agg(F.count("*").alias("searches"))
    )
    return top_rows(counts, _trending_order(), n)


def count_searches_by_hour_start(searches: DataFrame) -> DataFrame:
    """Count `searches` per coin and clock hour; `hour_start` is inclusive."""
    searches_with_hour = searches.withColumn("hour_start", interval_start("ts", HOUR))
    return searches_with_hour.groupBy("asset_id", "hour_start").agg(
        F.count("*").alias("searches")
    )


def count_searches_by_hour_end(searches: DataFrame) -> DataFrame:
    """Count `searches` per coin and clock hour; `hour_end` is inclusive."""
    shifted = searches.withColumn("ts", F.col("ts") - F.lit(timedelta(microseconds=1)))
    hour_end = (F.col("hour_start") + F.lit(HOUR)).alias("hour_end")
    return count_searches_by_hour_start(shifted).select(
        "asset_id", hour_end, "searches"
    )


def rank_trending_by_window(
    hourly_counts: DataFrame, windows: DataFrame, n: int = NUM_TRENDING_COINS
) -> DataFrame:
    """Rank coins over the 24 hours up to each `window_end`, using counts keyed by `hour_end`."""
    counts = (
        hourly_counts.withColumn("window_end", explode_24_hours("hour_end"))
        .join(windows, "window_end", "left_semi")
        .groupBy("window_end", "asset_id")
        .agg(F.sum("searches").alias("searches"))
    )
    return top_rows_per_key(counts, ["window_end"], _trending_order(), n)


def estimate_distinct_coins_searched(searches: DataFrame) -> DataFrame:
    """Estimate the number of distinct coins searched in each hour and in the 24 hours ending with it.

    Searches are aggregated into one sketch per hour. Only the sketches are replicated across windows.
    """
    hourly_sketches = (
        searches.withColumn("hour", interval_start("ts", HOUR)).groupBy("hour")
        # Hash the ids because HLL sketches ignore empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("asset_id"), _SKETCH_BITS).alias("sketch"))
    )
    hourly_estimate = F.when(
        F.col("hour") == F.col("hour_start"), F.hll_sketch_estimate("sketch")
    )
    return (
        hourly_sketches.withColumn("hour_start", explode_24_hours("hour"))
        .groupBy("hour_start")
        .agg(
            F.max(hourly_estimate).alias("assets_hour"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("assets_24h"),
        )
        .filter(F.col("assets_hour").isNotNull())
    )
