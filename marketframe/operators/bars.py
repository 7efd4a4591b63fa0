"""Aggregate typed, deduplicated trades into bars.

Intermediate results are *partial bars*: rows that retain their first and last trade id and their
notional value, so that any two merge exactly. A single trade is the smallest partial bar. The same
aggregation therefore builds bars, rolls them up and incrementally updates stored ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketframe.functions.numbers import AMOUNT_TOTAL, truncating_divide
from marketframe.functions.times import (
    MILLISECOND,
    MINUTE,
    from_epoch,
    interval_start,
    to_epoch,
)
from marketframe.operators.resample import fill_series_gaps
from marketframe.operators.series import SYMBOL_TRADES, Series, RunningSum, accumulate

PARTIAL_BAR_SCHEMA = """first_id bigint, last_id bigint, ts timestamp_ntz, open decimal(18,8),
    high decimal(18,8), low decimal(18,8), close decimal(18,8), notional double,
    vol decimal(28,8), cnt bigint"""


@dataclass(frozen=True)
class BarRule:
    """A rule that starts a new bar whenever a symbol's running total crosses a multiple of `size`.

    The total sums the column `amount` and includes the current trade, so the trade that reaches
    a multiple opens the next bar and a large trade can skip bar ids. Without `amount`, each bar
    contains `size` trades.
    """

    name: str
    amount: str | None
    size: int | Decimal

    def __post_init__(self) -> None:
        if self.size <= 0:
            raise ValueError(
                f"the size of {self.name} bars must be positive, got {self.size}"
            )

    def sized(self, size: int | Decimal) -> "BarRule":
        """Return a copy of this rule with the given `size`."""
        return replace(self, size=size)

    def total(self) -> RunningSum:
        """Return the running sum that determines bar boundaries."""
        return (
            RunningSum(F.col(self.amount), AMOUNT_TOTAL)
            if self.amount
            else RunningSum(F.lit(1), LongType())
        )

    def bar_id(self, running_total: Column) -> Column:
        """Compute a trade's bar id from its running total."""
        position = running_total if self.amount else running_total - 1
        if self.size == int(self.size):
            # Truncating to a long first gives the same result and avoids slow decimal division.
            return truncating_divide(position.cast("long"), int(self.size))
        return truncating_divide(position, F.lit(Decimal(str(self.size))))


TICK = BarRule("tick", None, 50)
VOLUME = BarRule("volume", "qty", 1)
DOLLAR = BarRule("dollar", "quote_qty", 50_000)


def to_partial_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial bar, keeping its original columns."""
    price, qty = F.col("price"), F.col("qty")
    return trades.withColumns(
        {
            **dict.fromkeys(["first_id", "last_id"], F.col("trade_id")),
            **dict.fromkeys(["open", "high", "low", "close"], price),
            "notional": price.cast("double") * qty.cast("double"),
            "vol": qty,
            "cnt": F.lit(1).cast("long"),
        }
    )


def merge_partial_bars(
    partial_bars: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial bars grouped by `keys`, also computing any `extra_aggs`."""
    return partial_bars.groupBy(*keys).agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.max_by("ts", "last_id").alias("ts"),
        F.min_by("open", "first_id").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_id").alias("close"),
        F.sum("notional").alias("notional"),
        F.sum("vol").cast(AMOUNT_TOTAL).alias("vol"),
        F.sum("cnt").alias("cnt"),
        *extra_aggs,
    )


def finalize_bars(partial_bars: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Select the output columns of merged bars: `id_cols`, then open, high, low, close, vwap, vol and cnt."""
    vwap = F.try_divide("notional", F.col("vol").cast("double")).alias("vwap")
    return partial_bars.select(
        *id_cols, "open", "high", "low", "close", vwap, "vol", "cnt"
    )


def summarize_bars(
    trades: DataFrame, keys: Sequence[str], closing_time: bool = False
) -> DataFrame:
    """Aggregate trades into one bar per group; `closing_time` adds `ts`, the timestamp of its last trade."""
    return finalize_bars(
        merge_partial_bars(to_partial_bars(trades), keys),
        [*keys, "ts"] if closing_time else keys,
    )


def build_partial_time_bars(trades: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Build one partial bar per symbol and non-empty time interval, keyed by `bar_start`."""
    bucketed = trades.withColumn("bar_start", interval_start("ts", length))
    return merge_partial_bars(to_partial_bars(bucketed), ["symbol", "bar_start"])


def bar_series(length: timedelta) -> Series:
    """Return the per-symbol series of time bars, with as many rows per block as the trade series."""
    return Series(
        ("symbol",), "bar_start", (SYMBOL_TRADES.spans[0] * (length // MILLISECOND),)
    )


def build_time_bars(trades: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Build one bar per symbol and non-empty time interval. The interval start is inclusive."""
    return finalize_bars(
        build_partial_time_bars(trades, length), ["symbol", "bar_start"]
    )


def build_multi_interval_bars(
    trades: DataFrame, lengths: Mapping[str, timedelta]
) -> DataFrame:
    """Build time bars of several named lengths, all rolled up from the shortest in one pass."""
    min_length = min(lengths.values())
    if any(length % min_length for length in lengths.values()):
        raise ValueError("every bar length must be a multiple of the shortest")

    def build_interval(name: str, length: timedelta) -> Column:
        start = F.col("_millis") - F.pmod("_millis", F.lit(length // MILLISECOND))
        return F.struct(
            F.lit(name).alias("bar_interval"), from_epoch(start).alias("bar_start")
        )

    intervals = F.array(
        *(build_interval(name, length) for name, length in lengths.items())
    )
    partial_bars = build_partial_time_bars(trades, min_length).withColumn(
        "_millis", to_epoch("bar_start")
    )
    keys = ["symbol", "bar_interval", "bar_start"]
    exploded = partial_bars.drop("bar_start").select("*", F.inline(intervals))
    return finalize_bars(merge_partial_bars(exploded, keys), keys)


def fill_time_bar_gaps(bars: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Insert the empty intervals between a symbol's bars, and forward-fill the close as `filled_close`."""
    indexed = bars.withColumns(
        {"bar_start": to_epoch("bar_start", length), "filled_close": F.col("close")}
    )
    series = Series(("symbol",), "bar_start", SYMBOL_TRADES.spans[:1])
    fill_values = {"filled_close": F.col("close"), "vol": 0, "cnt": 0}
    filled = fill_series_gaps(indexed, series, fill_values)
    return filled.withColumn("bar_start", from_epoch("bar_start", length))


def build_threshold_bars(
    trades: DataFrame, rule: BarRule, series: Series = SYMBOL_TRADES
) -> DataFrame:
    """Build tick, volume or dollar bars. Trades are never split, and the final incomplete bar is included."""
    running_totals = accumulate(trades, series, {"_total": rule.total()})
    bucketed = running_totals.withColumn("bar_id", rule.bar_id(F.col("_total")))
    return summarize_bars(bucketed, ["symbol", "bar_id"], closing_time=True)


def with_bar_types(
    trades: DataFrame, length: timedelta, rules: Sequence[BarRule]
) -> DataFrame:
    """Explode each trade into one row per `bar_type`, with its `bar_id`. All running totals share one pass.

    The types are `time`, whose bars are numbered from the epoch, and one per rule in `rules`.
    """
    bar_ids = {
        "time": to_epoch(interval_start("ts", length), length),
        **{rule.name: rule.bar_id(F.col(rule.name)) for rule in rules},
    }
    bar_keys = (
        F.struct(F.lit(name).alias("bar_type"), bar_id.alias("bar_id"))
        for name, bar_id in bar_ids.items()
    )
    running_totals = accumulate(
        trades, SYMBOL_TRADES, {rule.name: rule.total() for rule in rules}
    )
    return running_totals.select(*trades.columns, F.inline(F.array(*bar_keys)))


def bars_of_all_types(
    trades: DataFrame,
    length: timedelta = MINUTE,
    rules: Sequence[BarRule] = (TICK, VOLUME, DOLLAR),
) -> DataFrame:
    """Build time bars and the threshold bars of all `rules` as one DataFrame, in one pass over the trades."""
    keys = ["symbol", "bar_type", "bar_id"]
    return finalize_bars(
        merge_partial_bars(
            to_partial_bars(with_bar_types(trades, length, rules)), keys
        ),
        [*keys, "ts"],
    )


def select_bar_type(
    bars: DataFrame, bar_type: str, length: timedelta = MINUTE
) -> DataFrame:
    """Filter `bars_of_all_types` to one type, with the schema of `build_time_bars` or `build_threshold_bars`."""
    filtered = bars.filter(F.col("bar_type") == bar_type).drop("bar_type")
    if bar_type != "time":
        return filtered
    return (
        filtered.withColumn("ts", from_epoch("bar_id", length))
        .drop("bar_id")
        .withColumnRenamed("ts", "bar_start")
    )


def build_calibrated_bars(trades: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Build dollar bars with a per-symbol integer `bar_size` that yields about `bars_per_day` per active day."""
    if bars_per_day <= 0:
        raise ValueError(f"bars_per_day must be positive, got {bars_per_day}")
    daily_turnover = trades.groupBy("symbol", F.to_date("ts")).agg(
        F.sum("quote_qty").alias("value")
    )
    target_bar_count = F.count("*") * bars_per_day
    bar_size = truncating_divide(
        F.ceil(F.sum("value")) + target_bar_count - 1, target_bar_count
    )
    symbol_sizes = daily_turnover.groupBy("symbol").agg(
        F.greatest(bar_size, F.lit(1)).alias("bar_size")
    )

    running_totals = accumulate(
        trades, SYMBOL_TRADES, {"_total": DOLLAR.total()}, per_key=symbol_sizes
    )
    bucketed = running_totals.withColumn(
        "bar_id", truncating_divide("_total", F.col("bar_size"))
    )
    return summarize_bars(bucketed, ["symbol", "bar_id", "bar_size"], closing_time=True)
