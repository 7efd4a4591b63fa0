"""Compute from stored trades the closed bars that an append-only consumer would have received."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import sum_amounts
from marketframe.functions.times import MILLISECOND, MINUTE, to_epoch
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    BarRule,
    to_partial_bars,
    finalize_bars,
    merge_partial_bars,
    with_bar_types,
)
from marketframe.operators.joins import salted_join
from marketframe.operators.series import SYMBOL_TRADES, RunningMax, accumulate
from marketframe.workspace import truncate_lineage

TIME, LATE = "time", "late"
BAR_LABELS = ("symbol", "bar_type", "bar_id", "ts")
GRACE_PERIOD = timedelta(seconds=10)
THRESHOLD_RULES = (TICK, VOLUME, DOLLAR)


@dataclass(frozen=True)
class ClosingRules:
    """Conditions for closing a symbol's bars as its trades are processed in trade id order.

    A time interval of `length` closes on the first trade that is at least `grace` past its end. A
    trade whose interval has closed is late and is excluded from the regular bars. A threshold bar
    from `rules` closes when a trade is assigned to a later bar.
    """

    length: timedelta = MINUTE
    grace: timedelta = GRACE_PERIOD
    rules: tuple[BarRule, ...] = THRESHOLD_RULES

    def __post_init__(self) -> None:
        if self.length_ms < 1 or self.grace_ms < 0:
            raise ValueError(
                "length must be a millisecond or more, and grace must not be negative"
            )

    @property
    def length_ms(self) -> int:
        return self.length // MILLISECOND

    @property
    def grace_ms(self) -> int:
        return self.grace // MILLISECOND

    def closing_ms(self, ts_col: str) -> Column:
        """Return the end of the interval containing `ts_col` plus the grace period, in epoch milliseconds."""
        return (
            to_epoch(ts_col)
            - F.pmod(to_epoch(ts_col), F.lit(self.length_ms))
            + self.length_ms
            + self.grace_ms
        )


def build_closed_bars(
    trades: DataFrame, closing_rules: ClosingRules = ClosingRules()
) -> DataFrame:
    """Build the closed bars of all types, plus one bar per late trade. No single task processes a whole symbol."""
    flagged_trades = with_lateness(trades, closing_rules)
    closed_bars = build_partial_bars_with_status(flagged_trades, closing_rules).filter(
        "is_closed"
    )
    return finalize_bars(closed_bars, BAR_LABELS).union(
        build_late_bars(flagged_trades.filter("is_late"))
    )


def with_lateness(trades: DataFrame, closing_rules: ClosingRules) -> DataFrame:
    """Add `latest_ms`, the running maximum event time per symbol, and the `is_late` flag."""
    running_max = accumulate(
        trades, SYMBOL_TRADES, {"latest_ms": RunningMax(to_epoch("ts"))}
    )
    return truncate_lineage(
        running_max.withColumn(
            "is_late", F.col("latest_ms") >= closing_rules.closing_ms("ts")
        )
    )


def build_partial_bars_with_status(
    flagged_trades: DataFrame, closing_rules: ClosingRules
) -> DataFrame:
    """Aggregate the on-time trades from `with_lateness` into partial bars with traded `value` and `is_closed`."""
    on_time_trades = flagged_trades.filter("NOT is_late").drop("latest_ms", "is_late")
    single_trade_bars = to_partial_bars(
        with_bar_types(on_time_trades, closing_rules.length, closing_rules.rules)
    )
    traded_value = sum_amounts("quote_qty").alias("value")
    partial_bars = truncate_lineage(
        merge_partial_bars(
            single_trade_bars, ["symbol", "bar_type", "bar_id"], traded_value
        )
    )
    high_watermarks = (
        partial_bars.groupBy("symbol", "bar_type")
        .agg(F.max("bar_id").alias("last_bar"))
        .join(
            flagged_trades.groupBy("symbol").agg(F.max("latest_ms").alias("latest_ms")),
            "symbol",
        )
    )
    is_closed = F.when(
        F.col("bar_type") == TIME, F.col("latest_ms") >= closing_rules.closing_ms("ts")
    ).otherwise(F.col("bar_id") < F.col("last_bar"))
    joined = salted_join(
        partial_bars, high_watermarks, ["symbol", "bar_type"], F.col("bar_id")
    )
    return joined.select(*partial_bars.columns, is_closed.alias("is_closed"))


def build_late_bars(trades: DataFrame, bar_type: str = LATE) -> DataFrame:
    """Convert each trade to a single-trade bar of `bar_type`, using the trade id as `bar_id`."""
    bar_keys = {"bar_type": F.lit(bar_type), "bar_id": F.col("trade_id")}
    return finalize_bars(to_partial_bars(trades).withColumns(bar_keys), BAR_LABELS)
