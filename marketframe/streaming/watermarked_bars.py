"""Publish time bars exactly once using Spark's event-time windows, without running Python on executors.

All symbols share one watermark, so an idle symbol's bars close as other symbols trade. Deduplication state
and open bars are retained only until the watermark passes their window. Each bar is stored as one partial
bar per block of trade ids, which spreads a hot symbol's window across tasks.

Spark drops rows that arrive behind the watermark. To avoid data loss, trades also take a branch that
bypasses the aggregation, and those behind the watermark are stored as late unless they are duplicates.

Rollups add no state. When the watermark passes the end of a rollup bar, it is merged from the stored partial
bars of the next shorter length, so a daily bar does not keep a day of trades in the state store.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.numbers import floor_divide
from marketframe.functions.times import MILLISECOND, MINUTE, from_epoch, to_epoch
from marketframe.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    to_partial_bars,
    build_time_bars,
    finalize_bars,
    merge_partial_bars,
)
from marketframe.operators.series import SYMBOL_TRADES
from marketframe.sources.landed import TRADES
from marketframe.sources.trades import AMOUNT_COLUMNS, TYPED_TRADE_SCHEMA, parse_trades
from marketframe.streaming.stateful import StatefulStream

DELAY = 10 * MINUTE

_BAR_KEYS = ["symbol", "bar_start"]
_TRADE_KEYS = ["symbol", "trade_id"]
_TRADE_COLUMNS = [*_TRADE_KEYS, "ts", *AMOUNT_COLUMNS]
_PARTS_SCHEMA = f"symbol string, bar_start timestamp_ntz, {PARTIAL_BAR_SCHEMA}"


class WatermarkedBars(StatefulStream):
    """Streams time bars of `length` that close once any symbol has a trade `delay` past their end.

    Every parsable trade appears exactly once in a published bar, an open bar or the late trades. A
    far-future timestamp would close all earlier bars and make every subsequent trade late. If `max_ahead`
    is set, trades more than that far ahead of processing time are quarantined as premature instead.

    `rollups` lists additional bar lengths, each a multiple of the next shorter one. Rollup bars are also
    published exactly once, and contain exactly the trades of the base bars they cover.
    """

    source = TRADES
    arrival_order = "time_ms"
    tables = {
        "bars": """symbol string, bar_start timestamp_ntz, open decimal(18,8), high decimal(18,8), low decimal(18,8),
            close decimal(18,8), vwap double, vol decimal(28,8), cnt bigint""",
        "longer_bars": """symbol string, bar_start timestamp_ntz, bar_end timestamp_ntz, open decimal(18,8),
            high decimal(18,8), low decimal(18,8), close decimal(18,8), vwap double, vol decimal(28,8), cnt bigint""",
        "late_trades": TYPED_TRADE_SCHEMA,
        "premature_trades": TYPED_TRADE_SCHEMA,
        "counted_trades": "symbol string, trade_id bigint, end_ms bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = MINUTE,
        delay: timedelta = DELAY,
        max_ahead: timedelta | None = None,
        rollups: Sequence[timedelta] = (),
    ) -> None:
        self.length_ms = length // MILLISECOND
        self.delay_ms = delay // MILLISECOND
        self.max_ahead = max_ahead
        self.rollups_ms = sorted(rollup // MILLISECOND for rollup in rollups)
        if any(
            longer <= shorter or longer % shorter
            for shorter, longer in self._rollup_steps()
        ):
            raise ValueError(
                "every bar length must be a larger multiple of the next shorter one"
            )
        self.tables = self.tables | {
            _parts_table_name(shorter): _PARTS_SCHEMA
            for shorter, _ in self._rollup_steps()
        }
        rollup_settings = {"rollups_ms": self.rollups_ms} if rollups else {}
        super().__init__(
            spark, folder, {"length": length, "delay": delay, **rollup_settings}
        )

    def read(self) -> DataFrame:
        """Return the closed bars."""
        return self._read("bars")

    def longer_bars(self) -> DataFrame:
        """Return the closed rollup bars, each covering `bar_start` (inclusive) to `bar_end` (exclusive)."""
        return self._read("longer_bars")

    def late_trades(self) -> DataFrame:
        """Return the deduplicated trades that first arrived after their window had closed."""
        return self._read("late_trades")

    def premature_trades(self) -> DataFrame:
        """Return the quarantined future-dated trades. A trade redelivered within `max_ahead` is processed normally."""
        return self._read("premature_trades").distinct()

    def open_trades(self) -> DataFrame:
        """Return the trades in open bars as of the last committed batch. Safe to call while the query is running."""
        state_df = self._stored_state("dedupe")
        return (
            self._empty(TYPED_TRADE_SCHEMA)
            if state_df is None
            else state_df.select("key.*").select(_TRADE_COLUMNS)
        )

    def ledger(self) -> DataFrame:
        """Return closed bars, open bars and bars built from late trades, labeled by `status` for reconciliation.

        Once the query has stopped, their counts and volumes sum to those of all parsable trades, excluding
        premature ones.
        """
        length = self.length_ms * MILLISECOND
        by_status = {
            "closed": self.read(),
            "open": build_time_bars(self.open_trades(), length),
            "late": build_time_bars(self.late_trades(), length),
        }
        return reduce(
            DataFrame.union,
            (
                bars.withColumn("status", F.lit(status))
                for status, bars in by_status.items()
            ),
        )

    def _transform(self, source_df: DataFrame) -> DataFrame:
        trades = parse_trades(source_df).withColumn(
            "event_time", F.timestamp_millis(to_epoch("ts"))
        )
        trades = trades.withColumn("is_premature", self._is_premature())
        valid = trades.filter("NOT is_premature").drop("is_premature")
        window = F.window("event_time", f"{self.length_ms} milliseconds")
        # Use the window as the only event-time column, so deduplication and aggregation agree on what is late.
        windowed = valid.withWatermark(
            "event_time", f"{self.delay_ms} milliseconds"
        ).withColumn("window", window)
        # Duplicates are exact copies, and keying on all columns lets `open_trades` read them from the state store.
        deduped = windowed.drop("event_time").dropDuplicates()
        partial_bars = merge_partial_bars(
            to_partial_bars(
                deduped.withColumn("block", SYMBOL_TRADES.block_of(deduped))
            ),
            ["window", "symbol", "block"],
            F.collect_list("trade_id").alias("trade_ids"),
        )
        partial_bars, incoming = (
            df.withColumn("end_ms", F.unix_millis("window.end")).drop(
                "window", "event_time"
            )
            for df in (partial_bars, trades.withColumn("window", window))
        )
        return partial_bars.unionByName(incoming, allowMissingColumns=True)

    def _is_premature(self) -> Column:
        """Flag trades over `max_ahead` past the checkpointed batch timestamp, so retries are deterministic."""
        return (
            F.lit(False)
            if self.max_ahead is None
            else F.col("event_time") > F.current_timestamp() + self.max_ahead
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_bars = batch_df.filter(F.col("trade_id").isNull())
        incoming = batch_df.filter("NOT is_premature")
        if self.max_ahead is not None:
            self._append(
                "premature_trades",
                batch_df.filter("is_premature").select(_TRADE_COLUMNS),
                batch_id,
            )
        with_bar_start = partial_bars.withColumn(
            "bar_start", from_epoch(F.col("end_ms") - self.length_ms)
        )
        closed = merge_partial_bars(with_bar_start, _BAR_KEYS)
        self._append("bars", finalize_bars(closed, _BAR_KEYS), batch_id)
        if self.rollups_ms:
            self._append("longer_bars", self._roll_up(closed, batch_id), batch_id)
        counted = partial_bars.select(
            "symbol", F.explode("trade_ids").alias("trade_id"), "end_ms"
        )
        self._append("counted_trades", counted, batch_id)

        # A batch still accepts trades for the windows it closes, but not for windows closed by earlier batches.
        is_late = F.col("end_ms") <= self._watermark(batch_id - 1)
        late_end = F.when(is_late, F.col("end_ms"))
        latest_ms, first_end, last_end = incoming.agg(
            F.max(to_epoch("ts")), F.min(late_end), F.max(late_end)
        ).first()
        late = incoming.filter(is_late).select(_TRADE_COLUMNS)
        if first_end is not None:
            duplicate_keys = self._known_trades(first_end, last_end, batch_id).join(
                late, _TRADE_KEYS, "left_semi"
            )
            late = late.distinct().join(duplicate_keys, _TRADE_KEYS, "left_anti")
        self._append("late_trades", late, batch_id)

        if not self.folder.exists(watermark_file := _watermark_path(batch_id + 1)):
            self.folder.publish_json(
                watermark_file,
                max(self._watermark(batch_id), (latest_ms or 0) - self.delay_ms),
            )

    def _rollup_steps(self) -> list[tuple[int, int]]:
        return list(pairwise([self.length_ms, *self.rollups_ms]))

    def _roll_up(self, closed: DataFrame, batch_id: int) -> DataFrame:
        """Store the partial bars closed by this batch, and return the rollup bars that close with them."""
        bars, start_ms = [], to_epoch("bar_start")
        for shorter, longer in self._rollup_steps():
            self._append(_parts_table_name(shorter), closed, batch_id)
            start, end = (
                self._watermark(batch) // longer * longer
                for batch in (batch_id - 1, batch_id)
            )
            first_batch = (
                bisect_right(range(batch_id), start, key=self._watermark)
                if start < end
                else batch_id + 1
            )
            partial_bars = self._read(
                _parts_table_name(shorter), range(first_batch, batch_id + 1)
            )
            in_range = partial_bars.filter((start_ms >= start) & (start_ms < end))
            length = longer * MILLISECOND
            rollup_start = from_epoch(floor_divide(start_ms, longer), length)
            closed = merge_partial_bars(
                in_range.withColumn("bar_start", rollup_start), _BAR_KEYS
            )
            bars.append(
                finalize_bars(
                    closed.withColumn("bar_end", F.col("bar_start") + length),
                    [*_BAR_KEYS, "bar_end"],
                )
            )
        return reduce(DataFrame.union, bars)

    def _watermark(self, batch_id: int) -> int:
        """Return a batch's watermark in milliseconds. Windows ending by then are closed once the batch completes.

        Spark derives the watermark from earlier batches, and exposes it only while the query is running.
        """
        return self.folder.read_json(_watermark_path(batch_id)) if batch_id > 0 else 0

    def _known_trades(self, first_end: int, last_end: int, batch_id: int) -> DataFrame:
        """Return trade keys stored by earlier batches for a range of windows, pruning irrelevant batch folders."""
        first, last = (
            bisect_left(range(batch_id), end, key=self._watermark)
            for end in (first_end, last_end)
        )
        counted = self._read("counted_trades", range(first, min(last + 1, batch_id)))
        late = self._read("late_trades", range(first, batch_id)).select(_TRADE_KEYS)
        return (
            counted.filter(F.col("end_ms").between(first_end, last_end))
            .select(_TRADE_KEYS)
            .union(late)
        )


def _parts_table_name(length_ms: int) -> str:
    return f"parts_{length_ms}ms"


def _watermark_path(batch_id: int) -> str:
    return f"_watermarks/{batch_id}.json"
