"""Incrementally update stored bars as trades arrive, in or out of order."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.numbers import AMOUNT_TOTAL
from marketframe.functions.times import DAY, MINUTE
from marketframe.incremental.job import IncrementalJob
from marketframe.incremental.trades import (
    STORED_TRADES,
    store_new_trades,
    get_trade_extent,
)
from marketframe.operators.bars import (
    DOLLAR,
    PARTIAL_BAR_SCHEMA,
    TICK,
    VOLUME,
    BarRule,
    to_partial_bars,
    finalize_bars,
    merge_partial_bars,
    build_partial_time_bars,
)
from marketframe.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from marketframe.operators.revisions import latest_per_key
from marketframe.operators.series import SYMBOL_TRADES, Series, accumulate
from marketframe.sources.landed import TRADES
from marketframe.storage.store import Extent, Table, Transaction
from marketframe.workspace import truncate_lineage

TIME_BARS = Table(
    "bars",
    f"symbol string, bar_start timestamp_ntz, trade_date date, {PARTIAL_BAR_SCHEMA}",
    keys=("symbol", "bar_start"),
    partition="trade_date",
    bucket_by="symbol",
)
# Bars are partitioned by the date of their last trade and store their starting and ending running totals.
THRESHOLD_BARS = Table(
    "bars",
    f"""symbol string, bar_type string, bar_id bigint, trade_date date, {PARTIAL_BAR_SCHEMA},
    total_before decimal(28,8), total_after decimal(28,8)""",
    keys=("symbol", "bar_type", "bar_id", "trade_date"),
    partition="trade_date",
    bucket_by="symbol",
)
# The highest trade id per symbol and day, used to find the partitions that cover an id range.
PROGRESS = Table(
    "progress",
    "symbol string, trade_date date, last_id bigint",
    ("symbol", "trade_date"),
    bucket_by="symbol",
)
# A copy of the latest bar per symbol and bar type, the only bar state needed for in-order trades.
OPEN_BARS = Table(
    "open_bars", THRESHOLD_BARS.schema, ("symbol", "bar_type"), bucket_by="symbol"
)

# Up to this many rows, a single task is faster than shuffling.
_SINGLE_PARTITION_MAX_ROWS = 20_000


class TimeBars(IncrementalJob):
    """Fixed-interval time bars. Each new trade is merged into its bar, however late it arrives."""

    source = TRADES

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = MINUTE
    ) -> None:
        if DAY % length:
            raise ValueError(
                f"stored bars must not span midnight, so {length} has to divide a day"
            )
        super().__init__(spark, folder, {"length": length})
        self._length = length

    def read(self) -> DataFrame:
        return finalize_bars(self.store.read(TIME_BARS), ["symbol", "bar_start"])

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        extent = get_trade_extent(batch)
        partial_bars = build_partial_time_bars(
            store_new_trades(txn, batch, extent), self._length
        )
        stored = txn.read_matching(TIME_BARS, partial_bars, extent)
        combined = stored.unionByName(
            partial_bars.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        changed = merge_partial_bars(
            combined, TIME_BARS.keys, F.max("is_new").alias("is_new")
        ).filter("is_new")
        txn.put(
            TIME_BARS, changed.withColumn("trade_date", F.to_date("bar_start")), extent
        )


class ThresholdBars(IncrementalJob):
    """Tick, volume and dollar bars.

    A new trade shifts all later bars but leaves earlier ones unchanged. Each symbol therefore
    resumes from its *anchor*: the stored bar containing the last trade before its first new trade.
    For in-order trades the anchor is the open bar, and no other history is read for the symbol. A
    late-arriving trade triggers a replay of the symbol's stored trades from the anchor onward.
    """

    source = TRADES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[BarRule] = (TICK, VOLUME, DOLLAR),
    ) -> None:
        sizes = {rule.name: rule.size for rule in rules}
        super().__init__(spark, folder, {**sizes, "resumes_from": OPEN_BARS.name})
        self._rules = rules

    def read(self) -> DataFrame:
        return finalize_bars(
            self.store.read(THRESHOLD_BARS), ["symbol", "bar_type", "bar_id", "ts"]
        )

    def _merge(self, txn: Transaction, batch: DataFrame) -> None:
        extent = get_trade_extent(batch)
        new_trades = _single_partition_if_small(
            store_new_trades(txn, batch, extent), extent
        )
        if not new_trades.inputFiles():
            return
        symbols = new_trades.groupBy("symbol").agg(
            F.min("trade_id").alias("first_new_id")
        )
        open_bars = txn.read(OPEN_BARS, None, extent.buckets).join(symbols, "symbol")
        open_bars = _single_partition_if_small(truncate_lineage(open_bars), extent)

        late_extent = Extent.of(
            open_bars.filter(~_ends_before_new_trades()), None, "symbol"
        )
        if late_extent.rows:
            days = truncate_lineage(
                _get_symbol_days(
                    new_trades, txn.read(PROGRESS, None, late_extent.buckets)
                )
            )
            stored_anchors, shifted = _get_anchor_and_shifted_bars(
                txn, days, len(self._rules)
            )
            bars = open_bars.filter(_ends_before_new_trades()).unionByName(
                stored_anchors
            )
            extended, rebuilt = self._rebuild(
                txn, extent, new_trades, symbols, bars, stored_days=days
            )
            # Nearly all shifted bars change, so compare them with the rebuilt bars by key only.
            written = txn.put(THRESHOLD_BARS, rebuilt, extent)
            stale_bars = shifted.unionByName(extended).join(
                written, list(THRESHOLD_BARS.keys), "left_anti"
            )
            txn.delete(THRESHOLD_BARS, stale_bars, extent)
        else:
            days = _get_symbol_days(new_trades, txn.read(PROGRESS, []))
            extended, rebuilt = self._rebuild(
                txn, extent, new_trades, symbols, open_bars
            )
            written = txn.replace(THRESHOLD_BARS, extended, rebuilt, extent)

        if late_extent.rows or extent.rows > _SINGLE_PARTITION_MAX_ROWS:
            # Ranking by two columns requires a sort, so reduce to each symbol's latest bars first.
            written = latest_per_key(written, OPEN_BARS.keys, ["last_id"])
        candidates = written.withColumn("is_new", F.lit(True)).unionByName(
            open_bars, allowMissingColumns=True
        )
        txn.put(
            OPEN_BARS,
            latest_per_key(candidates, OPEN_BARS.keys, ["last_id", "is_new"]),
            extent,
        )
        progress_updates = days.filter(
            F.col("last_id").isNull() | (F.col("last_new_id") > F.col("last_id"))
        )
        txn.put(
            PROGRESS,
            progress_updates.withColumn("last_id", F.col("last_new_id")),
            extent,
        )

    def _rebuild(
        self,
        txn: Transaction,
        extent: Extent,
        trades: DataFrame,
        symbols: DataFrame,
        bars: DataFrame,
        stored_days: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Rebuild bars starting from the anchors in `bars`.

        Return the anchors that are extended without a replay, and all bars from the anchors onward.
        Stored trades are replayed only if `stored_days` is provided to locate them.
        """
        anchors = _single_partition_if_small(
            truncate_lineage(_collect_anchors(symbols, bars)), extent
        )
        resume_points = anchors.select("symbol", *self._resume_points())
        if stored_days is not None:
            replayed_days = stored_days.join(resume_points, "symbol").filter(
                F.col("last_id") >= F.col("from_id")
            )
            trades = txn.read_for(STORED_TRADES, replayed_days).union(trades)
        if stored_days is None and extent.rows <= _SINGLE_PARTITION_MAX_ROWS:
            series = replace(SYMBOL_TRADES, spans=())
            max_symbols = extent.rows
        else:
            series = SYMBOL_TRADES
            max_symbols = anchors.count()
        trades = lookup_join(
            trades,
            resume_points,
            ["symbol"],
            SYMBOL_TRADES.block_of(trades),
            max_symbols,
        )
        partial_bars = self._number(
            trades.filter(F.col("trade_id") >= F.col("from_id")), series
        )

        extended = anchors.select(F.inline(F.map_values("anchors"))).filter(
            _ends_before_new_trades()
        )
        return extended, _merge_partial_bars(
            partial_bars.unionByName(extended, allowMissingColumns=True)
        )

    def _resume_points(self) -> list[Column]:
        """Return columns for each rule's starting trade id and prior running total, plus the lowest starting id."""
        columns, from_ids = [], [F.col("first_new_id")]
        for rule in self._rules:
            anchor = F.try_element_at("anchors", F.lit(rule.name))
            is_reopened = anchor["last_id"] > F.col("first_new_id")
            from_id = F.when(is_reopened, anchor["first_id"]).otherwise(
                F.col("first_new_id")
            )
            total = F.when(is_reopened, anchor["total_before"]).otherwise(
                anchor["total_after"]
            )
            columns += [
                from_id.alias(f"{rule.name}_from"),
                F.zeroifnull(total).alias(f"{rule.name}_before"),
            ]
            from_ids.append(from_id)
        return [*columns, F.least(*from_ids).alias("from_id")]

    def _number(self, trades: DataFrame, series: Series) -> DataFrame:
        """Return one partial bar per trade and rule that replays it, with its bar id and running totals."""
        totals = {}
        resumed_totals = {}
        bar_assignments = []
        for rule in self._rules:
            is_replayed = F.col("trade_id") >= F.col(f"{rule.name}_from")
            weight = rule.total().value
            total = F.col(rule.name)
            totals[rule.name] = replace(rule.total(), value=F.when(is_replayed, weight))
            resumed_totals[rule.name] = (F.col(f"{rule.name}_before") + total).cast(
                AMOUNT_TOTAL
            )
            bar_assignment = F.struct(
                F.when(is_replayed, rule.name).alias("bar_type"),
                rule.bar_id(total).alias("bar_id"),
                (total - weight).cast(AMOUNT_TOTAL).alias("total_before"),
                total.alias("total_after"),
            )
            bar_assignments.append(bar_assignment)
        partial_bars = to_partial_bars(
            accumulate(trades, series, totals).withColumns(resumed_totals)
        )
        return partial_bars.select("*", F.inline(F.array(*bar_assignments))).dropna(
            subset=["bar_type"]
        )


def _single_partition_if_small(df: DataFrame, extent: Extent) -> DataFrame:
    """Coalesce `df` to one partition if the batch is small. The batch size must bound the size of `df`."""
    return df.coalesce(1) if extent.rows <= _SINGLE_PARTITION_MAX_ROWS else df


def _ends_before_new_trades() -> Column:
    """Check whether a stored bar or day ends before the symbol's first new trade."""
    return F.col("last_id") < F.col("first_new_id")


def _get_symbol_days(new_trades: DataFrame, progress: DataFrame) -> DataFrame:
    """Return one row per symbol and day in `new_trades` or `progress`, for symbols with new trades.

    Each row has the day's stored `last_id`, its `last_new_id` and the symbol's `first_new_id`. For a
    symbol with a late trade, `may_change` flags the days on which an anchor or a later bar can end:
    the last unaffected day and all subsequent days.
    """
    symbol_window = Window.partitionBy("symbol")
    last_unaffected_id = F.max(
        F.when(_ends_before_new_trades(), F.col("last_id"))
    ).over(symbol_window)
    is_late = F.max("last_id").over(symbol_window) > F.col("first_new_id")
    return (
        progress.unionByName(new_trades, allowMissingColumns=True)
        .groupBy(*PROGRESS.keys)
        .agg(
            F.max("last_id").alias("last_id"),
            F.max("trade_id").alias("last_new_id"),
            F.min("trade_id").alias("first_new_id"),
        )
        .withColumn("first_new_id", F.min("first_new_id").over(symbol_window))
        .withColumn(
            "may_change",
            is_late & (F.col("last_id") >= F.coalesce(last_unaffected_id, "last_id")),
        )
        .filter(F.col("first_new_id").isNotNull())
    )


def _get_anchor_and_shifted_bars(
    txn: Transaction, days: DataFrame, n_rules: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored anchors and shifted bars for days that may change, with each symbol's `first_new_id`.

    Anchors are located by id and then fetched, to avoid shuffling the prices and totals of all other bars.
    """
    affected_days = days.filter("may_change").select(*PROGRESS.keys, "first_new_id")
    extent = Extent.of(
        affected_days, THRESHOLD_BARS.partition, THRESHOLD_BARS.bucket_by
    )

    def read_stored_bars(keys: DataFrame | None) -> DataFrame:
        bars = txn.read(THRESHOLD_BARS, extent.partitions, extent.buckets, keys)
        return lookup_join(
            bars, affected_days, PROGRESS.keys, F.col("bar_id"), extent.rows
        )

    bars = read_stored_bars(None)
    keys = _get_last_started_bars(bars).select(*THRESHOLD_BARS.keys)
    anchors = read_stored_bars(
        F.broadcast(keys) if extent.rows * n_rules <= MAX_BROADCAST_ROWS else keys
    )
    return anchors, bars.filter(~_ends_before_new_trades())


def _get_last_started_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and bar type that starts before the symbol's first new trade."""
    return latest_per_key(
        bars.filter(F.col("first_id") < F.col("first_new_id")),
        ["symbol", "bar_type"],
        ["first_id"],
    )


def _collect_anchors(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per symbol with new trades, with `first_new_id` and an `anchors` map keyed by bar type."""
    anchors_by_type = F.map_from_entries(
        F.collect_list(F.struct("bar_type", F.struct(*bars.columns)))
    )
    anchors = _get_last_started_bars(bars).groupBy("symbol")
    return symbols.join(anchors.agg(anchors_by_type.alias("anchors")), "symbol", "left")


def _merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars with assigned bar ids and running totals into `THRESHOLD_BARS` rows."""
    bars = merge_partial_bars(
        partial_bars,
        ["symbol", "bar_type", "bar_id"],
        F.min("total_before").alias("total_before"),
        F.max("total_after").alias("total_after"),
    )
    return bars.withColumn("trade_date", F.to_date("ts"))
