"""Emit each time, tick, volume and dollar bar once, when it closes, using state keyed by symbol.

A symbol's state holds its reorder buffer, running totals and open bars. Its size is bounded regardless
of trading volume. Bars are aggregated sequentially, so one task processes all of a symbol's trades in a
batch, a few megabytes at a time. A long history need not be streamed: `start_from` computes its bars in
a batch job that distributes a skewed symbol across all tasks, and uses the final state to initialize the stream.
Similarly, `take_over` migrates the state of a stream that needs more parallelism to a new stream.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.functions.numbers import AMOUNT_TOTAL, amount_units, from_units
from marketframe.functions.prices import OHLC
from marketframe.functions.times import MINUTE, from_epoch, to_epoch
from marketframe.operators.bars import BarRule, finalize_bars
from marketframe.operators.closed_bars import (
    BAR_LABELS,
    GRACE_PERIOD,
    THRESHOLD_RULES,
    ClosingRules,
    build_partial_bars_with_status,
    with_lateness,
)
from marketframe.sources.landed import TRADES
from marketframe.sources.trades import (
    AMOUNT_COLUMNS,
    TYPED_TRADE_SCHEMA,
    parse_trades,
    valid_trades,
)
from marketframe.storage.results import write_result
from marketframe.streaming.open_bars import (
    BAR_SCHEMA,
    TRADE_COLUMNS,
    OpenBars,
    build_single_trade_bars,
)
from marketframe.streaming.reordering import (
    ReorderResult,
    Patience,
    ReorderBuffer,
    in_rising_pieces,
)
from marketframe.streaming.stateful import INITIAL_STATE_DIR, StatefulStream
from marketframe.streaming.warm_start import STATE_SCHEMA, build_initial_states

# Reasons for excluding a trade from the bars.
INTERVAL_CLOSED = "interval_closed"
ID_PASSED = "id_passed"
UNVERIFIED = "unverified"

_TRADES_PER_STEP = 2**16
_HISTORY = "history"
_SYMBOL_STATE_SCHEMA = f"symbol string, {STATE_SCHEMA}"


class ClosedBars(StatefulStream):
    """A stream of final bars for consumers that cannot handle corrections. Late trades go to a separate table.

    Trades may arrive in any order within a batch. To allow out-of-order trades across batches, set
    `timeout`: up to `max_waiting` trades that follow a missing id are then buffered for at most that long.
    """

    source = TRADES
    arrival_order = "trade_id"
    tables = {
        "bars": """symbol string, bar_type string, bar_id bigint, ts timestamp_ntz, open decimal(18,8),
            high decimal(18,8), low decimal(18,8), close decimal(18,8), vwap double, vol decimal(28,8), cnt bigint""",
        "late_trades": f"{TYPED_TRADE_SCHEMA}, reason string",
        "unverified_trades": TYPED_TRADE_SCHEMA,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = MINUTE,
        grace: timedelta = GRACE_PERIOD,
        rules: Sequence[BarRule] = THRESHOLD_RULES,
        timeout: timedelta = Patience.timeout,
        max_waiting: int = Patience.max_waiting,
        max_gaps: int = Patience.max_gaps,
    ) -> None:
        self.closing = ClosingRules(length, grace, tuple(rules))
        self.patience = Patience(timeout, max_waiting, max_gaps)
        thresholds = {
            rule.name: f"{rule.size} {rule.amount or 'trades'}" for rule in rules
        }
        super().__init__(
            spark,
            folder,
            {"length": length, "grace": grace, "waits": bool(timeout), **thresholds},
        )

    def read(self) -> DataFrame:
        """Return the closed bars."""
        return self._read("bars")

    def late_trades(self) -> DataFrame:
        """Return the deduplicated trades that arrived after their interval closed or their id was skipped."""
        return self._read("late_trades")

    def unverified_trades(self) -> DataFrame:
        """Return the trades that were too old to be checked for duplicates against the state."""
        return self._read("unverified_trades")

    def open_bars(self) -> DataFrame:
        """Return the open bars as of the last committed batch. Safe to call while the stream is running."""
        by_type_df = self._states().select(
            "symbol", F.explode("open_bars.bars").alias("kind", "bars")
        )
        return _format_bars(by_type_df.select("symbol", "kind", F.inline("bars")))

    def waiting_trades(self) -> DataFrame:
        """Return the buffered trades that are waiting for an earlier missing id and are not yet in a bar."""
        trade_cols = {
            name: F.col("trade")[index] for index, name in enumerate(TRADE_COLUMNS)
        }
        buffered_df = self._states().select(
            "symbol", F.explode("buffer.waiting").alias("trade")
        )
        return buffered_df.select(
            "symbol",
            trade_cols["trade_id"].alias("trade_id"),
            from_epoch(trade_cols["time_ms"]).alias("ts"),
            *(from_units(trade_cols[name]).alias(name) for name in AMOUNT_COLUMNS),
        )

    def take_landed(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Like `catch_up`, but stop without waiting for `timeout`. Buffered trades are kept for the next run."""
        query = self.start(landing_dir, files_per_batch)
        self._stop_when_quiet(query, timedelta(0))
        return query

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the tables and state as if the typed, deduplicated `history_df` had been streamed in order.

        Call this before starting the first stream, whose trades may overlap the history. If interrupted, retry
        with the same history. Once the history is fully published, further calls are no-ops.
        """
        if not self.folder.exists(f"late_trades/{_HISTORY}"):
            self._publish_history(with_lateness(history_df, self.closing))

    def take_over(self, previous: "ClosedBars") -> None:
        """Migrate the totals, open bars, gaps and buffered trades of a stopped job with the same settings.

        Spark fixes a stream's partition count and state store provider on its first run. This job takes both
        from its own session. Its tables continue the earlier ones, and `previous` can never be restarted.
        Feed it the files that `previous` has not processed; overlap is allowed. If interrupted, call it again.
        """
        self._succeed(previous)
        write_result(
            previous.spark, previous._states, self.folder.path, INITIAL_STATE_DIR
        )

    def warm_backfill(
        self, data_dir: str, stream_from: datetime, min_batches: int = 3
    ) -> StreamingQuery:
        """Like `backfill`, but batch-process each symbol's trades before its first at or after `stream_from`."""
        raw_df, n_bytes = self._landed(data_dir)
        flagged_df = with_lateness(valid_trades(raw_df), self.closing)
        is_recent = from_epoch("latest_ms") >= F.lit(stream_from.isoformat()).cast(
            "timestamp_ntz"
        )
        self._publish_history(flagged_df.where(~is_recent))
        recent_fraction = (
            flagged_df.agg(F.avg(is_recent.cast("double"))).first()[0] or 0
        )
        recent_df = raw_df.join(
            flagged_df.where(is_recent), ["symbol", "trade_id"], "left_semi"
        )
        return self._stream_sorted(
            recent_df, round(recent_fraction * n_bytes), min_batches
        )

    def _publish_history(self, flagged_df: DataFrame) -> None:
        if (
            self._predecessors()
            or self.folder.exists("_stream")
            and not self.folder.exists(INITIAL_STATE_DIR)
        ):
            raise ValueError(
                f"the stream in {self.folder.path} has begun, so no history can go before it"
            )
        partial_bars_df = build_partial_bars_with_status(flagged_df, self.closing)
        states_df = build_initial_states(
            flagged_df, partial_bars_df, self.closing, self.patience.max_gaps
        )
        bars_df = finalize_bars(partial_bars_df.where("is_closed"), BAR_LABELS)
        late_df = (
            flagged_df.where("is_late")
            .drop("latest_ms", "is_late")
            .withColumn("reason", F.lit(INTERVAL_CLOSED))
        )
        # Write the state first, so that a stream cannot start without it and emit duplicate bars.
        write_result(self.spark, lambda: states_df, self.folder.path, INITIAL_STATE_DIR)
        write_result(self.spark, lambda: bars_df, self.folder / "bars", _HISTORY)
        write_result(self.spark, lambda: late_df, self.folder / "late_trades", _HISTORY)

    def _states(self) -> DataFrame:
        if (stored_df := self._stored_state("applyInPandasWithState")) is not None:
            return stored_df.select("key.symbol", "value.groupState.*")
        if self.folder.exists(INITIAL_STATE_DIR):
            return self.spark.read.schema(_SYMBOL_STATE_SCHEMA).parquet(
                self.folder / INITIAL_STATE_DIR
            )
        return self._empty(_SYMBOL_STATE_SCHEMA)

    def _with_seeds(self, trades_df: DataFrame) -> DataFrame:
        """Add a row for each symbol with an initial state, as JSON in `seed`. They all arrive in the first batch."""
        trades_df = trades_df.withColumn("seed", F.lit(None).cast("string"))
        if not self.folder.exists(INITIAL_STATE_DIR):
            if self._predecessors():
                raise ValueError(
                    f"the job in {self.folder.path} stopped while taking over; take over again"
                )
            return trades_df
        seeds_df = self.spark.readStream.schema(_SYMBOL_STATE_SCHEMA).parquet(
            self.folder / INITIAL_STATE_DIR
        )
        state_json = F.to_json(
            F.struct("buffer", "open_bars"), {"ignoreNullFields": "false"}
        )
        # Fill the trade columns with zeros, because a null would make pandas cast the whole column to float.
        return trades_df.union(
            seeds_df.select("symbol", *(F.lit(0) for _ in TRADE_COLUMNS), state_json)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        closing_rules = self.closing
        limits = self.patience

        def update_state(
            key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            for outputs in _advance(pdf_iter, state, closing_rules, limits):
                kinds = np.repeat(
                    list(outputs), [len(bars) for bars in outputs.values()]
                )
                if len(kinds):
                    records = np.concatenate(list(outputs.values()))
                    columns = {name: records[name] for name in records.dtype.names}
                    yield pd.DataFrame({"symbol": key[0], "kind": kinds, **columns})

        unit_cols = {name: amount_units(name) for name in AMOUNT_COLUMNS}
        trades_df = parse_trades(df).withColumns(
            {"time_ms": to_epoch("ts"), **unit_cols}
        )
        return (
            self._with_seeds(trades_df.select("symbol", *TRADE_COLUMNS))
            .groupBy("symbol")
            .applyInPandasWithState(
                update_state,
                outputStructType=f"symbol string, kind string, {BAR_SCHEMA}",
                stateStructType=STATE_SCHEMA,
                outputMode="append",
                timeoutConf=(
                    GroupStateTimeout.ProcessingTimeTimeout
                    if limits.timeout
                    else GroupStateTimeout.NoTimeout
                ),
            )
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        is_trade = F.col("kind").isin(INTERVAL_CLOSED, ID_PASSED, UNVERIFIED)
        trades_df = batch_df.where(is_trade).select(
            "symbol",
            F.col("bar_id").alias("trade_id"),
            from_epoch("time_ms").alias("ts"),
            *(
                from_units(bar_col).alias(name)
                for bar_col, name in zip(("close", "vol", "value"), AMOUNT_COLUMNS)
            ),
            F.col("kind").alias("reason"),
        )
        self._append("bars", _format_bars(batch_df.where(~is_trade)), batch_id)
        self._append(
            "late_trades", trades_df.where(F.col("reason") != UNVERIFIED), batch_id
        )
        self._append(
            "unverified_trades",
            trades_df.where(F.col("reason") == UNVERIFIED).drop("reason"),
            batch_id,
        )

    def _await_end(self, query: StreamingQuery) -> None:
        self._stop_when_quiet(query, self.patience.timeout)

    def _stop_when_quiet(self, query: StreamingQuery, idle_timeout: timedelta) -> None:
        """Stop the query once it has run empty batches for longer than `idle_timeout`.

        With state timeouts enabled, Spark runs empty batches indefinitely. A single empty batch is not
        enough to stop on, because a restarted query may replay it before checking for new files.
        """
        idle_since = None
        while not query.awaitTermination(1):
            progress = query.lastProgress
            if (
                self.patience.timeout
                and progress
                and all(s.startOffset == s.endOffset for s in progress.sources)
            ):
                batch_start = datetime.fromisoformat(progress.timestamp)
                idle_since = idle_since or batch_start
                if batch_start > idle_since + idle_timeout:
                    query.stop()
            else:
                idle_since = None


def _format_bars(df: DataFrame) -> DataFrame:
    """Convert rows with `symbol`, `kind` and the `BAR_SCHEMA` fields to the output bar schema."""
    amounts = {name: from_units(name) for name in OHLC} | {
        "vol": from_units("vol", AMOUNT_TOTAL)
    }
    labels = {"bar_type": F.col("kind"), "ts": from_epoch("time_ms")}
    return finalize_bars(df.withColumns(labels | amounts), BAR_LABELS)


def _restore_state(
    state: GroupState, seeds: Sequence[str]
) -> tuple[ReorderBuffer, OpenBars]:
    """Restore a symbol's state from the state store, falling back to its seed. A new symbol starts empty."""
    if seeds and not state.exists:
        seed = json.loads(seeds[0])
        return ReorderBuffer(**seed["buffer"]), OpenBars.from_json(**seed["open_bars"])
    buffer_fields, bar_fields = (
        state.get if state.exists else ((None, None, [], []), (None, {}, {}))
    )
    return ReorderBuffer(*buffer_fields), OpenBars(*bar_fields)


def _advance(
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    closing_rules: ClosingRules,
    limits: Patience,
) -> Iterator[dict[str, np.ndarray]]:
    """Process a symbol's new trades or state timeout, and yield output keyed by bar type or exclusion reason."""
    seeds = []
    now_ms = state.getCurrentProcessingTimeMs()

    def separate_seeds(pdf: pd.DataFrame) -> np.ndarray:
        seeds.extend(pdf["seed"].dropna())
        return pdf.loc[pdf["seed"].isna(), list(TRADE_COLUMNS)].to_numpy(np.int64)

    with in_rising_pieces(map(separate_seeds, filter(len, pdf_iter))) as chunks:
        buffer, open_bars = _restore_state(state, seeds)
        for chunk in chunks:
            yield from _process_arrivals(
                buffer.admit(chunk, now_ms, limits, has_more=True),
                open_bars,
                closing_rules,
            )
    no_trades = np.empty((0, len(TRADE_COLUMNS)), np.int64)
    yield from _process_arrivals(
        buffer.admit(no_trades, now_ms, limits), open_bars, closing_rules
    )

    state.update((tuple(vars(buffer).values()), tuple(vars(open_bars).values())))
    if buffer.waiting:
        state.setTimeoutDuration(buffer.deadline - now_ms)


def _process_arrivals(
    result: ReorderResult, open_bars: OpenBars, closing_rules: ClosingRules
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the excluded trades and the bars closed by the trades released from the reorder buffer."""
    yield {
        ID_PASSED: build_single_trade_bars(result.stragglers),
        UNVERIFIED: build_single_trade_bars(result.unverified),
    }
    for start in range(0, len(result.released), _TRADES_PER_STEP):
        closed_bars, late_trades = open_bars.extend(
            result.released[start : start + _TRADES_PER_STEP], closing_rules
        )
        yield closed_bars | {INTERVAL_CLOSED: build_single_trade_bars(late_trades)}
