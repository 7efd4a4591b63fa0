"""Threshold bars whose running total resets to zero after each close.

Each bar boundary depends on the previous one, so a cumulative sum cannot find the boundaries.
They are still computed in parallel, in three passes over blocks of consecutive trades:

1. Summarize each block by its effect on a partially filled incoming bar. Only the trades up to the
   block's first threshold crossing can close that bar, and most of them lead to the same outcome.
2. Compose the summaries of consecutive blocks, level by level, into summaries of the same form.
   Then propagate back down the levels to get each block's entry state (its incoming bar).
3. Assign bar ids to the trades in each block, starting from its entry state.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import (
    AMOUNT,
    UNITS_PER_AMOUNT,
    amount_units,
    truncating_divide,
)
from marketframe.operators.bars import (
    DOLLAR,
    to_partial_bars,
    finalize_bars,
    merge_partial_bars,
)
from marketframe.operators.series import SYMBOL_TRADES, with_row_number

_TRADE_COLUMNS = ["symbol", "trade_id", "ts", "price", "qty"]
_BLOCK_KEYS = ["symbol", "block"]
_SUMMARY_SCHEMA = """symbol string, block bigint, total bigint, reached array<bigint>,
    closed array<bigint>, left array<bigint>"""
_ENTRY_SCHEMA = "symbol string, block bigint, first_bar bigint, filled bigint"
# Number of summaries composed at each level. A top-level summary covers 67 million trades.
_FANOUTS = (4, 256)
_ENTRIES_PER_BATCH = 2**16


class _Summary(NamedTuple):
    """The effect of a range of consecutive trades on an incoming bar.

    For the first `i` where that bar needs at most `reached[i]` to close, `closed[i]` bars close and
    `left[i]` remains in the open bar. If there is no such `i`, the bar just grows by `total`. The
    number of entries never exceeds the number of trades in the range's first bar.
    """

    total: int
    reached: np.ndarray
    closed: np.ndarray
    left: np.ndarray

    def outcome(self, filled: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the closed bar count and the remainder for each incoming bar value in `filled`."""
        idx = np.minimum(
            self.reached.searchsorted(limit - filled), len(self.reached) - 1
        )
        closes_bar = self.reached[idx] >= limit - filled
        return closes_bar * self.closed[idx], np.where(
            closes_bar, self.left[idx], filled + self.total
        )

    def then(self, later: "_Summary", limit: int) -> "_Summary":
        """Compose this summary with the summary of the following range."""
        closed, remainder = later.outcome(self.left, limit)
        candidates = slice(
            later.reached.searchsorted(limit - self.total) + 1
            if self.total < limit
            else 0
        )
        return _Summary(
            min(self.total + later.total, limit),
            np.concatenate([self.reached, self.total + later.reached[candidates]]),
            np.concatenate([self.closed + closed, later.closed[candidates]]),
            np.concatenate([remainder, later.left[candidates]]),
        ).shortened()

    def shortened(self) -> "_Summary":
        """Return an equivalent summary with consecutive duplicate outcomes collapsed to one entry."""
        is_run_end = np.append(
            (np.diff(self.closed) != 0) | (np.diff(self.left) != 0), True
        )
        return _Summary(
            self.total, *(column[is_run_end].astype(np.int64) for column in self[1:])
        )

    def as_row(self, symbol: str, block: int) -> dict[str, object]:
        """Serialize to a row, delta-encoding the arrays so they compress well in a shuffle."""
        deltas = {
            name: np.diff(getattr(self, name), prepend=0) for name in self._fields[1:]
        }
        return {"symbol": symbol, "block": block, "total": self.total, **deltas}


def build_resetting_bars(
    trades: DataFrame,
    size: int | Decimal = DOLLAR.size,
    amount: str = "quote_qty",
    block_trades: int = 2**16,
) -> DataFrame:
    """Build bars whose `amount` sums to at least `size`, numbered consecutively from 0.

    The trade that reaches `size` closes its bar, and no excess is carried over. `complete` is false
    only for a symbol's last bar, if it is still below the threshold.

    `block_trades` does not change the result.
    """
    limit = int(Decimal(str(size)) * UNITS_PER_AMOUNT)
    if not 0 < limit <= 10**AMOUNT.precision:
        raise ValueError(f"size must be a positive amount, got {size}")

    blocks = with_row_number(trades, SYMBOL_TRADES).select(
        *_TRADE_COLUMNS,
        truncating_divide("position", block_trades).alias("block"),
        F.least(amount_units(amount), F.lit(limit)).alias("units"),
    )
    # Apply the join's null filters up front so that both passes reuse the same shuffle.
    blocks = blocks.filter(
        F.col("symbol").isNotNull() & F.col("block").isNotNull()
    ).repartition(*_BLOCK_KEYS)
    summaries = blocks.groupBy(*_BLOCK_KEYS).applyInArrow(
        lambda block: _summarize_block(block, limit), _SUMMARY_SCHEMA
    )
    blocks_with_state = blocks.join(
        _compute_entry_states(summaries, limit, _FANOUTS), _BLOCK_KEYS
    )
    schema = f"{trades.select(*_TRADE_COLUMNS).schema.toDDL()}, bar_id bigint, closes boolean"
    numbered = blocks_with_state.groupBy(*_BLOCK_KEYS).applyInArrow(
        lambda block: _number(block, limit), schema
    )
    bars = merge_partial_bars(
        to_partial_bars(numbered),
        ["symbol", "bar_id"],
        F.max("closes").alias("complete"),
    )
    return finalize_bars(bars, ["symbol", "bar_id", "complete", "ts"])


def _compute_entry_states(
    summaries: DataFrame, limit: int, fanouts: Sequence[int]
) -> DataFrame:
    """Compute the id (`first_bar`) and accumulated value (`filled`) of each block's incoming bar."""
    sort_keys = ["symbol", "group", "block"]
    group = truncating_divide("block", fanouts[0]) if fanouts else F.lit(0)
    grouped = summaries.withColumn("group", group).repartition("symbol", "group")
    if fanouts:
        composed = grouped.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_compose_summaries, limit=limit), _SUMMARY_SCHEMA
        )
        group_states = _compute_entry_states(
            composed, limit, fanouts[1:]
        ).withColumnRenamed("block", "group")
        seeded = grouped.join(group_states, ["symbol", "group"], "left")
    else:
        seeded = grouped.withColumns({"first_bar": F.lit(0), "filled": F.lit(0)})
    return seeded.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_propagate_entry_states, limit=limit), _ENTRY_SCHEMA
    )


def _compute_totals_and_next_closes(
    block: pa.Table, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted block's running totals and, for a bar closing at each trade, the next close index."""
    units = block["units"].to_numpy()
    if limit * (len(units) + 1) > np.iinfo(np.int64).max:
        units = units.astype(object)
    totals = np.cumsum(units)
    return totals, np.searchsorted(totals, totals + limit)


def _summarize_block(block: pa.Table, limit: int) -> pa.Table:
    totals, next_close = _compute_totals_and_next_closes(
        block.sort_by("trade_id"), limit
    )
    has_next_close = next_close < len(totals)
    last_close = np.where(has_next_close, next_close, np.arange(len(totals)))
    num_later_closes = has_next_close.astype(np.int64)
    # Pointer jumping: follow each chain of closes to its end, doubling the distance per iteration.
    for _ in range(len(totals).bit_length()):
        num_later_closes = num_later_closes + num_later_closes[last_close]
        last_close = last_close[last_close]

    candidates = slice(np.searchsorted(totals, limit) + 1)
    closed = 1 + num_later_closes[candidates]
    remainder = totals[-1] - totals[last_close[candidates]]
    summary = _Summary(
        min(int(totals[-1]), limit), totals[candidates], closed, remainder
    ).shortened()
    return pa.Table.from_pylist(
        [summary.as_row(*(block[name][0].as_py() for name in _BLOCK_KEYS))]
    )


def _read_summaries(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, int], _Summary]]:
    """Yield the (symbol, group) key and decoded summary of each row."""
    scalar_rows = zip(
        *(batch[name].to_pylist() for name in ("symbol", "group", "total")), strict=True
    )
    for i, (symbol, group, total) in enumerate(scalar_rows):
        arrays = (
            batch[name][i].values.to_numpy().cumsum() for name in _Summary._fields[1:]
        )
        yield (symbol, group), _Summary(total, *arrays)


def _compose_summaries(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each group of sorted summaries to a single summary."""
    rows, num_entries = [], 0
    summaries = (row for batch in batches for row in _read_summaries(batch))
    for (symbol, group), members in groupby(summaries, lambda row: row[0]):
        composed = reduce(
            partial(_Summary.then, limit=limit), (summary for _, summary in members)
        )
        rows.append(composed.as_row(symbol, group))
        num_entries += len(composed.reached)
        if num_entries >= _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, num_entries = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _propagate_entry_states(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Propagate each group's entry state through its sorted summaries."""
    current_group, bar_id, filled = None, 0, 0
    for batch in batches:
        first_bars, filled_values = [], []
        for i, (group, summary) in enumerate(_read_summaries(batch)):
            if group != current_group:
                current_group = group
                bar_id = batch["first_bar"][i].as_py()
                filled = batch["filled"][i].as_py()
            first_bars.append(bar_id)
            filled_values.append(filled)
            closed, filled = map(int, summary.outcome(filled, limit))
            bar_id += closed
        yield (
            batch.select(_BLOCK_KEYS)
            .append_column("first_bar", pa.array(first_bars, pa.int64()))
            .append_column("filled", pa.array(filled_values, pa.int64()))
        )


def _number(block: pa.Table, limit: int) -> pa.Table:
    """Assign a `bar_id` to each trade in a block and flag the trades that close a bar."""
    block = block.sort_by("trade_id")
    totals, next_close = _compute_totals_and_next_closes(block, limit)
    closes_bar = np.zeros(len(totals), dtype=bool)
    close_idx = np.searchsorted(totals, limit - block["filled"][0].as_py())
    while close_idx < len(totals):
        closes_bar[close_idx] = True
        close_idx = next_close[close_idx]
    bar_ids = block["first_bar"][0].as_py() + np.cumsum(closes_bar) - closes_bar
    numbered = block.select(_TRADE_COLUMNS).append_column("bar_id", pa.array(bar_ids))
    return numbered.append_column("closes", pa.array(closes_bar))
