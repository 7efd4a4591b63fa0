"""Aggregate new trades into one symbol's open bars and emit the bars that close.

Trades are rows of an integer matrix whose columns are `TRADE_COLUMNS`. Amounts are expressed in their
smallest unit and summed as Python integers, so that totals stay exact beyond 64 bits.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np

from marketframe.functions.numbers import UNITS_PER_AMOUNT
from marketframe.operators.bars import BarRule
from marketframe.operators.closed_bars import TIME, ClosingRules

TRADE_COLUMNS = ("trade_id", "time_ms", "price", "qty", "quote_qty")
BAR_SCHEMA = """bar_id bigint, time_ms bigint, open bigint, high bigint, low bigint, close bigint, notional double,
    cnt bigint, vol decimal(28,0), value decimal(28,0)"""
OPEN_BARS_SCHEMA = f"latest_ms bigint, totals map<string, decimal(38,0)>, bars map<string, array<struct<{BAR_SCHEMA}>>>"
# Maps a rule's amount column to the bar field that holds its sum.
THRESHOLD_SUM_FIELDS = {None: "cnt", "qty": "vol", "quote_qty": "value"}

_PRICE_FIELDS = ("open", "high", "low", "close")
_SUM_DTYPES = {"notional": float, "cnt": np.int64, "vol": object, "value": object}
_BAR_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in ("bar_id", "time_ms", *_PRICE_FIELDS)),
        *_SUM_DTYPES.items(),
    ]
)


def build_single_trade_bars(trades: np.ndarray) -> np.ndarray:
    """Build one bar per trade, using the trade id as the bar id."""
    bars = np.empty(len(trades), _BAR_DTYPE)
    bars["bar_id"], bars["time_ms"], price, qty, bars["value"] = trades.T
    bars["notional"], bars["cnt"], bars["vol"] = (
        price / UNITS_PER_AMOUNT * (qty / UNITS_PER_AMOUNT),
        1,
        qty,
    )
    for name in _PRICE_FIELDS:
        bars[name] = price
    return bars


@dataclass
class OpenBars:
    """The bar aggregation state of one symbol, matching `OPEN_BARS_SCHEMA`.

    It holds the maximum event time seen, and the running total and open bars of each bar type:
    a single threshold bar, or the few time intervals within the grace period.
    """

    latest_ms: int | None
    totals: dict[str, Decimal]
    bars: dict[str, list[tuple]]

    @classmethod
    def from_json(
        cls, latest_ms: int, totals: dict[str, int], bars: dict[str, list[dict]]
    ) -> "OpenBars":
        """Build the state from decoded JSON, restoring the decimals and tuples that JSON cannot represent."""
        open_bars = {
            bar_type: _serialize_bars(bar.values() for bar in records)
            for bar_type, records in bars.items()
        }
        return cls(
            latest_ms,
            {bar_type: Decimal(total) for bar_type, total in totals.items()},
            open_bars,
        )

    def extend(
        self, trades: np.ndarray, closing_rules: ClosingRules
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Aggregate one or more ordered trades. Return the newly closed bars by type, and the late trades."""
        partial_bars = build_single_trade_bars(trades)
        running_max_ms = np.maximum.accumulate(partial_bars["time_ms"])
        if self.latest_ms is not None:
            running_max_ms = np.maximum(running_max_ms, self.latest_ms)
        self.latest_ms = int(running_max_ms[-1])
        first_open_ids = (
            running_max_ms - closing_rules.grace_ms
        ) // closing_rules.length_ms
        is_late = partial_bars["time_ms"] // closing_rules.length_ms < first_open_ids

        closed_bars = {}
        if len(on_time := partial_bars[~is_late]):
            closed_bars[TIME] = self._merge(
                TIME,
                on_time,
                on_time["time_ms"] // closing_rules.length_ms,
                first_open_ids[-1],
            )
            for rule in closing_rules.rules:
                bar_ids = self._advance(rule, on_time)
                closed_bars[rule.name] = self._merge(
                    rule.name, on_time, bar_ids, bar_ids[-1]
                )
        return closed_bars, trades[is_late]

    def _advance(self, rule: BarRule, partial_bars: np.ndarray) -> np.ndarray:
        """Add trades to a rule's running total and return the bar id of each trade."""
        increments = partial_bars[THRESHOLD_SUM_FIELDS[rule.amount]].astype(object)
        totals = increments.cumsum() + int(self.totals.get(rule.name, 0))
        self.totals[rule.name] = Decimal(totals[-1])
        numerator, denominator = Decimal(str(rule.size)).as_integer_ratio()
        positions, scale = (
            (totals, UNITS_PER_AMOUNT) if rule.amount else (totals - 1, 1)
        )
        return (positions * denominator // (numerator * scale)).astype(np.int64)

    def _merge(
        self,
        bar_type: str,
        partial_bars: np.ndarray,
        bar_ids: np.ndarray,
        first_open_id: int,
    ) -> np.ndarray:
        """Merge partial bars into the open bars of a type, then evict and return those before `first_open_id`."""
        stored_bars = [
            (*bar, int(vol), int(value))
            for *bar, vol, value in self.bars.get(bar_type, [])
        ]
        partial_bars = np.concatenate([np.array(stored_bars, _BAR_DTYPE), partial_bars])
        partial_bars["bar_id"][len(stored_bars) :] = bar_ids
        partial_bars = partial_bars[partial_bars["bar_id"].argsort(kind="stable")]
        _, starts, counts = np.unique(
            partial_bars["bar_id"], return_index=True, return_counts=True
        )
        bars = partial_bars[starts + counts - 1]
        bars["open"] = partial_bars["open"][starts]
        for name, ufunc in {
            "high": np.maximum,
            "low": np.minimum,
            **dict.fromkeys(_SUM_DTYPES, np.add),
        }.items():
            bars[name] = ufunc.reduceat(partial_bars[name], starts)
        closed_bars, open_bars = np.split(
            bars, [bars["bar_id"].searchsorted(first_open_id)]
        )
        self.bars[bar_type] = _serialize_bars(open_bars.tolist())
        return closed_bars


def _serialize_bars(bars: Iterable[Iterable]) -> list[tuple]:
    return [(*bar, Decimal(vol), Decimal(value)) for *bar, vol, value in bars]
