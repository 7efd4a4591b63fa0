"""Reorder one symbol's trades by id across micro-batches, using bounded state.

Trades are rows of an integer matrix whose first column is the trade id.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from tempfile import SpooledTemporaryFile
from typing import IO, NamedTuple

import numpy as np

from marketframe.functions.times import MILLISECOND

BUFFER_SCHEMA = "last_id bigint, horizon bigint, gaps array<array<bigint>>, waiting array<array<bigint>>"

MIN_TRADE_ID = -(2**63)

# Approximate number of bytes of a symbol's trades to sort in memory at a time.
_SORT_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Patience:
    """Limits on buffering out-of-order trades while an earlier id is missing.

    Attributes:
        timeout: Maximum wall-clock time a trade stays buffered. Zero releases every trade immediately.
        max_waiting: Maximum number of buffered trades per symbol.
        max_gaps: Number of most recent id gaps to track, used to distinguish late trades from duplicates.
    """

    timeout: timedelta = timedelta(0)
    max_waiting: int = 10_000
    max_gaps: int = 64

    def __post_init__(self) -> None:
        if self.timeout < timedelta(0) or self.max_waiting < 0 or self.max_gaps < 1:
            raise ValueError(
                "timeout and max_waiting must not be negative, and max_gaps must be positive"
            )


class ReorderResult(NamedTuple):
    """Trades grouped by outcome. Duplicates and trades that are still buffered are omitted.

    Attributes:
        released: The symbol's next trades, in id order.
        stragglers: Late trades, seen for the first time after their ids were skipped.
        unverified: Trades older than the tracked gaps, which may be either duplicates or late trades.
    """

    released: np.ndarray
    stragglers: np.ndarray
    unverified: np.ndarray


@dataclass
class ReorderBuffer:
    """Per-symbol reordering state, with fields matching `BUFFER_SCHEMA`.

    Every id up to `last_id` has been released, except for the ranges in `gaps` and evicted gaps up to
    `horizon`. Each buffered trade in `waiting` has an extra column holding its release deadline.
    """

    last_id: int | None
    horizon: int | None
    gaps: list[list[int]]
    waiting: list[list[int]]

    @property
    def deadline(self) -> int | None:
        """The earliest release deadline in milliseconds, or None if no trades are buffered."""
        return min((trade[-1] for trade in self.waiting), default=None)

    def admit(
        self, trades: np.ndarray, now_ms: int, limits: Patience, has_more: bool = False
    ) -> ReorderResult:
        """Buffer unordered trades, and release those that are in sequence or exceed the buffer limits.

        A batch may be split into chunks of ascending ids without changing the result. Every chunk except
        the last must set `has_more` and must not be empty.
        """
        incoming = np.column_stack(
            [trades, np.full(len(trades), now_ms + limits.timeout // MILLISECOND)]
        )
        pending = np.concatenate(
            [np.array(self.waiting, np.int64).reshape(-1, incoming.shape[1]), incoming]
        )
        pending = pending[np.unique(pending[:, 0], return_index=True)[1]]
        pending, deferred = (
            _split_after(pending, trades[:, 0].max())
            if has_more
            else (pending, pending[:0])
        )
        behind, ahead = _split_after(pending, self.last_id)
        unverified, recent = _split_after(behind, self.horizon)
        late_trades = recent[self._fill_gaps(recent[:, 0])]
        released = self._release(ahead, now_ms, limits.max_waiting)
        self.waiting = np.concatenate([ahead[len(released) :], deferred]).tolist()
        # Keep extra gaps, since later chunks can still fill as many as were tracked before this batch.
        max_gaps = 2 * limits.max_gaps if has_more else limits.max_gaps
        if evicted_gaps := self.gaps[:-max_gaps]:
            self.horizon, self.gaps = evicted_gaps[-1][1], self.gaps[-max_gaps:]
        return ReorderResult(released[:, :-1], late_trades[:, :-1], unverified[:, :-1])

    def _fill_gaps(self, ids: np.ndarray) -> np.ndarray:
        """Remove the ascending `ids` from the tracked gaps, and return a mask of those that were missing."""
        was_missing = np.zeros(len(ids), bool)
        remaining_gaps = []
        for first, last in self.gaps:
            in_gap = slice(ids.searchsorted(first), ids.searchsorted(last, "right"))
            was_missing[in_gap] = True
            remaining_gaps += _find_id_gaps(
                [first - 1, *ids[in_gap].tolist(), last + 1]
            )
        self.gaps = remaining_gaps
        return was_missing

    def _release(self, ahead: np.ndarray, now_ms: int, max_waiting: int) -> np.ndarray:
        """Release trades up to the first gap still within the buffer limits, recording any skipped gaps."""
        if not len(ahead):
            return ahead
        # Assume a gap before a symbol's first trade, since any number of earlier trades may still arrive.
        prev_id = MIN_TRADE_ID - 1 if self.last_id is None else self.last_id
        ids = ahead[:, 0]
        after_gap = np.flatnonzero(
            np.append(int(ids[0]) != prev_id + 1, np.diff(ids) != 1)
        )
        last_due = np.flatnonzero(ahead[:, -1] <= now_ms).max(
            initial=len(ids) - max_waiting - 1
        )
        end = after_gap[after_gap > last_due].min(initial=len(ids))
        skipped = after_gap[after_gap < end]
        self.gaps += [
            [(int(ids[i - 1]) if i else prev_id) + 1, int(ids[i]) - 1] for i in skipped
        ]
        if end:
            self.last_id = int(ids[end - 1])
        return ahead[:end]


@contextmanager
def in_rising_pieces(batches: Iterable[np.ndarray]) -> Iterator[Iterator[np.ndarray]]:
    """Regroup any number of trades into small chunks with ascending, non-overlapping id ranges.

    Spark cannot sort a stream, so input beyond a few megabytes spills to a task-local temporary file.
    """
    with SpooledTemporaryFile(_SORT_BYTES) as file:
        runs, width = [], 0
        for run in _iter_sorted_runs(batches):
            runs.append(range(file.tell(), file.tell() + run.nbytes, run[0].nbytes))
            width = run.shape[1]
            file.write(run.tobytes())
        yield _merge_sorted_runs(
            [_read_run(file, run, width, _SORT_BYTES // len(runs)) for run in runs]
        )


def _iter_sorted_runs(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine consecutive batches into sorted, deduplicated runs of up to about `_SORT_BYTES`."""
    batches = filter(len, batches)
    for first_batch in batches:
        buffered = [first_batch]
        n_bytes = first_batch.nbytes
        while n_bytes < _SORT_BYTES and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_bytes += batch.nbytes
        run = np.concatenate(buffered)
        yield run[np.unique(run[:, 0], return_index=True)[1]]


def _read_run(
    file: IO[bytes], offsets: range, width: int, n_bytes: int
) -> Iterator[np.ndarray]:
    """Read the trades at consecutive file `offsets`, in chunks of about `n_bytes`."""
    step = max(1, n_bytes // offsets.step) * offsets.step
    for start in range(offsets.start, offsets.stop, step):
        file.seek(start)
        yield np.frombuffer(
            file.read(min(step, offsets.stop - start)), np.int64
        ).reshape(-1, width)


def _merge_sorted_runs(runs: list[Iterator[np.ndarray]]) -> Iterator[np.ndarray]:
    """Merge runs by repeatedly yielding all trades up to the smallest last id of their current chunks."""
    heads = {run: next(run) for run in runs}
    while heads:
        last_id = min(head[-1, 0] for head in heads.values())
        splits = {run: _split_after(head, last_id) for run, head in heads.items()}
        yield np.concatenate([ready for ready, _ in splits.values()])
        heads = {
            run: rest if len(rest) else next(run, rest)
            for run, (_, rest) in splits.items()
        }
        heads = {run: head for run, head in heads.items() if len(head)}


def _split_after(trades: np.ndarray, last_id: int | None) -> list[np.ndarray]:
    return np.split(
        trades, [0 if last_id is None else trades[:, 0].searchsorted(last_id, "right")]
    )


def _find_id_gaps(ids: list[int]) -> list[list[int]]:
    return [[low + 1, high - 1] for low, high in pairwise(ids) if high - low > 1]
