"""Run a mergeable reducer over sliding time windows, at a cost that does not grow with their overlap.

Time is split into panes of one step, and each row is aggregated once, in its pane. Panes are then grouped
into window-length chunks. Every window is a suffix of one chunk plus a prefix of the next, so the cost is
three merges per pane, regardless of window length (van Herk, 1992).
"""

import pickle
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import floor_divide
from marketframe.functions.times import MILLISECOND, from_epoch, to_epoch
from marketframe.operators.mergeable import MergeableReducer, State, tree_reduce
from marketframe.operators.reducers import Batches, map_groups
from marketframe.operators.series import Series

_MICROSECOND = timedelta(microseconds=1)


def reduce_in_windows(
    df: DataFrame,
    series: Series,
    reducer: MergeableReducer,
    time_column: str,
    length: timedelta,
    step: timedelta,
) -> DataFrame:
    """Reduce each series over a trailing window of `length` at the end of every non-empty `step`.

    Returns the keys, `window_end` (exclusive), and the fields of the reducer's schema.
    The reducer receives a window's rows ordered by step, then by series order. A step with many rows is
    split across tasks by the series' spans, and a task holds the states of at most two windows. Rows
    with a null `time_column` are dropped.
    """
    if step < MILLISECOND or length < step or length % step:
        raise ValueError(
            f"a window of {length} is not a whole number of steps of {step}, of a millisecond or more"
        )
    width = length // step

    def reduce_chunk(batches: Batches) -> Iterator[dict[str, Any]]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        states = {row["_pane"]: pickle.loads(row["_state"]) for row in rows}
        for pane, state in merge_trailing_states(
            states, rows[0]["_chunk"] * width, width, reducer.merge
        ):
            yield {"window_end": pane + 1, **reducer.finish(state)}

    pane = floor_divide(to_epoch(time_column, _MICROSECOND), step // _MICROSECOND)
    rows_with_pane = df.filter(F.col(time_column).isNotNull()).withColumn("_pane", pane)
    panes = tree_reduce(
        rows_with_pane,
        replace(series, keys=(*series.keys, "_pane")),
        _PartialStateReducer(reducer),
    )
    chunk_id = floor_divide("_pane", width)
    chunks = panes.withColumn("_chunk", F.explode(F.array(chunk_id, chunk_id + 1)))
    windows = map_groups(
        chunks,
        [*series.keys, "_chunk"],
        "_pane",
        reduce_chunk,
        f"window_end bigint, {reducer.schema}",
    )
    return windows.withColumn("window_end", from_epoch("window_end", step)).drop(
        "_chunk"
    )


def merge_trailing_states(
    states: Mapping[int, State],
    start: int,
    width: int,
    merge: Callable[[State, State], State],
) -> Iterator[tuple[int, State]]:
    """Yield each pane from `start` onward with the merged state of the `width` panes ending at it.

    `states` holds the non-empty panes in `[start - width, start + width)`, in ascending order.
    """
    previous = [pane for pane in states if pane < start]
    current = [pane for pane in states if pane >= start]
    if not current:
        return
    suffixes = list(
        accumulate(
            map(states.get, reversed(previous)), lambda acc, state: merge(state, acc)
        )
    )[::-1]
    for pane, prefix in zip(
        current, accumulate(map(states.get, current), merge), strict=True
    ):
        suffix_idx = bisect_right(previous, pane - width)
        yield pane, (
            merge(suffixes[suffix_idx], prefix)
            if suffix_idx < len(previous)
            else prefix
        )


class _PartialStateReducer(MergeableReducer[State]):
    """Wraps a reducer to return its serialized partial state for further merging."""

    schema = "_state binary"

    def __init__(self, reducer: MergeableReducer[State]) -> None:
        self._reducer = reducer
        self.columns = reducer.columns

    def partial(self, rows: pa.RecordBatch) -> State:
        return self._reducer.partial(rows)

    def merge(self, earlier: State, later: State) -> State:
        return self._reducer.merge(earlier, later)

    def finish(self, state: State) -> dict[str, bytes]:
        return {"_state": cloudpickle.dumps(state)}
