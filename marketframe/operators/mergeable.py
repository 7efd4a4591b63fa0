"""Apply a user-defined reducer to groups that are too large for one task.

The reducer defines how to aggregate a chunk of rows into a partial state, merge adjacent states, and
compute the final result. Chunks are aggregated in parallel, then tree-reduced in row order.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import Any, ClassVar, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketframe.functions.numbers import truncating_divide
from marketframe.operators.reducers import (
    Batches,
    compute_weighted_median,
    to_price_levels,
    reduce_groups,
    sum_by_price,
)
from marketframe.operators.series import Series

State = TypeVar("State")


class MergeableReducer(ABC, Generic[State]):
    """A partial/merge/finish reducer. States must be picklable and should be much smaller than their input.

    Attributes:
        columns: The columns that `partial` reads. Unused columns are pruned before the shuffle.
        schema: The fields that `finish` returns, as DDL.
    """

    columns: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]

    @abstractmethod
    def partial(self, batch: pa.RecordBatch) -> State:
        """Aggregate one or more consecutive rows of a group into a partial state."""

    @abstractmethod
    def merge(self, earlier: State, later: State) -> State:
        """Merge the states of two adjacent chunks. Must be associative, but need not be commutative.

        Must not mutate either input, because sliding windows reuse states.
        """

    @abstractmethod
    def finish(self, state: State) -> Mapping[str, Any]:
        """Compute a group's result from its fully merged state."""

    def __call__(self, batches: Batches) -> Mapping[str, Any]:
        """Reduce a whole group in one task, implementing the reducer interface of `reduce_groups`."""
        return self.finish(self.merge_all(map(self.partial, batches)))

    def merge_all(self, states: Iterable[State]) -> State:
        """Merge consecutive states in balanced pairs to avoid copying a growing accumulator at every step."""
        stack: list[State] = []
        for count, state in enumerate(states, 1):
            while count % 2 == 0:
                count = count // 2
                state = self.merge(stack.pop(), state)
            stack.append(state)
        return reduce(
            lambda later, earlier: self.merge(earlier, later), reversed(stack)
        )


def tree_reduce(df: DataFrame, series: Series, reducer: MergeableReducer) -> DataFrame:
    """Reduce each series to one row: its keys followed by the fields of the reducer's schema.

    Each block of the series is first aggregated into a partial state. Each additional span adds a tree
    level with that fan-in, and a final step merges the remaining states of the series.
    """
    keys = list(series.keys)
    columns = list(dict.fromkeys([*keys, series.order, *reducer.columns]))
    if not series.spans:
        return reduce_groups(
            df.select(columns), keys, series.order, reducer, reducer.schema
        )

    def merge_and_serialize(states: Iterable) -> dict[str, bytes]:
        return {"_state": cloudpickle.dumps(reducer.merge_all(states))}

    def deserialize(batches: Batches) -> Iterator:
        return (
            pickle.loads(state.as_py())
            for batch in batches
            for state in batch["_state"]
        )

    block = "_block0"
    level = df.select(*columns, series.block_of(df).alias(block))
    level = reduce_groups(
        level,
        [*keys, block],
        series.order,
        lambda group: merge_and_serialize(map(reducer.partial, group)),
        "_state binary",
    )
    for height, span in enumerate(series.spans[1:], 1):
        child_block, block = block, f"_block{height}"
        level = level.withColumn(block, truncating_divide(child_block, span))
        level = reduce_groups(
            level,
            [*keys, block],
            child_block,
            lambda group: merge_and_serialize(deserialize(group)),
            "_state binary",
        )
    return reduce_groups(
        level,
        keys,
        block,
        lambda group: reducer.finish(reducer.merge_all(deserialize(group))),
        reducer.schema,
    )


class WeightedMedian(MergeableReducer[tuple[int, np.ndarray]]):
    """Compute the lower quantity-weighted median price. The state has one row per distinct price."""

    columns = ("price", "qty")
    schema = "cnt bigint, weighted_median decimal(18,8)"

    def partial(self, batch: pa.RecordBatch) -> tuple[int, np.ndarray]:
        return batch.num_rows, sum_by_price([to_price_levels(batch)])

    def merge(
        self, earlier: tuple[int, np.ndarray], later: tuple[int, np.ndarray]
    ) -> tuple[int, np.ndarray]:
        return earlier[0] + later[0], sum_by_price([earlier[1], later[1]])

    def finish(self, state: tuple[int, np.ndarray]) -> dict[str, Any]:
        return {"cnt": state[0], "weighted_median": compute_weighted_median(state[1])}


class _PricePathState(NamedTuple):
    """Partial state for consecutive prices. `trough` is the minimum ratio of price to running maximum."""

    cnt: int
    first: float
    last: float
    high: float
    low: float
    squares: float
    trough: float


class PricePath(MergeableReducer[_PricePathState]):
    """Compute trade-to-trade realized volatility and maximum drawdown. Prices must be positive.

    Both metrics depend on trade order and on pairs of trades that cross chunk boundaries.
    """

    columns = ("price",)
    schema = "cnt bigint, realized_volatility double, max_drawdown double"

    def partial(self, batch: pa.RecordBatch) -> _PricePathState:
        prices = batch["price"].cast(pa.float64()).to_numpy()
        sum_sq = np.square(np.log(prices[1:] / prices[:-1])).sum()
        trough = (prices / np.maximum.accumulate(prices)).min()
        return _PricePathState(
            len(prices),
            *map(
                float,
                (prices[0], prices[-1], prices.max(), prices.min(), sum_sq, trough),
            ),
        )

    def merge(
        self, earlier: _PricePathState, later: _PricePathState
    ) -> _PricePathState:
        return _PricePathState(
            cnt=earlier.cnt + later.cnt,
            first=earlier.first,
            last=later.last,
            high=max(earlier.high, later.high),
            low=min(earlier.low, later.low),
            squares=earlier.squares
            + math.log(later.first / earlier.last) ** 2
            + later.squares,
            trough=min(earlier.trough, later.low / earlier.high, later.trough),
        )

    def finish(self, state: _PricePathState) -> dict[str, Any]:
        return {
            "cnt": state.cnt,
            "realized_volatility": math.sqrt(state.squares),
            "max_drawdown": state.trough - 1,
        }
