"""Apply a user-defined Python reducer to each group of a DataFrame."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import groupby, islice, pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions.numbers import UNITS_PER_AMOUNT

Batches = Iterator[pa.RecordBatch]
Reducer = Callable[[Batches], Mapping[str, Any]]

WEIGHTED_MEDIAN_SCHEMA = "cnt bigint, weighted_median decimal(18,8)"

_ROWS_PER_BATCH = 10_000
_QTY_SPLIT_BASE = 2**30
_UNIT_SCALE = pa.scalar(UNITS_PER_AMOUNT, pa.decimal128(9))


def reduce_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, reducer: Reducer, schema: str
) -> DataFrame:
    """Reduce each group to one row: its `keys` followed by the `schema` fields returned by `reducer`.

    The reducer receives a group as a stream of Arrow batches sorted by `order_by`. Spark's sort can
    spill, so a group need not fit in memory, but each group is processed by a single task. Use
    `mergeable.tree_reduce` to parallelize reducers whose partial results can be merged.
    """
    return map_groups(df, keys, order_by, lambda group: [reducer(group)], schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[Batches], Iterable[Mapping[str, Any]]],
    schema: str,
) -> DataFrame:
    """Like `reduce_groups`, but `func` may return any number of rows per group."""
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in _split_by_keys(batch, keys))
        groups = groupby(
            chunks, lambda chunk: {name: chunk[name][0].as_py() for name in keys}
        )
        rows = (
            {**key_values, **row} for key_values, group in groups for row in func(group)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(map_partition, output_schema)
    )


def wrap_pandas_reducer(
    reducer: Callable[[pd.DataFrame], Mapping[str, Any]],
) -> Reducer:
    """Adapt a reducer that takes a whole group as a pandas DataFrame. Each group must fit in memory."""
    return lambda batches: reducer(pa.Table.from_batches(batches).to_pandas())


def weighted_median_price(trades: Batches) -> dict[str, Any]:
    """Reduce trades to their count and the lowest price at or below which at least half the quantity traded."""
    count, levels = 0, []
    for batch in trades:
        count += batch.num_rows
        levels.append(to_price_levels(batch))
        if sum(map(len, levels)) > 2 * len(levels[0]):
            levels = [sum_by_price(levels)]
    return {
        "cnt": count,
        "weighted_median": compute_weighted_median(sum_by_price(levels)),
    }


def to_price_levels(trades: pa.RecordBatch) -> np.ndarray:
    """Convert price and quantity to integer units. Quantity is split into high and low parts so sums cannot overflow."""
    return np.column_stack(
        [
            _to_units(trades["price"]),
            *np.divmod(_to_units(trades["qty"]), _QTY_SPLIT_BASE),
        ]
    )


def compute_weighted_median(levels: np.ndarray) -> Decimal | None:
    """The weighted median of levels that are summed by price; None if nothing traded."""
    cumulative_qty = levels[:, 1:].cumsum(axis=0)

    def combine_parts(qty_parts: np.ndarray) -> int:
        return int(qty_parts[0]) * _QTY_SPLIT_BASE + int(qty_parts[1])

    total = combine_parts(cumulative_qty[-1])
    median = (
        Decimal(
            int(
                levels[
                    bisect_left(cumulative_qty, (total + 1) // 2, key=combine_parts), 0
                ]
            )
        )
        / UNITS_PER_AMOUNT
    )
    return median if total else None


def sum_by_price(levels: Sequence[np.ndarray]) -> np.ndarray:
    """Group by price (the first column) and sum the other columns. The result is sorted by price."""
    rows = np.concatenate(levels)
    rows = rows[rows[:, 0].argsort()]
    prices, starts = np.unique(rows[:, 0], return_index=True)
    return np.column_stack([prices, np.add.reduceat(rows[:, 1:], starts)])


def _split_by_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> list[pa.RecordBatch]:
    """Split a sorted batch wherever any key column changes."""
    codes = [
        batch[name].dictionary_encode("encode").indices.to_numpy() for name in keys
    ]
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    return [batch[start:stop] for start, stop in pairwise([*starts, batch.num_rows])]


def _to_units(amounts: pa.Array) -> np.ndarray:
    return pc.multiply(amounts, _UNIT_SCALE).cast(pa.int64()).to_numpy()
