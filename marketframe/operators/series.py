"""Exact window calculations over ordered rows with heavily skewed keys.

A Spark window sends all rows of a key to one task. That is fine for a daily series, whose
length is bounded by the calendar, but not for trades, where one symbol can be a third of the table.
A `Series` with `spans` is therefore split into blocks by its order column. Windows run within each
block, and only a few rows per block are passed to a coarser level that combines the results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, TimestampNTZType

from marketframe.functions.columns import ColumnOrName, first_known, last_known
from marketframe.functions.numbers import truncating_divide
from marketframe.functions.times import to_epoch


@dataclass(frozen=True)
class Series:
    """Defines how a table's rows are partitioned and ordered into series.

    Attributes:
        keys: Columns that identify a series. Never null.
        order: An integer, date or timestamp column, unique within a series and never null.
        spans: Block widths, finest first. The first is in units of `order` (days for a date,
            milliseconds for a timestamp); each later one is in blocks of the previous level.
            Without spans, one task handles a whole series.
        descending: Whether the series is sorted by `order` descending.
        block: A precomputed column with each row's finest-level block id. If the table is bucketed by
            this column and the keys, the rows need no shuffle.
    """

    keys: tuple[str, ...]
    order: str
    spans: tuple[int, ...] = ()
    descending: bool = False
    block: str | None = None

    def window(self, *block_columns: str) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any `block_columns`."""
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*self.keys, *block_columns).orderBy(
            direction(self.order)
        )

    def reversed(self) -> "Series":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def block_of(self, df: DataFrame) -> Column:
        """Return the finest-level block id for each row of `df`."""
        if self.block:
            return F.col(self.block)
        match df.schema[self.order].dataType:
            case DateType():
                ordinal = F.unix_date(self.order)
            case TimestampNTZType():
                ordinal = to_epoch(self.order)
            case _:
                ordinal = F.col(self.order)
        # For a nullable join key, Spark would add a null filter to some branches of the plan, and
        # branches that differ no longer share their scan and shuffle.
        return F.coalesce(truncating_divide(ordinal, self.spans[0]), F.lit(0))


# After deduplicating revisions, these have at most one row per day: 36,525 rows in a century.
STOCK_DAYS = Series(("symbol",), "date")
INDEX_MONTHS = Series(("series_id",), "date")
PAIR_DAYS = Series(("base", "quote"), "date")

# A task processes 16,384 trades or 4 million block summaries of a symbol at a time, and the top level
# has one row per 69 billion ids, so sparse ids are as safe as dense ones.
SYMBOL_TRADES = Series(("symbol",), "trade_id", spans=(2**14, 2**22))


@dataclass(frozen=True)
class RunningSum:
    """The running sum of `value`; nulls count as 0.

    Every level is cast to `dtype`, because Spark increases decimal precision with each sum and
    reduces the scale once precision reaches 38 digits.
    """

    value: ColumnOrName
    dtype: DataType

    def over(self, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(self.value).over(frame), F.lit(0)).cast(self.dtype)

    def of_block(self, series: Series) -> Column:
        return F.sum(self.value).cast(self.dtype)

    def combine(self, prefix: Column, in_block: Column) -> Column:
        return (prefix + in_block).cast(self.dtype)


@dataclass(frozen=True)
class LastNonNull:
    """The most recent non-null `value`."""

    value: ColumnOrName

    def over(self, frame: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(frame)

    def of_block(self, series: Series) -> Column:
        return (first_known if series.descending else last_known)(
            self.value, series.order
        )

    def combine(self, prefix: Column, in_block: Column) -> Column:
        return F.coalesce(in_block, prefix)


@dataclass(frozen=True)
class RunningMax:
    """The running maximum of `value`."""

    value: ColumnOrName

    def over(self, frame: WindowSpec) -> Column:
        return F.max(self.value).over(frame)

    def of_block(self, series: Series) -> Column:
        return F.max(self.value)

    def combine(self, prefix: Column, in_block: Column) -> Column:
        return F.greatest(prefix, in_block)


Accumulator = RunningSum | LastNonNull | RunningMax


def accumulate(
    df: DataFrame,
    series: Series,
    columns: Mapping[str, Accumulator],
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative aggregates over each series, up to and including the current row.

    The columns of `per_key`, which has one row for every series, are added too. They are joined
    via the block summaries, which avoids shuffling the rows by key.
    """
    return _accumulate(df, series, columns, Window.currentRow, per_key)


def _accumulate(
    df: DataFrame,
    series: Series,
    columns: Mapping[str, Accumulator],
    frame_end: int,
    per_key: DataFrame | None = None,
) -> DataFrame:
    def join_per_key(input_df: DataFrame) -> DataFrame:
        return (
            input_df if per_key is None else input_df.join(per_key, list(series.keys))
        )

    def apply_window(input_df: DataFrame, *block_columns: str) -> DataFrame:
        frame = series.window(*block_columns).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return input_df.withColumns(
            {name: acc.over(frame) for name, acc in columns.items()}
        )

    if not series.spans:
        return join_per_key(apply_window(df))

    block_column = f"_block{len(series.spans)}"
    prefix_columns = {name: f"{block_column}_{name}" for name in columns}
    blocks = df.withColumn(block_column, series.block_of(df))
    summaries = blocks.groupBy(*series.keys, block_column).agg(
        *(
            acc.of_block(series).alias(prefix_columns[name])
            for name, acc in columns.items()
        )
    )
    prefix_aggregates = _accumulate(
        summaries,
        replace(series, order=block_column, spans=series.spans[1:], block=None),
        {
            prefix_columns[name]: replace(acc, value=prefix_columns[name])
            for name, acc in columns.items()
        },
        frame_end=-1,
    )
    combined = {
        name: acc.combine(F.col(prefix_columns[name]), F.col(name))
        for name, acc in columns.items()
    }
    # Apply the window first so that the join reuses its shuffle and sort.
    joined = apply_window(blocks, block_column).join(
        join_per_key(prefix_aggregates), [*series.keys, block_column]
    )
    result = joined.withColumns(combined).drop(block_column, *prefix_columns.values())
    return result.select(*dict.fromkeys([*df.columns, *result.columns]))


def with_bounded_window(
    df: DataFrame,
    series: Series,
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look at most `reach` rows back or ahead.

    Interior rows are computed within their block. Rows within `reach` of a block boundary depend only
    on rows within `2 * reach` of a boundary, so only those are passed to the next level.
    """
    if not series.spans:
        return df.withColumns(columns(series.window()))

    distance_column = f"_depth{len(series.spans)}"
    window = series.window("_block")
    block_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window)
    # Repartition before the plan branches so that both branches reuse the same shuffle.
    blocks = df.withColumn("_block", series.block_of(df)).repartition(
        *series.keys, "_block"
    )
    boundary_distance = {
        distance_column: F.least(
            position, F.count("*").over(block_frame) - position + 1
        )
    }

    interior = blocks.withColumns({**boundary_distance, **columns(window)}).filter(
        F.col(distance_column) > reach
    )
    boundary_input = (
        blocks.withColumns(boundary_distance)
        .filter(F.col(distance_column) <= 2 * reach)
        .drop("_block")
    )
    finest, *coarser = series.spans
    spans = (finest * coarser[0], *coarser[1:]) if coarser else ()
    boundary = with_bounded_window(
        boundary_input, replace(series, spans=spans, block=None), reach, columns
    )
    return (
        interior.drop("_block")
        .unionByName(boundary.filter(F.col(distance_column) <= reach))
        .drop(distance_column)
    )


def with_previous(
    df: DataFrame, series: Series, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add values from the previous row (lag); `columns` maps output names to source columns."""
    return with_bounded_window(
        df,
        series,
        reach=1,
        columns=lambda window: {
            name: F.lag(value).over(window) for name, value in columns.items()
        },
    )


def with_next(
    df: DataFrame, series: Series, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add values from the next row (lead); `columns` maps output names to source columns."""
    return with_bounded_window(
        df,
        series,
        reach=1,
        columns=lambda window: {
            name: F.lead(value).over(window) for name, value in columns.items()
        },
    )


def with_row_number(df: DataFrame, series: Series, name: str = "position") -> DataFrame:
    """Add a 1-based row number within each series."""
    return accumulate(df, series, {name: RunningSum(F.lit(1), LongType())})
