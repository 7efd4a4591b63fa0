"""Tests that operators on a block-partitioned series match a sequential row-by-row computation."""

from decimal import Decimal
from itertools import accumulate as running

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketframe.functions.numbers import AMOUNT_TOTAL
from marketframe.operators.resample import fill_series_gaps
from marketframe.operators.series import (
    LastNonNull,
    Series,
    RunningSum,
    accumulate,
    with_bounded_window,
    with_row_number,
    with_previous,
)
from tests.support import assert_same_rows, at, collect_column, day, make_df

SPANS = [(), (5,), (4, 3), (1, 2, 2)]

# Generate a mix of consecutive and sparse positions, with frequent null values.
positions_strategy = st.sets(
    st.integers(-30, 30) | st.integers(-200, 200), min_size=25, max_size=70
).map(sorted)
series_rows_strategy = positions_strategy.flatmap(
    lambda positions: st.tuples(
        *(st.tuples(st.just(n), st.none() | st.integers(-9, 9)) for n in positions)
    )
)
tables = st.fixed_dictionaries(
    {"a": series_rows_strategy, "b": series_rows_strategy, "lone": st.just([(3, None)])}
)


def make_series_df(spark, table):
    rows = [
        (key, position, value)
        for key, series_rows in table.items()
        for position, value in series_rows
    ]
    return make_df(spark, rows, "key string, position bigint, value bigint")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("spans", SPANS)
@given(table=tables)
def test_accumulate_computes_running_sum_and_last_non_null(
    spark, spans, descending, table
):
    expected = []
    for key, series_rows in table.items():
        total, last_non_null = 0, None
        for position, value in sorted(series_rows, reverse=descending):
            total = total + (value or 0)
            last_non_null = last_non_null if value is None else value
            expected.append((key, position, value, total, last_non_null))
    columns = {"total": RunningSum("value", LongType()), "known": LastNonNull("value")}
    actual_df = accumulate(
        make_series_df(spark, table),
        Series(("key",), "position", spans, descending),
        columns,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("spans", "reach"), [((), 1), ((5,), 1), ((4, 3), 1), ((12, 2), 2), ((2, 2, 2), 3)]
)
@given(table=tables)
def test_lag_and_lead_cross_block_boundaries(spark, spans, reach, table):
    expected = []
    for key, series_rows in table.items():
        padded = (
            [None] * reach + [position for position, _ in series_rows] + [None] * reach
        )
        expected += [
            (key, *row, padded[n], padded[n + 2 * reach])
            for n, row in enumerate(series_rows)
        ]
    actual_df = with_bounded_window(
        make_series_df(spark, table),
        Series(("key",), "position", spans),
        reach,
        lambda window: {
            "behind": F.lag("position", reach).over(window),
            "ahead": F.lead("position", reach).over(window),
        },
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("spans", [(), (4,)])
def test_fill_series_gaps_handles_gaps_longer_than_block(spark, spans):
    table = {"a": [(-3, 1), (-2, None), (1, 5), (15, 7)], "lone": [(3, 2)]}
    series = Series(("key",), "position", spans)
    observed = dict(table["a"])
    forward_filled = running(
        (observed.get(n, "gap") for n in range(-3, 16)),
        lambda acc, x: acc if x == "gap" else x,
    )
    expected = [
        ("a", n, observed.get(n), filled_value)
        for n, filled_value in enumerate(forward_filled, -3)
    ]
    df = make_series_df(spark, table).withColumn("held", F.col("value"))
    assert_same_rows(
        fill_series_gaps(df, series, {"held": F.col("value")}),
        [*expected, ("lone", 3, 2, 2)],
    )


def test_decimal_running_sum_preserves_scale_across_block_levels(spark):
    unit = Decimal("0.00000001")
    df = make_df(
        spark, [(n, unit) for n in range(40)], "position int, value decimal(18,8)"
    )
    totals_df = accumulate(
        df,
        Series((), "position", (2, 2, 2)),
        {"total": RunningSum("value", AMOUNT_TOTAL)},
    )
    assert collect_column(totals_df, "total", "position") == [
        unit * n for n in range(1, 41)
    ]


@pytest.mark.parametrize(("dtype", "moment"), [("date", day), ("timestamp_ntz", at)])
def test_block_partitioning_supports_dates_and_timestamps(spark, dtype, moment):
    time_values = [moment(n) for n in (1, 2, 3, 9, 10, 4000)]
    df = make_df(spark, [(value,) for value in time_values], f"moment {dtype}")
    series = Series((), "moment", (3,))
    assert collect_column(with_row_number(df, series), "position", "moment") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    lagged_df = with_previous(df, series, {"before": "moment"})
    assert collect_column(lagged_df, "before", "moment") == [None, *time_values[:-1]]
