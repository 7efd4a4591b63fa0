"""Missing value imputation."""

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.operators.imputation import (
    compare_fills,
    interpolate,
    score_fills,
    with_fills,
)
from marketframe.operators.series import Series
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_column,
    day,
    make_df,
    collect_rows,
)

UNBLOCKED_SERIES = Series(("key",), "date")
BLOCKED_SERIES = Series(("key",), "date", spans=(30,))


def make_irregular_series_df(spark, **values_by_key):
    """Build series with increasing date spacing, which interpolation must ignore."""
    rows = [
        (key, day(n * n), value)
        for key, values in values_by_key.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, rows, "key string, date date, value double")


def test_leading_and_trailing_gaps(spark):
    filled = with_fills(
        make_irregular_series_df(spark, a=[None, 10, None, None, 16, None]),
        UNBLOCKED_SERIES,
        "value",
    )
    assert collect_column(filled, "method_ffill", "date") == [None, 10, 10, 10, 16, 16]
    assert collect_column(filled, "method_bfill", "date") == [10, 10, 16, 16, 16, None]
    assert_close(
        collect_column(filled, "method_interpolate", "date"), [None, 10, 12, 14, 16, 16]
    )


@pytest.mark.parametrize("series", [UNBLOCKED_SERIES, BLOCKED_SERIES])
@given(values=st.lists(st.none() | st.integers(-50, 50), min_size=12, max_size=30))
def test_fills_match_pandas(spark, series, values):
    observed = pd.Series(values, dtype=float)
    filled_pdf = pd.concat(
        [observed, observed.ffill(), observed.bfill(), observed.interpolate()], axis=1
    )
    filled_rows = filled_pdf.astype(object).where(filled_pdf.notna(), None).values
    expected = [("a", day(n * n), *row) for n, row in enumerate(filled_rows)]
    actual = with_fills(
        make_irregular_series_df(spark, a=values, other=[99] * 40), series, "value"
    )
    assert_same_rows(actual.where(F.col("key") == "a"), expected)


def test_interpolate_replaces_the_column_in_place(spark):
    filled = interpolate(
        make_irregular_series_df(spark, a=[1, None, 3]), UNBLOCKED_SERIES, "value"
    )
    assert_same_rows(filled, [("a", day(0), 1), ("a", day(1), 2), ("a", day(4), 3)])


def test_masking_selects_exact_row_count_and_is_deterministic_per_seed(spark):
    def get_masked_rows(df, series=UNBLOCKED_SERIES, seed=42):
        comparison = compare_fills(df, series, "value", blanks=5, seed=seed)
        return sorted(
            collect_rows(
                comparison.where("blanked").select("key", "date", "value_missing")
            )
        )

    baseline = get_masked_rows(make_irregular_series_df(spark, a=range(40)))
    assert [masked_value for _, _, masked_value in baseline] == [None] * 5
    with_short_series = get_masked_rows(
        make_irregular_series_df(spark, b=range(3), a=range(40)).repartition(7),
        BLOCKED_SERIES,
    )
    assert with_short_series == [
        *baseline,
        *(("b", day(n * n), None) for n in range(3)),
    ]
    assert (
        get_masked_rows(make_irregular_series_df(spark, a=range(40)), seed=1)
        != baseline
    )


def test_score_fills_uses_leave_one_out_on_interior_values(spark):
    scores = score_fills(
        make_irregular_series_df(spark, a=[1, None, 2, 5, 6], too_short=[1, 2]),
        UNBLOCKED_SERIES,
        "value",
    )
    assert_same_rows(
        scores,
        [
            ("a", "ffill", 2, 2.0, 5**0.5),
            ("a", "bfill", 2, 2.0, 5**0.5),
            ("a", "interpolate", 2, 1.0, 1.0),
        ],
    )
