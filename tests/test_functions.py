"""Numeric and date/time column expressions."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest

from marketframe.functions.numbers import (
    amount_units,
    are_amounts,
    finite,
    parse_count,
    parse_integer,
    parse_number,
)
from marketframe.functions.times import (
    HOUR,
    PERIODS,
    from_epoch,
    interval_start,
    parse_date,
    parse_time,
    time_literal,
    to_epoch,
)
from tests.odd_tables import INVALID_AMOUNTS, OUT_OF_RANGE_AMOUNTS
from tests.support import make_df, to_epoch_millis, collect_rows


@pytest.fixture
def evaluate(spark):
    def apply(function, values, dtype="string"):
        df = make_df(spark, [(value,) for value in values], f"value {dtype}")
        return [result for (result,) in collect_rows(df.select(function("value")))]

    return apply


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    values = [1.5, 0.0, -2.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(finite, values, "double") == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]


def test_amount_validation_requires_full_match(evaluate):
    assert all(evaluate(are_amounts, ["0", "007", "9999999999.99999999", "0.00000001"]))
    assert not any(evaluate(are_amounts, INVALID_AMOUNTS + OUT_OF_RANGE_AMOUNTS))


def test_amount_with_embedded_space_is_not_treated_as_two_amounts(spark):
    df = make_df(spark, [("1 2", None), ("1 2", ""), ("1", "2")], "a string, b string")
    assert collect_rows(df.where(are_amounts("a", "b"))) == [("1", "2")]


def test_amount_units_preserves_precision(evaluate):
    amounts = [Decimal("9999999999.99999999"), Decimal("0.00000001")]
    assert evaluate(amount_units, amounts, "decimal(18,8)") == [10**18 - 1, 1]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_number,
            {"1.5": 1.5, "-.5": -0.5, " 2e3 ": 2000.0},
            ["None", "-", "1d", "0x1p3", "1e999"],
        ),
        (parse_integer, {"12": 12, "-3": -3}, ["1.0", " 1", "9" * 20]),
        (
            parse_count,
            {"1200.0": 1200, "1.2e3": 1200, str(2**62 + 1): 2**62 + 1},
            ["n/a", "1e30"],
        ),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "2024", "0000-01-01"],
        ),
        (
            parse_time,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00Z",
            ],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(evaluate, parse, readable, unreadable):
    assert evaluate(parse, readable) == list(readable.values())
    assert set(evaluate(parse, [*unreadable, "", None])) == {None}


def test_epoch_conversions_ignore_the_session_time_zone(evaluate):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1000)
    timestamps = [dst_gap_timestamp, datetime(1969, 12, 31, 23, 59, 59)]
    epoch_millis = [to_epoch_millis(ts) for ts in timestamps]
    assert evaluate(from_epoch, epoch_millis, "bigint") == timestamps
    assert evaluate(to_epoch, timestamps, "timestamp_ntz") == epoch_millis
    hours = evaluate(
        lambda time: interval_start(time, HOUR), timestamps, "timestamp_ntz"
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_time_literal_converts_an_aware_time_to_utc(evaluate):
    noon_in_paris = datetime(2024, 1, 1, 12, tzinfo=timezone(HOUR))
    assert evaluate(lambda _: time_literal(noon_in_paris), [""]) == [
        datetime(2024, 1, 1, 11)
    ]


@pytest.mark.parametrize("name", PERIODS)
def test_period_end_dates_match_pandas(evaluate, name):
    days = [date(1968, 1, 1) + timedelta(days=n) for n in range(0, 21_000, 13)]
    period = PERIODS[name]
    expected = [pd.Period(day, name[0].upper()).end_time.date() for day in days]
    assert (
        evaluate(lambda day: period.last_day(period.number(day)), days, "date")
        == expected
    )
