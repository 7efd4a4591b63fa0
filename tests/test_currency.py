"""Currency conversion and as-of joins."""

import random
from datetime import timedelta

import pytest

from marketframe.operators.asof import asof_join
from marketframe.operators.currency import chain_rates, convert_currency
from marketframe.operators.series import Series
from tests.support import (
    assert_close,
    assert_same_rows,
    at,
    collect_column,
    day,
    make_df,
)


def rates(spark, rows):
    return make_df(spark, rows, "base string, quote string, date date, rate double")


@pytest.mark.parametrize(
    ("lifetime_days", "expected"),
    [(7, [None, 90, 180, 46, 92, None]), (0, [None, 90, None, 46, None, None])],
)
def test_rate_applies_until_expiry_and_never_retroactively(
    spark, lifetime_days, expected
):
    rate_rows = [
        ("USD", "EUR", day(2), 0.90),
        ("USD", "EUR", day(6), 0.92),
        ("EUR", "USD", day(1), 1.1),
    ]
    closes = {1: 100, 2: 100, 3: 200, 6: 50, 13: 100, 14: 100}
    prices = make_df(
        spark,
        [(day(n), close) for n, close in closes.items()],
        "date date, close double",
    )
    converted = convert_currency(
        prices, rates(spark, rate_rows), ["close"], "USD", "EUR", lifetime_days
    )
    assert converted.columns == ["date", "close", "usd_eur", "close_eur"]
    assert_close(collect_column(converted, "close_eur", "date"), expected)


def test_chain_rates_uses_shortest_path_and_breaks_ties_by_currency_code(spark):
    direct_rates = [
        ("USD", "B", 2),
        ("USD", "B1", 3),
        ("B", "C", 5),
        ("B1", "C", 7),
        ("D", "C", 4),
        ("X", "Y", 1),
    ]
    cyclic_rates = [
        ("D", "E", 2),
        ("E", "D", 9),
        ("E", "F", 2),
        ("F", "G", 2),
        ("G", "E", 2),
    ]
    rows = [
        (base, quote, day(1), rate) for base, quote, rate in direct_rates + cyclic_rates
    ] + [("B", "C", day(2), 5)]
    assert_same_rows(
        chain_rates(rates(spark, rows), "USD").select("path", "hops", "rate"),
        [
            ("USD>B", 1, 2),
            ("USD>B1", 1, 3),
            ("USD>B>C", 2, 10),
            ("USD>B>C>D", 3, 2.5),
            ("USD>B>C>D>E", 4, 5),
            ("USD>B>C>D>E>F", 5, 10),
            ("USD>B>C>D>E>G", 5, 2.5),
        ],
    )


@pytest.mark.parametrize(
    ("descending", "tolerance"), [(False, None), (False, 4), (True, 4)]
)
def test_asof_join_matches_brute_force_search(spark, descending, tolerance):
    rng = random.Random(5)
    left = [(rng.choice("abc"), rng.randrange(100), row_id) for row_id in range(300)]
    right = [(key, second) for key in "abz" for second in rng.sample(range(100), 12)]

    def find_match(key, second):
        ages = {
            other: (other - second if descending else second - other)
            for k, other in right
            if k == key
        }
        candidates = [
            other for other, age in ages.items() if 0 <= age <= (tolerance or 100)
        ]
        return min(candidates, key=ages.get, default=None)

    schema = "key string, ts timestamp_ntz, value int"
    joined = asof_join(
        make_df(
            spark, [(key, at(second), row_id) for key, second, row_id in left], schema
        ),
        make_df(spark, [(key, at(second), second) for key, second in right], schema),
        Series(("key",), "ts", (3_000,), descending),
        "match",
        tolerance and timedelta(seconds=tolerance),
    )
    expected = [(row_id, find_match(key, second)) for key, second, row_id in left]
    assert_same_rows(joined.selectExpr("value", "match.value AS matched"), expected)
