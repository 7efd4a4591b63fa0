"""Small landed tables covering edge cases. All names, values and responses are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from marketframe.sources import landed
from tests.support import to_epoch_millis

_random = random.Random(7)

MIDNIGHT = datetime(2024, 3, 1)
STOCKS = ("ACME", "BRK.B", "a b", "Ünï-😀", "")
DOWNLOAD_TIMES = (
    datetime(2023, 12, 5, 21),
    datetime(2024, 1, 15, 23, 59, 59, 999999),
    datetime(2024, 1, 16),
    datetime(2024, 2, 1),
)
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)
INVALID_AMOUNTS = (
    None,
    "",
    "n/a",
    "-1",
    "+1",
    " 1",
    "1\n",
    "1.",
    ".5",
    "1e3",
    "1,204.50",
    "1 2",
    "٣",
)
OUT_OF_RANGE_AMOUNTS = ("0.123456789", "12345678901", "00000000001")


def _maybe_edge_case(probability, edge_cases, default):
    return _random.choice(edge_cases) if _random.random() < probability else default


def _number(low, high, invalid_probability=0.12):
    return _maybe_edge_case(
        invalid_probability, INVALID_NUMBERS, round(_random.uniform(low, high), 4)
    )


def _sample_download_times():
    return _random.sample(DOWNLOAD_TIMES, _random.choice([1, 1, 1, 2, 3]))


def _duplicate_and_shuffle(rows):
    """Duplicate a sample of the rows and return all rows in random order."""
    rows = [*rows, *_random.sample(rows, len(rows) // 8)]
    _random.shuffle(rows)
    return rows


def _sample_days(start_date, n_days, fraction):
    return [
        start_date + timedelta(days=n)
        for n in range(n_days)
        if _random.random() < fraction
    ]


def _generate_prices():
    dates_by_symbol = {
        "ACME": _sample_days(date(2023, 5, 20), 270, 0.7),
        "BRK.B": _sample_days(date(2009, 12, 25), 20, 0.8)
        + _sample_days(date(2023, 9, 25), 12, 0.9),
        "a b": _sample_days(date(2021, 12, 1), 800, 0.04),
        "Ünï-😀": _sample_days(date(1969, 12, 20), 25, 0.6),
        "": [date(2023, 9, 30)],
    }
    rows = [
        (
            symbol,
            day,
            *(_number(90, 110) for _ in range(5)),
            _maybe_edge_case(0.1, [None, -1, 0], 500),
            fetched_at,
        )
        for symbol, days in dates_by_symbol.items()
        for day in days
        for fetched_at in _sample_download_times()
    ]
    null_prices = [
        ("VOID", day, *[None] * 6, DOWNLOAD_TIMES[0])
        for day in _sample_days(date(2023, 8, 1), 70, 0.1)
    ]
    rounding_ties = [
        (
            "HALF",
            date(2023, 8, 1),
            0.0625,
            2.0635,
            -0.0005,
            1.0015,
            7.5,
            1,
            DOWNLOAD_TIMES[3],
        )
    ]
    identical_series = [
        (symbol, day, *[100.0 + day.toordinal() ** 2 % 7] * 5, 500, DOWNLOAD_TIMES[0])
        for symbol in ("TWIN", "twin")
        for day in dates_by_symbol["ACME"]
    ]
    return _duplicate_and_shuffle(rows + null_prices + rounding_ties) + identical_series


def _generate_cpi():
    months_by_series = {
        "headline": [
            (year, month) for year in (2009, 2010, 2022, 2023) for month in range(1, 13)
        ],
        "odd months": [
            (year, month) for year in range(2015, 2023) for month in range(1, 13, 2)
        ],
        "short": [(2016, 1), (2016, 2), (2017, 2)],
        "Headline": [(2023, 6)],
    }
    return _duplicate_and_shuffle(
        [
            (
                series,
                date(year, month, day),
                year,
                period_type,
                _number(200, 210),
                fetched_at,
            )
            for series, published_months in months_by_series.items()
            for year, month in published_months
            for period_type, day in [
                ("monthly", 1),
                ("monthly", 15),
                ("annual", 1),
                ("Monthly", 1),
            ]
            if _random.random()
            < (0.9 if (period_type, day) == ("monthly", 1) else 0.15)
            for fetched_at in _sample_download_times()
        ]
    )


def _generate_fx_rates():
    recent_start = date(2024, 2, 15)
    dates_by_pair = {
        ("USD", "EUR"): _sample_days(date(2010, 12, 27), 8, 1)
        + _sample_days(date(2023, 6, 1), 280, 0.3),
        ("USD", "JPY"): [date(2024, 2, 21)],
        **{
            pair: _sample_days(recent_start, 20, 0.8)
            for pair in [
                ("USD", "GBP"),
                ("USD", "GB"),
                ("USD", "USD"),
                ("EUR", "USD"),
                ("EUR", "QA"),
                ("GBP", "QA"),
                ("GB", "QA"),
                ("QB", "QA"),
                ("QB", "QC"),
                ("QC", "QB"),
                ("QD", "QC"),
                ("QX", "QY"),
            ]
        },
    }
    return _duplicate_and_shuffle(
        [
            (*pair, day, _number(0.5, 2), fetched_at)
            for pair, days in dates_by_pair.items()
            for day in days
            for fetched_at in _sample_download_times()
        ]
    )


def _generate_profiles():
    first, second, third, _ = DOWNLOAD_TIMES
    return _duplicate_and_shuffle(
        [
            (
                "ACME",
                first,
                {"sector": "Energy", "website": "old", "shares_outstanding": "5"},
            ),
            (
                "ACME",
                second,
                {
                    "sector": "Tech",
                    "shares_outstanding": "1000",
                    "summary": "é" * 30_000,
                },
            ),
            ("ACME", third, {}),
            ("BRK.B", first, {"sector": None, "shares_outstanding": "1" * 19}),
            ("BRK.B", second, None),
            (
                "a b",
                first,
                {"sector": "", "shares_outstanding": "12\n", "": " padded "},
            ),
            ("", first, {"shares_outstanding": "007"}),
            ("UNPRICED", first, {"name": "n/a"}),
        ]
    )


def _generate_company_events():
    return _duplicate_and_shuffle(
        [
            (symbol, day, event_type, _number(0.1, 3, 0.3), fetched_at)
            for symbol in STOCKS[:3]
            for day in sorted(
                {*_sample_days(date(2023, 5, 1), 400, 0.06), MIDNIGHT.date()}
            )
            for event_type in _random.sample(
                ["dividend", "split", "earnings", "Dividend"], 2
            )
            for fetched_at in _sample_download_times()
        ]
    )


def _generate_fundamentals():
    period_ends = [
        date(year, month, 30) for year in (2022, 2023, 2024) for month in (3, 6, 9, 12)
    ]
    return _duplicate_and_shuffle(
        [
            (
                symbol,
                end,
                freq,
                item,
                _maybe_edge_case(0.1, [None], Decimal(_random.randint(-99, 999)) / 4),
                fetched_at,
            )
            for symbol in STOCKS
            for end in period_ends
            for freq in ("annual", "quarterly", "Annual")
            for item, probability in [
                ("revenue", 0.5),
                ("net_income", 0.9),
                ("gross_profit", 0.3),
                ("tax", 0.5),
            ]
            if _random.random() < probability
            for fetched_at in _sample_download_times()
        ]
    )


def _random_timestamp():
    """Return a timestamp in the three days around `MIDNIGHT`, often within a microsecond of an hour boundary."""
    boundary = MIDNIGHT - timedelta(hours=_random.choice([0, 1, 24, 25]))
    near_boundary = boundary + timedelta(microseconds=_random.choice([-1, 0, 0, 1]))
    return _maybe_edge_case(
        0.3, [near_boundary], MIDNIGHT + timedelta(minutes=_random.randint(-2800, 300))
    )


def _generate_trades():
    ids_by_symbol = {
        "BTCUSD": [n for n in range(16_300, 16_500) if n % 37],
        "ETHEUR": [n * 2**35 + n for n in range(-30, 60)],
        "ÄUSD": [7],
    }

    def sample_amount(*choices):
        return _maybe_edge_case(
            0.06, INVALID_AMOUNTS + OUT_OF_RANGE_AMOUNTS, _random.choice(choices)
        )

    rows = [
        (
            symbol,
            trade_id,
            to_epoch_millis(_random_timestamp()),
            sample_amount("0", *(f"{_random.uniform(99, 101):.8f}" for _ in range(20))),
            sample_amount("0", "0.1", "0.10000000", "0.99999999", "0.00000001", "003"),
            sample_amount(
                "0", "12500", "49999.99999999", "0.00000001", "50000", "170000.5", "900"
            ),
            False,
            None,
        )
        for symbol, trade_ids in ids_by_symbol.items()
        for trade_id in trade_ids
    ]
    largest = "9999999999.99999999"
    max_rows = [
        ("HUGEUSD", n, to_epoch_millis(MIDNIGHT), largest, largest, largest, True, True)
        for n in range(120)
    ]
    zero_qty_rows = [
        (
            "IDLEUSD",
            n,
            to_epoch_millis(MIDNIGHT) + n * 60_000,
            "5",
            "0",
            "0",
            True,
            True,
        )
        for n in range(4)
    ]
    return _duplicate_and_shuffle(
        [
            *rows,
            *max_rows,
            *zero_qty_rows,
            ("JUNKUSD", 1, to_epoch_millis(MIDNIGHT), None, "x", "", None, None),
        ]
    )


def _generate_coin_quotes():
    coins = ["bitcoin"] * 5 + [
        "bitcoin-2",
        "ether",
        "ether",
        "umlaut",
        "unlisted",
        "no-supply",
        "zero",
    ]
    rows = [
        (
            seq,
            _random.choice(coins),
            _random.choice(["usd", "usd", "eur", "eur", "USD", "gbp", "jpy", "qrx"]),
            _random_timestamp(),
            _maybe_edge_case(
                0.15,
                [None, Decimal(0), Decimal(-1)],
                Decimal(_random.randint(1, 10**10)) / 10**8,
            ),
            _maybe_edge_case(0.15, [None], Decimal(_random.randint(0, 10**6)) / 100),
        )
        for seq in range(500)
    ]
    # Market caps that either tie or differ only beyond double precision.
    large_cap_rows = [
        (1000 + 2 * n + offset, coin, currency, MIDNIGHT, Decimal("1.00000001"), None)
        for n, coin in enumerate(["giant-a", "giant-b", "Giant-c"])
        for offset, currency in enumerate(["usd", "eur"])
    ]
    return _duplicate_and_shuffle(rows + large_cap_rows)


def _generate_coin_searches():
    coins = [None, "", "bitcoin", "bitcoin", "Bitcoin", "ether", "unlisted", *"abcdé"]
    return _duplicate_and_shuffle(
        [
            (search_id, _random.choice(coins), _random_timestamp())
            for search_id in range(200)
        ]
    )


ASSETS = [
    ("bitcoin", "btc", " Bitcoin ", " DeFi ", 21_000_000),
    ("bitcoin-2", "btc", "Bitcoin", "defi", 5),
    ("ether", "eth", "Éther 🚀", "", 100),
    ("umlaut", "ä", "Umlaut", None, 1),
    ("no-supply", "nos", "No Supply", "\tdefi", None),
    ("zero", "zro", "Zero", "storage", 0),
    ("never-quoted", "nq", "Never", "storage", 9),
    ("giant-a", "ga", "Giant", "giants", 2**62),
    ("giant-b", "gb", "Giant", "giants", 2**62 + 1),
    ("Giant-c", "gc", "Giant", "giants", 2**62),
]

FAILED_BODIES = (
    None,
    "",
    " \t\r\n",
    "{}",
    '{"Information": "Trop de requ\\u00eates, r\\u00e9essayez"}',
    '{"Information": 5}',
    '{"error": "unknown symbol"}',
    '{"error": "x", "code": 1}',
    '{"Meta": {"a": "b"}, "Series (daily)": {"2024-01-02": {"op',
    "<html>Upstream failed</html>",
    '"text"',
    "[]",
)


def _generate_series_json(series_key, labels):
    def generate_bar():
        fields = ["open", "high", "low", "close", "volume"]
        edge_cases = [None, "None", "", "-", "NaN", "Infinity", "1d", 101.5, "1e2"]
        values = {
            name: _maybe_edge_case(0.25, edge_cases, f"{_random.uniform(90, 110):.4f}")
            for name in fields
        }
        return _maybe_edge_case(0.15, [None, "junk", {}, {"close": "1"}], values)

    meta = {"about": 'say "é"', "time zone": "", "remark": None, "a.b": "c"}
    document = {
        "Meta": meta,
        series_key: {
            label: generate_bar() for label in _random.sample(labels, len(labels) - 2)
        },
    }
    return json.dumps(document, indent=_random.choice([None, 2]))


def _generate_responses():
    days = [
        *map(str, _sample_days(date(2024, 1, 1), 12, 1)),
        "2024-02-30",
        "2024-1-5",
        "latest",
        "2024-01-05 ",
    ]
    times = [f"2024-03-10 0{hour}:30:00" for hour in range(5)] + [
        "2024-03-10",
        "2024-03-10 25:00:00",
    ]
    cutoff = to_epoch_millis(MIDNIGHT - timedelta(days=14))
    for _ in range(3):
        yield "stock_daily", {"symbol": "ACME"}, _generate_series_json(
            "Series (daily)", days
        )
        yield "crypto_daily", {"market": "EUR", "symbol": "BTC"}, _generate_series_json(
            "Series (daily)", days
        )
        yield "stock_intraday", {
            "symbol": "ACME",
            "interval": "5min",
        }, _generate_series_json("Series (5min)", times)
        params = {"symbol": "BTC", "market": None, "interval": "1h"}
        yield "crypto_intraday", params, _generate_series_json("Series (1h)", times)
        quarters = [
            {
                "period_end": _random.choice(
                    ["2023-06-30", "2023-09-30", "2023-12-31", "2023-02-30", None]
                ),
                "reported_date": _random.choice(
                    ["2023-08-01", "2023-10-01", "2024-02-20", "None"]
                ),
                "reported_eps": _random.choice(["1.5", "-0.25", "None", 2]),
                "estimated_eps": _random.choice(["1.25", "1", ""]),
            }
            for _ in range(5)
        ]
        for symbol in STOCKS[:3]:
            yield "earnings", {"symbol": symbol}, json.dumps(
                {"quarterlyEarnings": [*quarters, {}, 5, None]}
            )
        candles = [
            [
                _random.choice(
                    [
                        cutoff,
                        cutoff + 1,
                        to_epoch_millis(MIDNIGHT),
                        to_epoch_millis(MIDNIGHT) + 1,
                    ]
                ),
                n,
                2.5,
                None,
                1e-8,
            ]
            for n in range(6)
        ]
        malformed = [
            [None, 1, 1, 1, 1],
            [cutoff + 5, 1, 1, 1],
            [cutoff + 5, 1, 1, 1, 1, 1],
            [2**62, 1, 1, 1, 1],
            3,
        ]
        yield "candles", {"id": "bitcoin", "vs_currency": "usd"}, json.dumps(
            candles + malformed
        )
        trades = [
            {
                "id": _maybe_edge_case(0.02, [None, 1.5, "x"], _random.randint(0, 900)),
                "time": _maybe_edge_case(
                    0.02, [None, "n/a", ""], to_epoch_millis(_random_timestamp())
                ),
                "price": _maybe_edge_case(
                    0.05, INVALID_AMOUNTS, f"{_random.uniform(1, 2):.8f}"
                ),
                "qty": "0.5",
                "quoteQty": _maybe_edge_case(
                    0.02, OUT_OF_RANGE_AMOUNTS, "9999999999.99999999"
                ),
            }
            for _ in range(400)
        ]
        yield "trades", {"symbol": "BTCUSD"}, json.dumps([None, 7, [], *trades])
    yield "stock_daily", {}, _generate_series_json("Series (daily)", days)
    yield "stock_daily", {"symbol": "TAIL"}, _generate_series_json(
        "Series (daily)", days
    ) + " and more"
    yield "crypto_daily", {"symbol": "BTC"}, _generate_series_json(
        "Series (daily)", days
    )
    yield "stock_intraday", {
        "symbol": "ACME",
        "interval": "30min",
    }, _generate_series_json("Series (5min)", times)
    yield "trades", {
        "symbol": "ONE"
    }, '{"id": 1, "time": 1, "price": "1", "qty": "1", "quoteQty": "1"}'
    for _ in range(16):
        rate = {
            "base": _random.choice(["BTC", "BTC", "btc", None]),
            "quote": "USD",
            "rate": _random.choice(["1.5", "-2", "0", "-", None]),
            "ts": _random.choice(
                ["2024-02-28 10:00:00", "2024-02-29 10:00:00", "2024-02-30 10:00:00"]
            ),
            "depth": _random.choice([3, {"a": "b"}, "é"]),
        }
        yield "rate", {}, json.dumps(rate)
    coins = [
        {},
        {"item": {"id": "a", "name": "É", "market_cap_rank": 3}},
        {"item": 1},
        None,
        {"item": {}},
    ]
    yield "trending", {}, json.dumps({"coins": coins})
    yield from _generate_csv_responses()
    for dataset in ("stock_daily", "rate", "ipo", "wide_prices", "trades", "surprise"):
        for index, body in enumerate(FAILED_BODIES):
            yield dataset, {"symbol": f"FAIL{index % 5}"}, body


def _generate_csv_responses():
    yield "ipo", {}, (
        "symbol,name,ipo_date,price_low,price_high,currency,exchange\r\n"
        'AAA,"Alpha, ""Prime""",2024-03-13,0,12.5,USD,Main\r\n'
        "\r\n"
        "  \r\n"
        ",Nameless,2024-04-04,1,2,USD,Main\r\n"
        "BBB, Padded ,TBD,,n/a\r\n"
        "CCC,First,2024-02-30,1,2,USD,Main\r\n"
        'CCC,"",2024-05-01,1,2,USD,Main,extra'
    )
    yield "ipo", {}, "note,exchange,name,symbol\nx,Growth,Größe,AAA\nx,Growth,null,DDD\n"
    yield "ipo", {}, "name,exchange\nNo symbol,Main\n"
    yield "wide_prices", {}, (
        "Price,Close,Close,Volume,Open,Adj Close,Volume\r\n"
        "Ticker,BRK.B,A-1,BRK.B,A-1,A-1,A-1\r\n"
        "Date,,,,,,\r\n"
        "2024-01-02,1.5,2.5,1200.0,3,4,7\r\n"
        "2024-01-03,1.5,,n/a,,9,\r\n"
        "2024-01-04,5\r\n"
        "2024-02-30,1,1,1,1,1,1\r\n"
        "2024-01-02,9,,,,,,77,77\r\n"
    )
    yield "wide_prices", {}, "Price,High\nTicker,BRK.B\n2024-01-03,8\n2024-01-04,\n\n"
    yield "wide_prices", {}, "Price,High"


EDGE_CASE_TABLES = {
    landed.PRICES: _generate_prices(),
    landed.CPI: _generate_cpi(),
    landed.FX_RATES: _generate_fx_rates(),
    landed.PROFILES: _generate_profiles(),
    landed.COMPANY_EVENTS: _generate_company_events(),
    landed.FUNDAMENTALS: _generate_fundamentals(),
    landed.TRADES: _generate_trades(),
    landed.ASSETS: ASSETS,
    landed.COIN_QUOTES: _generate_coin_quotes(),
    landed.COIN_SEARCHES: _generate_coin_searches(),
    landed.EXCHANGES: [
        (n, "Swap é", _maybe_edge_case(0.5, INVALID_NUMBERS, float(n % 9)))
        for n in range(300)
    ],
    landed.PAYLOADS: [
        (payload_id, dataset, params, _random.choice(DOWNLOAD_TIMES[:2]), body)
        for payload_id, (dataset, params, body) in enumerate(_generate_responses())
    ],
}
