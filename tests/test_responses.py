"""Tests for parsing raw responses. All bodies are synthetic, and many are intentionally malformed."""

import json
from datetime import date

from pyspark.sql import functions as F
from marketframe.sources.json_responses import (
    SeriesLayout,
    daily_stock_bars,
    daily_stock_failures,
    polled_trades,
    series_fields,
)
from marketframe.sources.landed import PAYLOADS
from marketframe.sources.responses import (
    failed_responses,
    member_counts,
    get_failed_requests,
)
from tests.support import assert_same_rows, at, day, make_df, collect_rows


def make_responses_df(spark, dataset, bodies):
    rows = [(n, dataset, {"symbol": "A"}, at(n), body) for n, body in enumerate(bodies)]
    return make_df(spark, rows, PAYLOADS.schema)


def series(closes):
    return json.dumps(
        {
            "Series (daily)": {
                str(day(n)): {"close": close} for n, close in closes.items()
            }
        }
    )


def test_failed_responses_validates_entire_body(spark):
    expected_reasons = {
        '{"a": 1} trailing': "malformed",
        '{"a": 1}{"b": 2}': "malformed",
        '{"a": 1}, {"b": 2}': "malformed",
        '{"a": 1}]': "malformed",
        '{"a": 1},"marketframe: end of body"] junk': "malformed",
        '{"a": 1,}': "malformed",
        "{'a': 1}": "malformed",
        '{"a": NaN}': "malformed",
        '{"Information": "cut off"': "malformed",
        "null": "malformed",
        " ": "malformed",
        '{"error": "x", "Information": ""}': "notice",
        '{"error": "x", "error": "y"}': "no_data",
        '{"Information": null}': None,
        '{"information": "other case"}': None,
        '[{"Information": "inside an array"}]': None,
        '\n {"a": {"b": 1, "b": 2}}\r\n': None,
    }
    actual_reasons = dict(
        collect_rows(
            failed_responses(make_responses_df(spark, "rate", expected_reasons)).select(
                "body", "reason"
            )
        )
    )
    assert {
        body: actual_reasons.get(body) for body in expected_reasons
    } == expected_reasons


def test_duplicate_json_key_is_counted_once(spark):
    counts_df = member_counts(
        make_responses_df(spark, "rate", ['{"a": 1, "a": 2, "": {"nested": 1}}'])
    )
    assert_same_rows(counts_df.select("json_key", "n_payloads"), [("a", 1), ("", 1)])


def test_keeps_latest_response_per_day_even_if_close_is_null(spark):
    bodies = [
        series({1: "1", 2: "2"}),
        series({2: "None", 3: "3"}),
        series({1: "9"})[:-1],
    ]
    bars_df = daily_stock_bars(make_responses_df(spark, "stock_daily", bodies))
    expected = [(day(1), 1, 0), (day(2), None, 1), (day(3), 3, 1)]
    assert_same_rows(bars_df.select("date", "close", "payload_id"), expected)


def test_multi_megabyte_body_is_fully_parsed(spark):
    closes = {n: f"{n}.5" for n in range(1, 100_001)}
    bars_df = daily_stock_bars(
        make_responses_df(spark, "stock_daily", [series(closes)])
    )
    assert collect_rows(bars_df.selectExpr("count(*)", "max(close)")) == [
        (100_000, 100_000.5)
    ]


def test_custom_layout_maps_provider_field_names(spark):
    layout = SeriesLayout("Bars", "About it", ("1. o", "2. h", "3. l", "4. c", "5. v"))
    body = '{"About it": {"zone": "UTC"}, "Bars": {"2024-01-01": {"4. c": "7", "1. o": "6"}}}'
    payloads_df = make_responses_df(spark, "stock_daily", [body])
    assert collect_rows(
        daily_stock_bars(payloads_df, layout).select("date", "open", "close")
    ) == [(day(1), 6, 7)]
    assert collect_rows(
        series_fields(payloads_df, layout).select("field", "value")
    ) == [("zone", "UTC")]


def test_valid_json_without_series_is_incomplete(spark):
    failures_df = daily_stock_failures(
        make_responses_df(spark, "stock_daily", [series({1: "1"}), '{"Meta": {}}', ""])
    )
    assert_same_rows(
        failures_df.select("payload_id", "reason"), [(1, "incomplete"), (2, "empty")]
    )


def test_invalid_trades_are_dropped_without_affecting_valid_ones(spark):
    valid_record = {"id": 1, "time": 0, "price": "1", "qty": "1", "quoteQty": "1"}
    invalid_overrides = [
        {"id": 2.5},
        {"id": [3]},
        {"id": 4, "time": 10**18},
        {"id": 5, "qty": "-1"},
        {"id": 10**30},
    ]
    records = [
        valid_record,
        "text",
        *({**valid_record, **override} for override in invalid_overrides),
        {**valid_record, "id": 9},
    ]
    trades_df = polled_trades(make_responses_df(spark, "trades", [json.dumps(records)]))
    assert_same_rows(trades_df.select("trade_id"), [(1,), (9,)])


def test_trades_require_integer_keys_and_quoted_amounts(spark):
    def make_record(trade_id, time="5", price='"1.5"'):
        return f'{{"id": {trade_id}, "time": {time}, "price": {price}, "qty": "1", "quoteQty": "1"}}'

    invalid_records = [
        make_record('"2"'),
        make_record("3.0"),
        make_record(4, time="5.0"),
        make_record(5, time='"5"'),
        make_record("6e0"),
    ]
    invalid_records += [
        make_record(7, price=price)
        for price in ("1e2", "-0", "1.1234567800", "1.5", "true")
    ]
    trades_df = polled_trades(
        make_responses_df(
            spark,
            "trades",
            [f"[{', '.join([make_record(1), *invalid_records, make_record(9)])}]"],
        )
    )
    assert_same_rows(trades_df.select("trade_id"), [(1,), (9,)])


def test_body_over_variant_size_limit_is_rejected_only_if_malformed(spark):
    size_limit = spark._jvm.org.apache.spark.types.variant.VariantUtil.SIZE_LIMIT
    elements = F.repeat(
        F.concat(F.lit('"'), F.repeat("dataset", 250), F.lit('",')), size_limit // 1000
    )
    payloads_df = make_responses_df(spark, "rate", ["0]", "0"]).repartition(1)
    failures_df = failed_responses(
        payloads_df.withColumn("body", F.concat(F.lit("["), elements, "body"))
    )
    assert_same_rows(failures_df.select("payload_id", "reason"), [(1, "malformed")])


def test_request_is_reported_as_failed_until_retry_succeeds(spark):
    rows = [
        (1, "rate", {"base": "A", "quote": "B"}, at(1), "{}"),
        (2, "rate", {"quote": "B", "base": "A"}, at(2), '{"rate": "1"}'),
        (3, "rate", {"base": "C"}, at(3), '{"rate": "1"}'),
        (4, "rate", {"base": "C"}, at(4), None),
    ]
    failed_requests_df = get_failed_requests(make_df(spark, rows, PAYLOADS.schema))
    assert collect_rows(failed_requests_df) == [
        ("rate", '{"base":"C"}', "empty", 2, at(4), at(3))
    ]
