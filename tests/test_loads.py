"""Tests for strict loads, response files, attribute history and the monthly panel. Corrupt input is synthetic."""

import csv
import io
import json
import os
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketframe import session
from marketframe.operators.attribute_history import attribute_versions, attributes_as_of
from marketframe.operators.panel import get_announced_quarters, monthly_panel
from marketframe.plans import loads
from marketframe.plans.responses import ipo_calendar
from marketframe.sources.landed import PAYLOADS, PRICES, PROFILES, TRADES
from marketframe.sources.response_files import ResponseFiles, build_load_report
from marketframe.sources.strict_trades import (
    load_by_symbol_and_day,
    load_all_or_nothing,
)
from marketframe.storage.gate import QualityMetrics, write_with_quality_gate
from marketframe.storage.results import DataQualityError
from tests.support import (
    assert_same_rows,
    at,
    day,
    get_executed_plan_nodes,
    make_df,
    to_epoch_millis,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def raw_trades(spark):
    rows = [
        ("A", 1, 0, "1", "1", "1.5"),
        ("A", 2, 0, None, "", "-0.25"),
        *(("A", n, SECONDS_PER_DAY, "1", "1", "2") for n in (3, 4, 5)),
        ("A", 6, SECONDS_PER_DAY, "n/a", " 1", "2"),
        ("B", 1, 0, "1", "1", "1,204.50"),
    ]
    return make_df(
        spark,
        [
            (*row[:2], to_epoch_millis(at(row[2])), *row[3:], True, True)
            for row in rows * 2
        ],
        TRADES.schema,
    )


def read_all_trade_ids(folder):
    parquet_files = map(pq.ParquetFile, folder.rglob("*.parquet"))
    return sorted(
        n
        for file in parquet_files
        if "trade_id" in file.schema.names
        for n in file.read()["trade_id"].to_pylist()
    )


def test_daily_load_publishes_at_threshold_and_removes_rejected_days(
    raw_trades, tmp_path
):
    expected = [
        ("A", day(1), 2, 0, 0, 0, 1, True, 2, Decimal("1.25")),
        ("A", day(2), 4, 1, 1, 0, 1, True, 4, 8),
        ("B", day(1), 1, 0, 0, 1, 1, False, 0, 0),
    ]
    assert_same_rows(
        load_by_symbol_and_day(raw_trades, tmp_path, max_share=0.25), expected
    )
    with pytest.raises(DataQualityError, match="2 of 3 loads"):
        load_by_symbol_and_day(raw_trades, tmp_path, fail=True)
    assert read_all_trade_ids(tmp_path) == [1, 2]


def test_rejected_load_reports_metrics_and_preserves_existing_table(
    raw_trades, tmp_path
):
    assert load_all_or_nothing(raw_trades.filter("trade_id = 3"), tmp_path).published
    assert load_all_or_nothing(raw_trades, tmp_path, 0.28) == QualityMetrics(
        7, 2, {"price": 1, "qty": 1, "quote_qty": 1}, False
    )
    assert read_all_trade_ids(tmp_path) == [3]


def test_quality_gate_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id long")
    assert write_with_quality_gate(
        df, {"low": F.col("id") < 10}, 0.1, tmp_path, "ids"
    ) == QualityMetrics(100, 10, {"low": 10}, True)
    assert rows_read.value == 100


def test_response_files_load_once_and_invalid_encodings_are_quarantined(
    spark, tmp_path
):
    contents = {
        "ipo/a b%20.csv": '﻿name,symbol\r\n"Two\r\nLines, ""Inc""",TWO\r\nÉ,OLD'.encode(),
        "ipo/b.csv": b"symbol,price_low,name\nOLD,7,Newer\n",
        "ipo/latin.csv": "symbol,name\nLOST,Café".encode("latin-1"),
        "ipo/wide.csv": "symbol\nLOST".encode("utf-16"),
        "empty.csv": b"",
        "slow.csv": b"symbol\nSLOW",
    }
    landing_dir = tmp_path / "saved files"
    files = ResponseFiles(spark, tmp_path / "loaded")
    (landing_dir / "responses/ipo").mkdir(parents=True)
    (landing_dir / "requests").mkdir()
    for payload_id, (name, content) in enumerate(contents.items()):
        (landing_dir / "responses" / name).write_bytes(
            content[:3] if name == "slow.csv" else content
        )
        request = {
            "file": name,
            "n_bytes": len(content),
            "payload_id": payload_id,
            "dataset": "ipo",
        }
        request |= {
            "params": {"z": None, "a": "1"},
            "fetched_at": str(at(payload_id + 0.000001)),
        }
        (landing_dir / f"requests/{payload_id}.json").write_text(json.dumps(request))
    (landing_dir / "responses/stray.json").write_text("{}")

    files.load(landing_dir)
    assert_same_rows(
        files.pending(landing_dir),
        [("slow.csv", "incomplete"), ("stray.json", "unlogged")],
    )
    (landing_dir / "responses/slow.csv").write_bytes(contents["slow.csv"])
    files.load(landing_dir)

    report = collect_rows(build_load_report(files).orderBy("payload_id"))
    assert [row[0] for row in report] == list(range(6))
    assert report[4] == (4, "ipo", "a=1&z=", at(4.000001), 0, "loaded", "")
    expected_quarantined = [
        (contents["ipo/latin.csv"], "invalid UTF-8"),
        (contents["ipo/wide.csv"], "UTF-16 instead of UTF-8"),
    ]
    assert_same_rows(
        files.quarantined().select("content", "reason"), expected_quarantined
    )
    PAYLOADS.check(spark, files.output)
    listings = ipo_calendar(spark, files.output, multiline=True).select(
        "symbol", "name"
    )
    assert_same_rows(
        listings, [("TWO", 'Two\r\nLines, "Inc"'), ("OLD", "Newer"), ("SLOW", None)]
    )


def test_attribute_history_matches_expected_versions(spark):
    snapshots = [
        {"a": "x", "b": None},
        {},
        {"a": "x", "b": None},
        {"a": "y"},
        None,
        {"a": "x", "b": None},
    ]
    times = [at(n * 50 * SECONDS_PER_DAY) for n in range(6)]
    rows = [("S", *snapshot) for snapshot in zip(times, snapshots, strict=True)]
    versions = attribute_versions(
        make_df(spark, rows[::-1] + rows, PROFILES.schema)
    ).drop("symbol")
    expected = [
        ("a", 1, "x", times[0], times[3]),
        ("a", 2, "y", times[3], times[5]),
        ("a", 3, "x", times[5], None),
        ("b", 1, None, times[0], times[3]),
        ("b", 2, None, times[5], None),
    ]
    assert_same_rows(versions, expected)
    assert collect_rows(attributes_as_of(versions, times[3])) == expected[1:2]


def test_panel_includes_quarter_only_once_announced(spark):
    month_ends = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
    q3_end = date(2023, 9, 30)
    q4_end = date(2023, 12, 31)

    def make_symbol_df(columns, *rows):
        return make_df(
            spark, [("S", *row) for row in rows], f"symbol string, {columns}"
        )

    reports = (
        (q3_end, date(2024, 3, 5), 1.0),
        (q4_end, month_ends[1], None),
        (month_ends[2], None, 3.0),
    )
    quarters = get_announced_quarters(
        make_symbol_df(
            "period_end date, reported_date date, reported_eps double", *reports
        ),
        make_symbol_df(
            "freq string, period_end date, revenue int, net_income int",
            ("quarterly", q4_end, 5, 2),
        ),
    )
    monthly_rows = [(end, 1.0, end.month / 10, 0.0) for end in month_ends]
    panel = monthly_panel(
        make_symbol_df(
            "date date, close double, simple_rtn double, real_rtn double", *monthly_rows
        ),
        make_symbol_df("date date, rv double"),
        make_symbol_df(
            "date date, dividend double", (day(2), 0.5), (day(9), 0.25), (day(200), 9.0)
        ),
        make_symbol_df(
            "date date, usd_eur double", (day(1), 0.8), (day(2), 0.9), (day(3), None)
        ),
        quarters,
    )
    assert collect_rows(
        panel.orderBy("date").select(
            "dividends", "usd_eur", "period_end", "revenue", "next_rtn"
        )
    ) == [
        (0.75, 0.9, None, None, 0.2),
        (0.0, None, q4_end, 5, 0.3),
        (0.0, None, q4_end, 5, None),
    ]


def test_panel_aggregates_daily_rows_without_sorting(spark):
    def make_series_df(columns, rows=()):
        return make_df(spark, list(rows), f"symbol string, date date, {columns}")

    panel = monthly_panel(
        make_series_df(
            "close double, simple_rtn double, real_rtn double",
            [("S", date(2024, 1, 31), 1.0, 0.1, 0.1)],
        ),
        make_series_df("rv double"),
        make_series_df("dividend double"),
        make_series_df("usd_eur double", [("S", day(n), 0.9) for n in range(1, 367)]),
        make_series_df("period_end date").select(
            "symbol", "date", F.struct("period_end").alias("quarter")
        ),
    )
    aggregates = [
        node
        for node in get_executed_plan_nodes(panel)
        if node.nodeName().endswith("Aggregate")
    ]
    assert aggregates[-1].nodeName() == "HashAggregate"


def test_panel_scales_shuffle_partitions_without_changing_caller_session(
    spark, odd_data, tmp_path, monkeypatch
):
    task_bytes = os.path.getsize(PRICES.path(odd_data)) // 20
    original_conf = spark.conf.getAll
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", task_bytes, raising=False)
    monkeypatch.setattr(loads, "write_result", lambda spark, job, *args, replace: job())
    panel_conf = loads.monthly_stock_panel(
        spark, odd_data, output=str(tmp_path)
    ).sparkSession.conf
    assert int(panel_conf.get("spark.sql.shuffle.partitions")) >= 20
    assert panel_conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        task_bytes
    )
    assert spark.conf.getAll == original_conf
