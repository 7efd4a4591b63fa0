"""Tests for resumable runs and the CLI."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marketframe import cli
from marketframe.operators.bars import DOLLAR, TICK
from marketframe.plans.catalog import QUERIES, reference_sql
from marketframe.plans.runs import ACQUISITION, preparation_run
from marketframe.sources.json_responses import SeriesLayout
from marketframe.sources.landed import COIN_QUOTES, PAYLOADS, TRADES, SchemaError
from marketframe.storage.results import write_results
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    at,
    land,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)


def test_rerun_skips_completed_results_and_recomputes_incomplete_ones(spark, tmp_path):
    def make_failing_df():
        return spark.range(5).selectExpr("if(id = 3, raise_error('lost'), id) AS id")

    with pytest.raises(Exception, match="lost"):
        write_results(
            spark,
            {"broken": make_failing_df, "whole": lambda: spark.range(2)},
            tmp_path,
        )
    assert not (tmp_path / "broken").exists()
    (tmp_path / "half").mkdir()
    (tmp_path / "half" / "leftover").touch()

    jobs = {
        "broken": lambda: spark.range(5),
        "whole": make_failing_df,
        "half": lambda: spark.range(0),
    }
    assert dict(collect_rows(write_results(spark, jobs, tmp_path))) == {
        "broken": 5,
        "whole": 2,
        "half": 0,
    }
    assert len(list(tmp_path.glob("_unfinished-half-*/leftover"))) == 1


def test_schemas_are_validated_before_any_write(spark, tmp_path):
    data_dir = land(tmp_path / "data", dict.fromkeys(EDGE_CASE_TABLES, ()))
    pq.write_table(
        pq.read_table(TRADES.path(data_dir)).drop_columns("qty"), TRADES.path(data_dir)
    )
    with pytest.raises(
        SchemaError, match="trades: qty should be string but is missing"
    ):
        preparation_run(spark, data_dir, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_acquire_writes_all_tables_and_is_idempotent(command, odd_data, tmp_path):
    first_output = command("acquire", odd_data, tmp_path)
    files = set(tmp_path.rglob("*"))
    assert command("acquire", odd_data, tmp_path) == first_output
    assert set(tmp_path.rglob("*")) == files
    tables = {path.parent.name for path in tmp_path.glob("*/_SUCCESS")}
    assert tables == {query.__name__ for query in ACQUISITION} | {
        "payload_rejects",
        "rejected_responses",
    }
    assert {"params", "body", "reason"} < set(
        pq.read_table(tmp_path / "rejected_responses").column_names
    )


def test_payload_rejects_is_idempotent(spark, odd_data, tmp_path):
    first_rows, second_rows = (
        collect_rows(QUERIES["payload_rejects"](spark, odd_data, folder=str(tmp_path)))
        for _ in "12"
    )
    assert_same_rows(first_rows, second_rows)


def test_watchlist_writes_only_selected_symbols_and_overwrites_previous_run(
    spark, command, odd_data, tmp_path
):
    command("watchlist", odd_data, tmp_path)
    settings = [
        "symbols=BRK.B,brk.b,BRK.B",
        "asset_ids=",
        "pairs=BTCUSD",
        "currency=GBP",
    ]
    command(
        "watchlist", odd_data, tmp_path, *(f"--set={setting}" for setting in settings)
    )
    for query_name, symbol in {
        "price_history": "BRK.B",
        "event_calendar": "BRK.B",
        "recent_trades": "BTCUSD",
    }.items():
        expected = [
            row
            for row in arrow_to_tuples(run_sql(reference_sql(query_name), odd_data))
            if row[0] == symbol
        ]
        assert_same_rows(spark.read.parquet(str(tmp_path / query_name)), expected)
    assert pq.read_table(tmp_path / "spot_stats").num_rows == 0
    assert pq.read_table(tmp_path / "prices_in_eur").column_names[-1] == "close_gbp"
    stored_symbols = {
        value
        for path in tmp_path.rglob("*.parquet")
        for value in pq.read_table(path)[0].to_pylist()
    }
    assert stored_symbols == {"BRK.B", "BTCUSD"}


def test_poll_bars_uses_configured_symbols_and_bar_sizes(command, tmp_path):
    trades = [
        {"id": n, "time": 4000 * n, "price": str(n), "qty": "0.5", "quoteQty": "10"}
        for n in (1, 2, 3)
    ]
    polls = [("A", trades[:2]), ("A", trades[1:]), ("B", trades)]
    rows = [
        (n, "trades", {"symbol": symbol}, at(n), json.dumps(poll))
        for n, (symbol, poll) in enumerate(polls)
    ]
    settings = [
        "symbols=A",
        "length=10s",
        "tick_size=2",
        "volume_size=0.75",
        "dollar_size=100",
    ]
    for overrides in ([], settings):
        command(
            "poll-bars",
            land(tmp_path, {PAYLOADS: rows}),
            tmp_path,
            *(f"--set={setting}" for setting in overrides),
        )
    bars = pq.read_table(
        tmp_path / "bars", columns=["bar_type", "bar_id", "open", "close"]
    )
    expected = [
        ("time", 0, 1, 2),
        ("time", 1, 3, 3),
        ("tick", 0, 1, 2),
        ("tick", 1, 3, 3),
    ]
    expected += [
        ("volume", 0, 1, 1),
        ("volume", 1, 2, 2),
        ("volume", 2, 3, 3),
        ("dollar", 0, 1, 3),
    ]
    assert_same_rows(arrow_to_tuples(bars), expected)


@pytest.mark.parametrize(
    ("job", "assignment", "expected"),
    [
        ("time-bars", "length=5min", timedelta(minutes=5)),
        (
            "threshold-bars",
            "rules=tick:9,dollar:0.5",
            [TICK.sized(9), DOLLAR.sized(Decimal("0.5"))],
        ),
        ("eur-quotes", "quote=GBP", "GBP"),
    ],
)
def test_job_parameters_are_parsed(job, assignment, expected):
    assert list(cli.parse_parameters(cli.JOBS[job], [assignment]).values()) == [
        expected
    ]


def test_query_applies_parameters_and_writes_result(command, odd_data, tmp_path):
    options = [
        "--set",
        "symbols=BRK.B,NONE",
        "--set",
        "start=2009-01-01",
        "--where",
        "year(date) < 2010",
    ]
    command("query", "price_history", odd_data, "--output", tmp_path / "out", *options)
    written_rows = pq.read_table(tmp_path / "out").to_pylist()
    assert {(row["symbol"], row["date"].year) for row in written_rows} == {
        ("BRK.B", 2009)
    }


def test_update_and_stream_commit_to_same_store(command, odd_data, tmp_path):
    landing_dir = land(
        tmp_path / "landing", {COIN_QUOTES: EDGE_CASE_TABLES[COIN_QUOTES][:50]}
    )
    command(
        "stream", "eur-quotes", landing_dir, tmp_path / "store", "--rates", odd_data
    )
    command(
        "update",
        "eur-quotes",
        COIN_QUOTES.path(odd_data),
        tmp_path / "store",
        "--rates",
        odd_data,
    )
    assert sorted(path.name for path in tmp_path.glob("store/_manifests/*.json")) == [
        "1.json",
        "2.json",
    ]


def test_closed_bars_stream_backfills_history_as_batch(command, odd_data, tmp_path):
    command(
        "stream",
        "closed-bars",
        land(tmp_path / "landing", {}),
        tmp_path / "bars",
        "--history",
        odd_data,
    )
    expected = [
        row
        for row in arrow_to_tuples(run_sql(reference_sql("closed_bars"), odd_data))
        if row[1] != "late"
    ]
    assert_same_rows(
        arrow_to_tuples(pq.read_table(tmp_path / "bars/bars/history")), expected
    )
    with pytest.raises(SystemExit, match="2"):
        command(
            "stream",
            "time-bars",
            tmp_path / "landing",
            tmp_path / "other",
            "--history",
            odd_data,
        )


def test_list_prints_all_query_names(command):
    query_names = [line.partition("(")[0] for line in command("list").splitlines()[::2]]
    assert query_names == list(QUERIES)


@pytest.mark.parametrize(
    ("query", "assignment", "expected"),
    [
        ("volume_bars", "size=0.25", Decimal("0.25")),
        ("time_bars", "length=5min", timedelta(minutes=5)),
        ("price_history", "adjusted=false", False),
        ("event_calendar", "as_of=2024-05-01", date(2024, 5, 1)),
        ("recent_trades", "n=all", None),
        ("stock_daily_series", 'layout={"series": "Bars"}', SeriesLayout("Bars")),
    ],
)
def test_query_parameters_are_parsed_by_type(query, assignment, expected):
    assert list(cli.parse_parameters(QUERIES[query], [assignment]).values()) == [
        expected
    ]


@pytest.mark.parametrize("assignment", ["size=many", "colour=red"])
def test_invalid_parameter_exits_with_usage_error(command, assignment):
    with pytest.raises(SystemExit, match="2"):
        command("query", "volume_bars", "anywhere", "--set", assignment)
