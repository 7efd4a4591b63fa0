"""Append-only streaming bars, built from keyed state and from event-time windows."""

import os
import random
import tracemalloc
from copy import copy
from datetime import timedelta
from decimal import Decimal
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketframe.functions.times import MINUTE
from marketframe.operators.bars import (
    DOLLAR,
    TICK,
    VOLUME,
    build_time_bars,
    bars_of_all_types,
)
from marketframe.operators.closed_bars import (
    ClosingRules,
    build_closed_bars,
    build_late_bars,
)
from marketframe.session import with_shuffle_partitions
from marketframe.sources.landed import TRADES
from marketframe.sources.trades import valid_trades
from marketframe.streaming import reordering
from marketframe.streaming.closed_bars import ClosedBars, _advance
from marketframe.streaming.open_bars import TRADE_COLUMNS, OpenBars
from marketframe.streaming.reordering import Patience, ReorderBuffer
from marketframe.streaming.watermarked_bars import WatermarkedBars
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    to_epoch_millis,
    collect_rows,
    submit_all,
)

MAX_AMOUNT = "9999999999.99999999"
SMALL_BARS = (TICK.sized(3), VOLUME.sized(Decimal("0.75")), DOLLAR.sized(40))


def make_trade(symbol, trade_id, seconds, price=None, qty="0.25"):
    return (
        symbol,
        trade_id,
        to_epoch_millis(at(seconds)),
        price or str(100 + trade_id * 7 % 13),
        qty,
        "11",
        False,
        True,
    )


def write_batch_files(landing_dir, *batches):
    """Write one Parquet file per batch of trades, with increasing modification times."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file_number, rows in enumerate(batches, len(list(landing_dir.iterdir())) + 1):
        pq.write_table(
            make_arrow_table(rows, TRADES.schema),
            path := landing_dir / f"{file_number}.parquet",
        )
        os.utime(path, (file_number, file_number))


def make_valid_trades_df(spark, rows):
    return valid_trades(make_df(spark, rows, TRADES.schema))


def inject_failure_before(job, table, failing_batch_id):
    """Patch a job to fail mid-batch, just before it appends to the given table."""
    original_append = job._append

    def failing_append(name, rows, batch_id):
        if (name, batch_id) == (table, failing_batch_id):
            raise RuntimeError("lost power")
        original_append(name, rows, batch_id)

    job._append = failing_append
    return job


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.glob("batch-*/*.parquet")}


def admit(buffer, ids, now_ms=0, **limits):
    arrivals = buffer.admit(
        np.array(ids, np.int64).reshape(-1, 1), now_ms, Patience(**limits)
    )
    return [part[:, 0].tolist() for part in arrivals]


def test_buffers_trades_until_gap_is_filled_or_timeout_or_overflow():
    buffer = ReorderBuffer(1, None, [], [])
    limits = {"timeout": timedelta(seconds=1), "max_waiting": 3}
    assert admit(buffer, [5, 2, 4, 4], 0, **limits) == [[2], [], []]
    assert admit(buffer, [3, 2, 7], 500, **limits) == [[3, 4, 5], [], []]
    assert admit(buffer, [7, 10], 1499, **limits) == [[], [], []]
    assert buffer.deadline == 1500
    assert admit(buffer, [], 1500, **limits) == [[7], [], []]
    assert admit(buffer, [11, 13, 14], 1600, **limits) == [[10, 11], [], []]
    assert admit(buffer, [6, 8, 7, 8], 1700, **limits) == [[], [6, 8], []]
    assert admit(buffer, [6, 8, 9], 1800, **limits) == [[], [9], []]


@pytest.mark.parametrize("seed", range(20))
def test_buffer_stays_bounded_without_losing_or_duplicating_out_of_order_trades(seed):
    rng = random.Random(seed)
    buffer = ReorderBuffer(None, None, [], [])
    ids = sorted(
        rng.choices(range(-50, 250), k=400), key=lambda n: n + rng.expovariate(0.05)
    ) + [2**63 - 1]
    limits = {
        "timeout": timedelta(milliseconds=seed % 4 * 20),
        "max_waiting": 12,
        "max_gaps": 5 + seed % 2 * 500,
    }
    outputs = [], [], []
    for now in range(0, 600, 10):
        for output, batch_output in zip(
            outputs, admit(buffer, ids[now : now + 10], now, **limits), strict=True
        ):
            output += batch_output
        assert len(buffer.waiting) <= 12 and len(buffer.gaps) <= limits["max_gaps"]
    released, late, unverified = outputs
    assert released == sorted(released)
    assert len(released + late) == len({*released, *late})
    assert {*released, *late, *unverified} == set(ids)
    assert not (seed % 2 and unverified)


@pytest.mark.parametrize("seed", range(20))
def test_sorted_chunks_produce_same_output_and_state_as_whole_batch(seed, monkeypatch):
    monkeypatch.setattr(reordering, "_SORT_BYTES", 200)
    rng = np.random.default_rng(seed)
    limits = Patience(timedelta(milliseconds=seed % 4), 12, 1 + seed % 7)
    batch_buffer = ReorderBuffer(None, None, [], [])
    chunked_buffer = ReorderBuffer(None, None, [], [])
    for now in range(30):
        ids = rng.integers(30 * now - 60, 30 * now + 30, rng.integers(0, 150))
        trades = np.column_stack([ids, ids * 7])
        with reordering.in_rising_pieces(np.array_split(trades, 20)) as chunks:
            actual = [
                chunked_buffer.admit(chunk, now, limits, has_more=True)
                for chunk in chunks
            ]
        actual.append(chunked_buffer.admit(trades[:0], now, limits))
        expected = batch_buffer.admit(trades, now, limits)
        assert [np.concatenate(parts).tolist() for parts in zip(*actual)] == [
            part.tolist() for part in expected
        ]
        assert chunked_buffer == batch_buffer


def test_peak_memory_for_hot_symbol_does_not_grow_with_trade_count():
    def measure_peak_bytes(n_trades):
        ids = (np.arange(start, n_trades, 100) for start in range(100))
        chunks = (
            pd.DataFrame({**dict.fromkeys(TRADE_COLUMNS, chunk_ids), "seed": None})
            for chunk_ids in ids
        )
        state = Mock(exists=False, getCurrentProcessingTimeMs=lambda: 0)
        tracemalloc.start()
        try:
            outputs = _advance(chunks, state, ClosingRules(rules=()), Patience())
            counts = [
                count
                for output in outputs
                if "time" in output
                for count in output["time"]["cnt"]
            ]
            assert counts == [60_000] * ((n_trades - 10_001) // 60_000)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1_200_000) < 1.3 * measure_peak_bytes(400_000)


def test_minute_bar_closes_exactly_at_grace_period_end_and_state_stays_bounded():
    bars = OpenBars(None, {}, {})
    closing_rules = ClosingRules()

    def add_trades(*times):
        closed, late = bars.extend(
            np.array([[0, time, 1, 10**8, 1] for time in times]), closing_rules
        )
        return (
            closed["time"][["bar_id", "time_ms", "cnt"]].tolist(),
            late[:, 1].tolist(),
        )

    assert add_trades(5, 69_999, 59_999) == ([], [])
    assert add_trades(70_000, 59_998, 60_000) == ([(0, 59_999, 2)], [59_998])
    assert bars.totals["tick"] == 5
    add_trades(*range(70_000, 10**8, 1000))
    assert sum(map(len, bars.bars.values())) <= 5


def stopped_and_resumed(spark, folder):
    rng = random.Random(5)
    rows = [
        make_trade(symbol, n, 9 * n - rng.choice([0, 0, 0, 12, 80]))
        for n in range(60)
        if n % 11
        for symbol in "AB"
    ]
    rows += [
        make_trade("HUGE", n, 100 * n, MAX_AMOUNT, MAX_AMOUNT) for n in range(12)
    ] + [make_trade("A", 99, 0, "n/a")]
    # The last batch has more symbols than closed bars and includes duplicates from every earlier batch.
    sparse_rows = [make_trade(f"QUIET{n}", 1, 0) for n in range(90)] + [
        make_trade("HUGE", 12, 1200, MAX_AMOUNT, MAX_AMOUNT)
    ]
    write_batch_files(
        folder / "in", rows[:50][::-1], rows[40:], sparse_rows + rows[::3]
    )
    with pytest.raises(StreamingQueryException, match="lost power"):
        inject_failure_before(
            ClosedBars(spark, folder, rules=SMALL_BARS), "late_trades", 1
        ).catch_up(folder / "in", 1)
    published_mtimes = get_file_mtimes(folder / "bars")
    job = ClosedBars(spark, folder, rules=SMALL_BARS)
    return job, job.catch_up(folder / "in", 1), rows + sparse_rows, published_mtimes


def reordered(spark, folder):
    rows = [make_trade("A", n, n) for n in range(1, 12)]
    job = ClosedBars(
        spark, folder, rules=SMALL_BARS[:1], timeout=timedelta(hours=1), max_waiting=3
    )
    write_batch_files(
        folder / "in", [rows[0], rows[1], rows[3], rows[4]], [rows[2], *rows[6:10]]
    )
    query = job.start(folder / "in", 1, "1 second")
    while not (folder / "_stream/commits/1").exists():
        query.awaitTermination(1)
    query.stop()
    write_batch_files(
        folder / "in", [rows[5], *(make_trade("A", n, n) for n in (20, 21, 22))]
    )
    job = ClosedBars(
        spark,
        folder,
        rules=SMALL_BARS[:1],
        timeout=timedelta(milliseconds=1),
        max_waiting=3,
    )
    job.catch_up(folder / "in", 1)
    return job


def watermarked(spark, folder):
    initial = [
        make_trade("A", 1, 5),
        make_trade("A", 2**20, 50),
        make_trade("B", 1, 70),
        make_trade("A", 2**20 + 1, 200),
    ]
    just_in_time = [make_trade("A", 3, 10)]
    late = [make_trade("A", 4, 20), make_trade("C", 1, 119)]
    on_time = [make_trade("B", 2, 120), make_trade("A", 2**20 + 2, 9000)]
    write_batch_files(
        folder / "in",
        initial,
        initial + just_in_time,
        initial + late + late + on_time,
        late + just_in_time,
    )
    job = WatermarkedBars(spark, folder, delay=timedelta(seconds=80))
    with pytest.raises(StreamingQueryException, match="lost power"):
        inject_failure_before(job, "late_trades", 2).catch_up(folder / "in", 1)
    job = WatermarkedBars(spark, folder, delay=timedelta(seconds=80))
    return (
        job,
        job.catch_up(folder / "in", 1),
        initial + just_in_time + on_time[:1],
        late,
    )


def misdated(spark, folder):
    """Stream a trade dated a century ahead twice, among trades that would be late if it advanced the watermark."""
    on_time = [make_trade("A", n, 100 * n) for n in range(4)]
    future_dated = [make_trade("B", 1, 100 * 365 * 86_400)]
    write_batch_files(
        folder / "in",
        on_time[:1] + future_dated,
        on_time[1:2] + future_dated,
        on_time[2:],
    )
    job = WatermarkedBars(
        spark, folder, delay=timedelta(0), max_ahead=timedelta(hours=1)
    )
    job.catch_up(folder / "in", 1)
    return job, on_time, future_dated


def scheduled(spark, folder):
    """Run a job twice with a long buffer timeout. Return the job and the trades buffered between runs."""
    job = ClosedBars(spark, folder, rules=SMALL_BARS[:1], timeout=timedelta(days=1))
    job.start_from(make_valid_trades_df(spark, [make_trade("A", 1, 1)]))
    write_batch_files(folder / "in", [make_trade("A", n, n) for n in (2, 4, 5)])
    job.take_landed(folder / "in")
    buffered_trades = collect_rows(job.waiting_trades())
    write_batch_files(folder / "in", [make_trade("A", n, n) for n in (3, 7)])
    job.take_landed(folder / "in")
    return job, buffered_trades


def make_history_and_new_trades():
    """Return historical and new trades with ID gaps, late arrivals and totals over 64 bits, split mid-bar for every bar type."""
    rows = [
        make_trade(symbol, n, 9 * n - 80 * (n % 9 == 0))
        for n in range(1, 60)
        if n % 7
        for symbol in "AB"
    ]
    rows += [
        make_trade("HUGE", n, 100 * n, MAX_AMOUNT, MAX_AMOUNT) for n in range(28, 44)
    ]
    rows += [
        make_trade("RETIRED", -(2**63), 0),
        make_trade("NEW", 50, 0),
        make_trade("NEW", 51, 500),
    ]
    return [row for row in rows if row[1] <= 41], [row for row in rows if row[1] > 41]


def stream_new_trades(job, folder, *earlier_batches):
    """Stream the new trades plus some duplicates, one trade from a tracked ID gap and one from an evicted gap."""
    history, new_trades = make_history_and_new_trades()
    duplicates = [row for row in history if row[1] > 38]
    write_batch_files(
        folder / "in",
        *earlier_batches,
        new_trades + duplicates + [make_trade("A", 35, 315), make_trade("A", 7, 63)],
    )
    job.catch_up(folder / "in", 1)
    return job


def cold_started(spark, folder):
    return stream_new_trades(
        ClosedBars(spark, folder, rules=SMALL_BARS, max_gaps=2),
        folder,
        make_history_and_new_trades()[0],
    )


def warm_started(spark, folder):
    job = ClosedBars(spark, folder, rules=SMALL_BARS, max_gaps=2)
    job.start_from(make_valid_trades_df(spark, make_history_and_new_trades()[0]))
    return stream_new_trades(job, folder)


def taken_over(spark, folder):
    """Stream history on one shuffle partition and new trades on three, migrating state through a job that never runs."""
    source_job, idle_job, target_job = (
        ClosedBars(
            with_shuffle_partitions(spark, num_partitions),
            folder / str(num_partitions),
            rules=SMALL_BARS,
            max_gaps=2,
        )
        for num_partitions in (1, 2, 3)
    )
    write_batch_files(folder / "history", make_history_and_new_trades()[0])
    with pytest.raises(StreamingQueryException, match="lost power"):
        inject_failure_before(copy(source_job), "late_trades", 0).catch_up(
            folder / "history"
        )
    with pytest.raises(ValueError, match="stopped within a batch"):
        idle_job.take_over(source_job)
    source_job.catch_up(folder / "history")
    idle_job.take_over(source_job)
    target_job.take_over(idle_job)
    stream_new_trades(target_job, folder)
    target_job.take_over(idle_job)
    return target_job


def taken_over_while_waiting(spark, folder):
    source_job, target_job = (
        ClosedBars(
            spark, folder / name, rules=SMALL_BARS[:1], timeout=timedelta(days=1)
        )
        for name in "12"
    )
    source_job.start_from(make_valid_trades_df(spark, [make_trade("A", 1, 1)]))
    write_batch_files(
        folder / "old",
        [make_trade("A", n, n) for n in (2, 4, 5)] + [make_trade("B", 8, 8)],
    )
    source_job.take_landed(folder / "old")
    target_job.take_over(source_job)
    write_batch_files(folder / "new", [make_trade("A", n, n) for n in (3, 4, 7)])
    target_job.take_landed(folder / "new")
    return target_job


def rolled_up(spark, folder):
    """Stream rollup bars that span batches. Several close in one batch, and one ends exactly at the final watermark."""
    rows = [
        make_trade(symbol, n, 20 * n - 25 * (n % 4 == 2))
        for n in range(73)
        if not 40 < n < 55
        for symbol in "AB"
    ]
    write_batch_files(
        folder / "in",
        rows[:16],
        rows[10:30],
        rows[30:90] + [make_trade("C", 1, 5)],
        rows[90:],
    )
    settings = {"delay": timedelta(0), "rollups": [6 * MINUTE, 2 * MINUTE]}
    with pytest.raises(StreamingQueryException, match="lost power"):
        inject_failure_before(
            WatermarkedBars(spark, folder, **settings), "longer_bars", 3
        ).catch_up(folder / "in", 1)
    job = WatermarkedBars(spark, folder, **settings)
    return job, job.catch_up(folder / "in", 1), rows[:-2]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    scenarios = (
        *(
            rolled_up,
            taken_over,
            taken_over_while_waiting,
            stopped_and_resumed,
            reordered,
        ),
        *(watermarked, misdated, scheduled, cold_started, warm_started),
    )
    folders = {
        scenario: tmp_path_factory.mktemp(scenario.__name__) for scenario in scenarios
    }
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    futures = submit_all(lambda scenario: scenario(spark, folders[scenario]), scenarios)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    return {
        scenario: (future, folders[scenario]) for scenario, future in futures.items()
    }


def test_stream_matches_batch_bars_after_mid_batch_failure(spark, runs):
    job, _, rows, _ = runs[stopped_and_resumed][0].result()
    assert job.late_trades().count() > 5 and job.unverified_trades().isEmpty()
    assert_same_rows(
        job.read().union(build_late_bars(job.late_trades())),
        build_closed_bars(make_valid_trades_df(spark, rows), job.closing),
    )


def test_each_batch_publishes_separately_without_rewriting_files(runs):
    future, folder = runs[stopped_and_resumed]
    _, query, _, published_mtimes = future.result()
    assert (
        published_mtimes
        and published_mtimes.items() < get_file_mtimes(folder / "bars").items()
    )
    assert [
        pq.read_table(batch_dir).num_rows > 0
        for batch_dir in (folder / "bars").glob("batch-*")
    ] == [True] * 3
    assert query.lastProgress.stateOperators[0].numRowsTotal == 93


def test_rejects_bar_sizes_that_differ_from_saved_state(spark, runs):
    with pytest.raises(ValueError, match="was built with"):
        ClosedBars(spark, runs[stopped_and_resumed][1])


def test_buffer_reorders_across_batches_and_flushes_on_timeout(runs):
    job = runs[reordered][0].result()
    assert collect_rows(
        job.late_trades().select("trade_id", "quote_qty", "reason")
    ) == [(6, 11, "id_passed")]
    assert_same_rows(
        job.read().select("bar_id", "ts"), [(0, at(3)), (1, at(7)), (2, at(10))]
    )
    state = (
        job.spark.read.format("statestore")
        .load(job.folder / "_stream")
        .select("value.groupState.buffer.*")
    )
    assert collect_rows(state.select("last_id", "waiting")) == [(22, [])]


def test_trades_behind_watermark_are_aggregated_or_marked_late_exactly_once(
    spark, runs
):
    job, query, aggregated, late = runs[watermarked][0].result()
    assert_same_rows(
        job.read(), build_time_bars(make_valid_trades_df(spark, aggregated))
    )
    assert_same_rows(job.late_trades(), make_valid_trades_df(spark, late))
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_watermarked_ledger_counts_each_trade_once(runs):
    job, _, aggregated, late = runs[watermarked][0].result()
    totals = job.ledger().groupBy("status").sum("cnt")
    assert_same_rows(
        totals, [("closed", len(aggregated)), ("late", len(late)), ("open", 1)]
    )
    assert_same_rows(
        job.open_trades(),
        make_valid_trades_df(job.spark, [make_trade("A", 2**20 + 2, 9000)]),
    )


def test_future_dated_trade_is_quarantined_without_advancing_watermark(spark, runs):
    job, on_time, future_dated = runs[misdated][0].result()
    assert_same_rows(job.premature_trades(), make_valid_trades_df(spark, future_dated))
    assert_same_rows(
        job.read(), build_time_bars(make_valid_trades_df(spark, on_time[:-1]))
    )
    assert_same_rows(job.open_trades(), make_valid_trades_df(spark, on_time[-1:]))
    assert job.late_trades().isEmpty()


def test_union_of_closed_and_open_bars_matches_batch_bars_of_on_time_trades(
    spark, runs
):
    job, _, rows, _ = runs[stopped_and_resumed][0].result()
    on_time = make_valid_trades_df(spark, rows).join(
        job.late_trades(), ["symbol", "trade_id"], "left_anti"
    )
    assert_same_rows(
        job.read().union(job.open_bars()), bars_of_all_types(on_time, rules=SMALL_BARS)
    )


@pytest.mark.parametrize(
    "table", ["read", "open_bars", "late_trades", "unverified_trades"]
)
def test_warm_start_matches_cold_start(runs, table):
    warm, cold = (
        collect_rows(getattr(runs[scenario][0].result(), table)())
        for scenario in (warm_started, cold_started)
    )
    assert cold
    assert_same_rows(warm, cold)


@pytest.mark.parametrize(
    "table", ["read", "open_bars", "late_trades", "unverified_trades"]
)
def test_migrated_stream_matches_uninterrupted_stream(runs, table):
    assert_same_rows(
        *(
            getattr(runs[scenario][0].result(), table)()
            for scenario in (taken_over, cold_started)
        )
    )


def test_migrated_stream_uses_its_own_partition_count(spark, runs):
    folder = runs[taken_over][1]
    for num_partitions in (1, 3):
        operators = spark.read.format("state-metadata").load(
            f"{folder}/{num_partitions}/_stream"
        )
        assert operators.first().numPartitions == num_partitions


def test_migration_preserves_buffered_trades(spark, runs):
    job = runs[taken_over_while_waiting][0].result()
    assert_same_rows(
        job.waiting_trades(),
        make_valid_trades_df(spark, [make_trade("A", 7, 7), make_trade("B", 8, 8)]),
    )
    assert collect_rows(job.read().select("bar_id", "ts", "cnt")) == [(0, at(3), 3)]
    assert collect_rows(
        job.open_bars().where("bar_type = 'tick'").select("bar_id", "ts", "cnt")
    ) == [(1, at(5), 2)]


def test_two_jobs_cannot_resume_from_same_state(spark, runs, tmp_path):
    folder = runs[taken_over][1]
    retired_job, other_job = (
        ClosedBars(spark, path, rules=SMALL_BARS) for path in (folder / "1", tmp_path)
    )
    with pytest.raises(ValueError, match="was taken over"):
        retired_job.catch_up(folder / "in")
    with pytest.raises(ValueError, match="was taken over"):
        other_job.take_over(retired_job)


def test_migration_requires_new_job_with_same_bar_rules(spark, runs, tmp_path):
    source_job = runs[cold_started][0].result()
    with pytest.raises(ValueError, match="was built with"):
        ClosedBars(spark, tmp_path).take_over(source_job)
    with pytest.raises(ValueError, match="has begun"):
        runs[warm_started][0].result().take_over(source_job)
    assert not source_job.is_retired


def test_job_cannot_start_after_incomplete_migration(spark, tmp_path):
    source_job, target_job = (ClosedBars(spark, tmp_path / name) for name in "12")
    target_job._succeed(source_job)
    write_batch_files(tmp_path / "in")
    with pytest.raises(ValueError, match="take over again"):
        target_job.catch_up(tmp_path / "in")


@pytest.mark.parametrize("length", [2 * MINUTE, 6 * MINUTE])
def test_rollup_bars_are_published_once_and_match_batch_bars(spark, runs, length):
    job, query, aggregated = runs[rolled_up][0].result()
    bars = (
        job.longer_bars()
        .where(F.col("bar_end") == F.col("bar_start") + length)
        .drop("bar_end")
    )
    assert_same_rows(
        bars, build_time_bars(make_valid_trades_df(spark, aggregated), length)
    )
    assert collect_rows(job.late_trades().select("symbol")) == [("C",)]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2, 2]


@pytest.mark.parametrize("minutes", [[1], [2, 5], [5, 5], [0.5]])
def test_rollup_intervals_must_be_multiples_of_shorter_intervals(
    spark, tmp_path, minutes
):
    with pytest.raises(ValueError, match="multiple"):
        WatermarkedBars(spark, tmp_path, rollups=[n * MINUTE for n in minutes])


def test_trades_stay_buffered_across_runs_until_gap_is_filled(spark, runs):
    job, buffered_trades = runs[scheduled][0].result()
    assert_same_rows(
        buffered_trades,
        make_valid_trades_df(spark, [make_trade("A", n, n) for n in (4, 5)]),
    )
    assert_same_rows(
        job.waiting_trades(), make_valid_trades_df(spark, [make_trade("A", 7, 7)])
    )
    assert collect_rows(job.read().select("bar_id", "ts", "cnt")) == [(0, at(3), 3)]
    assert job.late_trades().isEmpty()


def test_rejects_warm_start_after_stream_has_started(spark, runs):
    with pytest.raises(ValueError, match="has begun"):
        runs[cold_started][0].result().start_from(make_valid_trades_df(spark, []))


def test_state_is_empty_before_first_batch(spark, tmp_path):
    job = ClosedBars(spark, tmp_path / "closed")
    assert job.open_bars().isEmpty() and job.waiting_trades().isEmpty()
    assert WatermarkedBars(spark, tmp_path / "watermarked").ledger().isEmpty()
