"""Test that bucketed tables avoid shuffles and support partition and bucket pruning."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketframe.operators.bars import DOLLAR, build_threshold_bars
from marketframe.plans.loads import bucketed_daily_returns
from marketframe.plans.stocks import daily_returns
from marketframe.sources.laid_out import BUCKETED_TRADES, BucketedTrades
from marketframe.storage.results import InputChangedError
from tests.support import (
    assert_same_rows,
    get_shuffle_bytes_per_task,
    get_executed_plan_nodes,
)

N_TRADES = 40_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A single-symbol table with 122 trade ID blocks across three days, loaded in two overlapping batches."""
    raw_df = spark.range(N_TRADES).selectExpr(
        *(
            "'BTCUSD' AS symbol",
            "id * 50 AS trade_id",
            "1709078400000 + id * 6000 AS time_ms",
        ),
        *(
            "string(100 + id % 97) AS price",
            "'0.7' AS qty",
            "string(id % 89) AS quote_qty",
        ),
    )
    table = BucketedTrades(
        spark, tmp_path_factory.mktemp("bucketed") / "it's here", buckets=8
    )
    table.land(raw_df.filter("id < 30000"))
    table.land(raw_df.filter("id >= 10000"))
    return table


def get_scan_nodes(plan_nodes):
    return [node for node in plan_nodes if node.nodeName().startswith("Scan")]


def test_deduplicates_without_shuffle_and_prunes_date_partitions(table):
    single_day_df = table.current(start=date(2024, 2, 29), end=date(2024, 3, 1))
    plan_nodes = get_executed_plan_nodes(single_day_df)
    assert not [node for node in plan_nodes if "Exchange" in node.nodeName()]
    assert get_scan_nodes(plan_nodes)[0].metrics().apply("numPartitions").value() == 1
    assert single_day_df.count() == 14_400


def test_hot_symbol_is_distributed_across_all_partitions(table):
    row_counts = [
        count
        for _, count in table.current()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(row_counts) == N_TRADES
        and len(row_counts) == 8
        and max(row_counts) < N_TRADES / 4
    )


def test_running_totals_shuffle_only_summaries_and_bars(table, many_partitions):
    bars = build_threshold_bars(table.current(), DOLLAR, BUCKETED_TRADES)
    assert (
        sum(map(sum, get_shuffle_bytes_per_task(get_executed_plan_nodes(bars))))
        < N_TRADES
    )
    assert_same_rows(bars, build_threshold_bars(table.current(), DOLLAR))


def test_table_reopens_from_path_only_with_matching_bucket_count(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert (
        BucketedTrades(spark, table.folder.path, buckets=8).current().count()
        == N_TRADES
    )
    with pytest.raises(ValueError, match="was built with"):
        BucketedTrades(spark, table.folder.path, buckets=4)


@pytest.mark.parametrize("buckets", [8, 3])
def test_compaction_deduplicates_and_writes_one_file_per_day_and_bucket(
    spark, table, tmp_path, buckets
):
    target = BucketedTrades(spark, tmp_path, buckets)
    for _ in range(2):
        table.compact_into(target)
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == 3 * buckets
        < len(list(Path(table.folder.path).rglob("*.parquet")))
    )
    assert_same_rows(target.read().drop("trade_date"), table.current())
    assert not [
        node
        for node in get_executed_plan_nodes(target.current())
        if "Exchange" in node.nodeName()
    ]


@pytest.mark.parametrize(("buckets", "n_shuffles"), [(8, 0), (3, 1)])
def test_compaction_shuffles_only_when_bucket_count_changes(
    spark, table, tmp_path, buckets, n_shuffles
):
    target = BucketedTrades(spark, tmp_path, buckets)
    plan_nodes = []
    target.append = lambda df: plan_nodes.extend(
        get_executed_plan_nodes(target._arranged(df))
    )
    table.compact_into(target)
    assert (
        plan_nodes and len(list(get_shuffle_bytes_per_task(plan_nodes))) == n_shuffles
    )


def test_compaction_rejects_target_with_different_rows(spark, table, tmp_path):
    incremental, compacted = (
        BucketedTrades(spark, tmp_path / name, buckets=2)
        for name in ("growing", "compact")
    )
    incremental.append(table.read().filter("trade_id < 100"))
    with pytest.raises(InputChangedError):
        table.compact_into(incremental)
    incremental.compact_into(compacted)
    incremental.append(table.read().filter("trade_id < 200"))
    with pytest.raises(InputChangedError):
        incremental.compact_into(compacted)


def test_returns_for_one_symbol_and_year_scan_one_bucket_without_shuffle(
    spark, odd_data, tmp_path
):
    filters = {"symbols": ["BRK.B"], "start": date(2024, 1, 1), "end": date(2025, 1, 1)}
    returns = bucketed_daily_returns(spark, odd_data, output=str(tmp_path), **filters)
    plan_nodes = get_executed_plan_nodes(returns)
    assert not [node for node in plan_nodes if "Exchange" in node.nodeName()]
    assert re.match(
        "1 out of 8",
        get_scan_nodes(plan_nodes)[0].metadata().apply("SelectedBucketsCount"),
    )
    assert get_scan_nodes(plan_nodes)[0].metrics().apply("numPartitions").value() == 1
    assert_same_rows(returns, daily_returns(spark, odd_data, **filters))
