"""Tests for physical plan properties that matter at scale, such as pushdown, scan counts and shuffle skew."""

import inspect
import re

import pytest

from marketframe.operators.bars import bars_of_all_types
from marketframe.operators.closed_bars import (
    ClosingRules,
    build_partial_bars_with_status,
    with_lateness,
)
from marketframe.operators.resetting_bars import build_resetting_bars
from marketframe.plans import (
    coins,
    companies,
    currencies,
    inflation,
    quality,
    responses,
    stocks,
    trades,
)
from marketframe.plans.catalog import QUERIES
from marketframe.sources.landed import ASSETS, COIN_QUOTES, TRADES
from marketframe.sources.trades import AMOUNT_COLUMNS, valid_trades
from marketframe.streaming.warm_start import build_initial_states
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    get_shuffle_bytes_per_task,
    get_executed_plan_nodes,
    land,
    nodes,
    get_physical_plan,
    submit_all,
)

BATCH_MODULES = (
    coins,
    companies,
    currencies,
    inflation,
    quality,
    responses,
    stocks,
    trades,
)
BATCH_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in {module.__name__ for module in BATCH_MODULES}
]
PYTHON_UDF_QUERIES = {
    "correlated_peers",
    "custom_group_reducer",
    "daily_series_in_pieces",
    "mergeable_group_reducer",
    "resetting_dollar_bars",
}


@pytest.fixture(scope="module")
def plans(spark, small_data):
    return submit_all(
        lambda name: get_physical_plan(QUERIES[name](spark, small_data)), BATCH_QUERIES
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_unpartitioned_windows_read_only_top_n_rows_or_partition_sizes(name, plans):
    for node in nodes(plans[name].result()):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert re.search(
                r"TakeOrderedAndProject|HashAggregate\(keys=\[_range", node.toString()
            )


@pytest.mark.parametrize(
    ("name", "columns", "filters"),
    [
        ("daily_returns", ["symbol", "date", "adj_close", "fetched_at"], []),
        ("trade_id_gaps", ["symbol", "trade_id", "time_ms"], []),
        (
            "spot_prices",
            ["seq", "asset_id", "currency", "ts", "price"],
            ["In(currency", "OrEqual(ts"],
        ),
        (
            "fx_history",
            ["base", "quote", "date", "rate", "fetched_at"],
            ["(quote,EUR)", "LessThan(date"],
        ),
        ("series_metadata", ["payload_id", "dataset", "body"], ["In(dataset"]),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(name, columns, filters, plans):
    scan = next(
        node
        for node in nodes(plans[name].result())
        if node.nodeName().startswith("Scan")
    )
    assert list(scan.requiredSchema().fieldNames()) == columns
    assert all(
        predicate in scan.metadata().apply("PushedFilters") for predicate in filters
    )


@pytest.fixture(scope="module")
def skewed_data(spark, tmp_path_factory):
    """Write single-symbol trades in which a third of the rows are duplicates and a third share one timestamp."""
    market_tables = {table: EDGE_CASE_TABLES[table] for table in (ASSETS, COIN_QUOTES)}
    data_dir = land(tmp_path_factory.mktemp("skewed"), market_tables)
    spark.range(900_000, numPartitions=8).selectExpr(
        "least(id, 600000) * 5 AS id"
    ).selectExpr(
        "'BTCUSD' AS symbol",
        "id AS trade_id",
        "1709078400000 + least(id, 1500000) * 100 AS time_ms",
        "CAST(100 + id % 97 AS string) AS price",
        "'0.7' AS qty",
        "CAST(id % 9973 AS string) AS quote_qty",
    ).write.parquet(
        TRADES.path(data_dir)
    )
    return data_dir


def count_trade_scans(plan_nodes):
    return sum(
        node.nodeName().startswith("Scan") and "trade_id" in node.toString()
        for node in plan_nodes
    )


@pytest.mark.parametrize(
    "name",
    [
        "volume_bars",
        "resetting_dollar_bars",
        "calibrated_dollar_bars",
        "trade_id_gaps",
        "bad_tick_detection",
        "trades_with_prevailing_quote",
    ],
)
def test_skewed_symbol_is_scanned_once_and_distributed_across_tasks(
    spark, skewed_data, many_partitions, name
):
    plan_nodes = get_executed_plan_nodes(QUERIES[name](spark, skewed_data))
    large_shuffles = [
        sizes
        for sizes in get_shuffle_bytes_per_task(plan_nodes)
        if sum(sizes) > 1_000_000
    ]
    assert large_shuffles and all(
        max(sizes) < 0.3 * sum(sizes) for sizes in large_shuffles
    )
    assert count_trade_scans(plan_nodes) == 1


def test_bars_spanning_multiple_blocks_do_not_cause_shuffle_skew(
    spark, many_partitions
):
    small_trades = spark.range(1_500_000, numPartitions=8).selectExpr(
        "IF(id >= 0, 'A', 'B') AS symbol",
        "id AS trade_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS ts",
        *(
            f"CAST(0.25 + pmod(hash(id), 50) / 100 AS decimal(18,8)) AS {name}"
            for name in AMOUNT_COLUMNS
        ),
    )
    shuffles = list(
        get_shuffle_bytes_per_task(
            get_executed_plan_nodes(build_resetting_bars(small_trades))
        )
    )
    assert max(map(max, shuffles)) < 0.3 * max(map(sum, shuffles))
    assert all(
        max(sizes) < 0.7 * sum(sizes)
        for sizes in shuffles
        if sum(sizes) > 0.15 * max(map(sum, shuffles))
    )


def test_initial_state_for_skewed_symbol_is_bounded_and_built_across_tasks(
    spark, skewed_data, many_partitions
):
    closing_rules = ClosingRules()
    trades_with_lateness = with_lateness(
        valid_trades(TRADES.read(spark, skewed_data)), closing_rules
    )
    states = build_initial_states(
        trades_with_lateness,
        build_partial_bars_with_status(trades_with_lateness, closing_rules),
        closing_rules,
        max_gaps=64,
    )
    large_shuffles = [
        sizes
        for sizes in get_shuffle_bytes_per_task(get_executed_plan_nodes(states))
        if sum(sizes) > 1_000_000
    ]
    assert large_shuffles and all(
        max(sizes) < 0.3 * sum(sizes) for sizes in large_shuffles
    )
    [(_, buffer, open_bars)] = states.collect()
    assert len(buffer.gaps) == 64 and open_bars.totals["tick"] == 600_001
    assert sum(map(len, open_bars.bars.values())) <= 5


def test_all_bar_types_share_one_scan(spark, small_data):
    assert (
        count_trade_scans(
            get_executed_plan_nodes(
                bars_of_all_types(valid_trades(TRADES.read(spark, small_data)))
            )
        )
        == 1
    )


QUERY_FILTER_PARAMS = [
    (name, parameter)
    for name, query in QUERIES.items()
    for parameter in ("symbols", "asset_ids")
    if parameter in inspect.signature(query).parameters and name in BATCH_QUERIES
]


@pytest.mark.parametrize(("name", "parameter"), QUERY_FILTER_PARAMS)
def test_instrument_filter_is_pushed_down_to_scan(spark, small_data, name, parameter):
    plan = get_physical_plan(
        QUERIES[name](spark, small_data, **{parameter: ["CHOSEN"]})
    )
    scans = [node for node in nodes(plan) if node.nodeName().startswith("Scan")]
    assert "CHOSEN" in scans[0].dataFilters().toString()
