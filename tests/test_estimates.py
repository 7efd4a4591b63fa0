"""Error bounds of sketch-based estimates, checked against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.functions.times import HOUR, from_epoch
from marketframe.operators.searches import estimate_distinct_coins_searched
from marketframe.operators.trade_analytics import estimate_trade_value_quantiles
from marketframe.plans.coins import approx_searched_assets
from marketframe.plans.stocks import approx_return_quantiles
from marketframe.plans.trades import approx_trade_size_quantiles
from marketframe.sources.landed import COIN_SEARCHES
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import collect_rows, run_reference_sql


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_quantiles(rows, groups, probabilities):
    """Assert that each estimate is a value from its group, with a rank error of at most 0.1% plus one."""
    assert {key for key, *_ in rows} == set(groups)
    for key, count, *estimates in rows:
        values = sorted(groups[key])
        assert count == len(values)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_trade_value_quantiles_are_observed_values_within_rank_tolerance(spark):
    trades = spark.range(200_003, numPartitions=6).selectExpr(
        "CASE WHEN id < 200000 THEN 'busy' WHEN id = 200000 THEN 'one' ELSE 'two' END AS symbol",
        "CAST(CAST(pmod(xxhash64(id), 1000000000000000000) AS decimal(18,0)) * 0.00000001"
        " AS decimal(18,8)) AS quote_qty",
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = collect_rows(estimate_trade_value_quantiles(trades, probabilities))
    assert_quantiles(
        estimates, group_by_key(collect_rows(trades)), probabilities.values()
    )


def test_trade_size_quantiles_count_each_valid_trade_once(spark, odd_data):
    values = group_by_key(
        run_reference_sql("valid_trades", odd_data)[["symbol", "quote_qty"]].values
    )
    assert_quantiles(
        collect_rows(approx_trade_size_quantiles(spark, odd_data)),
        values,
        [0.5, 0.9, 0.99],
    )


def test_return_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_data, odd_data
):
    for data_dir in (medium_data, odd_data):
        returns = run_reference_sql("usable_returns", data_dir).dropna()
        returns_by_month = group_by_key(
            (f"{day:%Y-%m}", round(rtn, 12))
            for day, rtn in returns[["date", "log_rtn"]].values
        )
        rows = [
            (f"{month:%Y-%m}", count, *(round(rtn, 12) for rtn in estimates))
            for month, count, *estimates in collect_rows(
                approx_return_quantiles(spark, data_dir)
            )
        ]
        assert_quantiles(rows, returns_by_month, [0.01, 0.05, 0.5, 0.95, 0.99])


def assert_coin_counts(rows, searches):
    """Assert that hourly and trailing 24-hour distinct counts are within 5% for every hour with a search."""
    coins_by_hour = group_by_key(
        (ts.replace(minute=0, second=0, microsecond=0), coin) for ts, coin in searches
    )
    assert {start for start, *_ in rows} == set(coins_by_hour)
    for start, hourly_estimate, trailing_estimate in rows:
        trailing_coins = set().union(
            *(
                coins
                for hour, coins in coins_by_hour.items()
                if start - 23 * HOUR <= hour <= start
            )
        )
        assert hourly_estimate == pytest.approx(
            len(set(coins_by_hour[start])), rel=0.05
        )
        assert trailing_estimate == pytest.approx(len(trailing_coins), rel=0.05)


def test_distinct_coin_counts_exclude_unmatched_searches(spark, odd_data):
    matched_searches = [
        (ts, coin)
        for _, coin, ts in EDGE_CASE_TABLES[COIN_SEARCHES]
        if coin is not None
    ]
    assert_coin_counts(
        collect_rows(approx_searched_assets(spark, odd_data)), matched_searches
    )


def test_distinct_coin_counts_are_within_five_percent(spark):
    hour = F.element_at(
        F.lit([0, 0, 0, 1, 23, 24, 60]), (F.col("id") % 7 + 1).cast("int")
    )
    coin = F.when(hour == 60, F.lit("")).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(80_000)).cast("string")
    )
    searches = spark.range(150_000).select(
        from_epoch(hour, HOUR).alias("ts"), coin.alias("asset_id")
    )
    assert_coin_counts(
        collect_rows(estimate_distinct_coins_searched(searches)), collect_rows(searches)
    )
