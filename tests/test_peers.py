"""Tests that the blockwise search for correlated stocks matches a brute-force pairwise comparison."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.operators import peers
from marketframe.operators.peers import find_closest_peers, replicate_to_tiles
from tests.support import assert_same_rows, day, make_df


@pytest.mark.parametrize("block_size", [4, 1024])
def test_peers_match_pandas_with_gaps_ties_and_constant_returns(spark, block_size):
    rng = np.random.default_rng(9)
    returns = pd.DataFrame(
        rng.normal(0, 0.01, (40, 14)) + rng.normal(0, 0.01, (40, 1)),
        columns=[*"abcdefghijklmn"],
    )
    returns = returns.mask(rng.random(returns.shape) < 0.25)
    returns["É"] = returns["Z"] = returns["a"]
    returns["flat"], returns["steady"] = 0.0, 0.1
    returns["wakes late"] = np.where(returns.index < 38, 0.1, returns.index / 100)
    returns["nearly steady"] = 0.1 + returns["b"] / 1e5

    expected = []
    for symbol in returns:
        pairs = {
            peer: returns[[symbol, peer]].dropna() for peer in returns if peer != symbol
        }
        ranked = sorted(
            (-round(pair.corr().iloc[0, 1], 10), peer, len(pair))
            for peer, pair in pairs.items()
            if len(pair) >= 22 and pair.nunique().min() > 1
        )
        expected += [
            (symbol, rank, peer, n_days, -neg_corr)
            for rank, (neg_corr, peer, n_days) in enumerate(ranked[:3], 1)
        ]
    rows = [(symbol, day(n), value) for (n, symbol), value in returns.stack().items()]
    actual = find_closest_peers(
        make_df(spark, rows, "symbol string, date date, log_rtn double"),
        3,
        22,
        block_size,
    )
    assert_same_rows(actual, expected)


def test_tiling_skips_block_pairs_with_insufficient_date_overlap(spark):
    rows = [
        (f"{n}-{period}", day(28 * period + i), n * i % 7.0)
        for period in range(5)
        for n in range(4)
        for i in range(30)
    ]
    assert (
        replicate_to_tiles(
            make_df(spark, rows, "symbol string, date date, log_rtn double"),
            22,
            block_size=4,
        ).count()
        == 20
    )


def test_long_histories_use_smaller_blocks_without_changing_peers(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        (f"S{n}", day(i), rng.normal())
        for n in range(12)
        for i in range(3 * n, 100 - n % 4 * 9)
    ]
    returns = make_df(spark, rows, "symbol string, date date, log_rtn double")
    expected = [tuple(row) for row in find_closest_peers(returns, 3, 22).collect()]
    monkeypatch.setattr(peers, "_BLOCK_RETURNS", 100, raising=False)
    tiles = (
        replicate_to_tiles(returns, 22, block_size=1024)
        .groupBy("low", "high")
        .agg(F.sum(F.size("day")))
    )
    assert max(n_returns for *_, n_returns in tiles.collect()) <= 400
    assert_same_rows(find_closest_peers(returns, 3, 22), expected)


def test_tile_search_bounds_peak_memory_with_skewed_history_lengths():
    rng = np.random.default_rng(4)
    days = [
        np.arange(6000 - length, 6000, dtype=np.int32)
        for length in [6000, *rng.integers(70, 200, 599)]
    ]
    series = {
        f"S{n:03}": pd.Series(rng.normal(size=len(stock_days)), stock_days)
        for n, stock_days in enumerate(days)
    }
    columns = {
        "symbol": list(series),
        "day": days,
        "log_rtn": [returns.to_numpy() for returns in series.values()],
    }
    tile = pa.table(columns | dict.fromkeys(["low", "high", "block"], [0] * len(days)))
    tracemalloc.start()
    try:
        top_peers = peers._find_top_peers_in_tile(tile, 1, 60)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * 2**20
    correlations = (
        pd.DataFrame(series).tail(200).corr().mask(np.eye(len(days), dtype=bool))
    )
    assert top_peers["peer"].to_pylist() == correlations.idxmax().tolist()
    assert np.allclose(top_peers["correlation"], correlations.max())
