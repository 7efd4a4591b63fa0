"""Find each stock's closest peers by return correlation.

Each pair is compared on its common dates, which rules out fixed per-stock sketches, so the search is
exact. Stocks are partitioned into blocks by trading period. Each history is replicated only to blocks
whose date range overlaps it enough, and is trimmed to that range. A task processes a tile (a pair of
blocks), computes all its correlations with batched matrix products, and emits only each stock's top
peers. Capping the number of stocks and returns per block bounds task memory, but compute cost is
quadratic in the number of stocks trading at the same time.
"""

import json
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numbers import truncating_divide
from marketframe.operators.ranking import rank_all, top_rows_per_key
from marketframe.workspace import truncate_lineage

_PAIR_SCHEMA = "symbol string, peer string, n_days bigint, correlation double"
# Round so that equal correlations tie regardless of which task computed them.
_DECIMALS = 10
# A one-pass variance below this fraction of the sum of squares suffers from catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
# Blocks with more returns than this (about 12 MB) are split.
_BLOCK_RETURNS = 2**20
# Number of stocks per block to pivot into a dense stock-by-date matrix at a time.
_STOCKS_PER_BATCH = 128

# Parallel (days, returns) arrays for one stock.
_History = tuple[np.ndarray, np.ndarray]


def find_closest_peers(
    returns: DataFrame, n: int = 5, min_days: int = 60, block_size: int = 1024
) -> DataFrame:
    """Return each symbol's top `n` peers by Pearson `correlation` of `log_rtn` over their `n_days` common dates.

    A pair must have at least `min_days` common dates, over which neither stock's returns are constant.
    Ties are broken by peer symbol in ascending order.
    """
    tiles = replicate_to_tiles(returns, min_days, block_size).groupBy("low", "high")
    candidates = tiles.applyInArrow(
        lambda tile: _find_top_peers_in_tile(tile, n, min_days), _PAIR_SCHEMA
    )
    ranked = top_rows_per_key(
        candidates, ["symbol"], [F.desc("correlation"), "peer"], n
    )
    return ranked.select("symbol", "rank", "peer", "n_days", "correlation")


def replicate_to_tiles(returns: DataFrame, min_days: int, block_size: int) -> DataFrame:
    """Replicate each stock's history to every block pair (`low`, `high`) that may contain one of its peers."""
    histories = truncate_lineage(
        returns.dropna(subset=["log_rtn"])
        .groupBy("symbol")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.unix_date("date").alias("day"), "log_rtn"))
            ).alias("history")
        )
        .filter(F.size("history") >= min_days)
        .select("symbol", "history.day", "history.log_rtn")
        .withColumns(
            {
                "first": F.array_min("day"),
                "last": F.array_max("day"),
                "n_returns": F.size("day"),
            }
        )
    )
    ranked = rank_all(histories, ["last", "first", "symbol"])
    n_prior_returns = F.sum("n_returns").over(
        Window.partitionBy("block").orderBy("rank")
    ) - F.col("n_returns")
    blocked = ranked.withColumn(
        "block", truncating_divide(F.col("rank") - 1, block_size)
    )
    blocked = blocked.withColumn(
        "block",
        F.col("block") * block_size
        + truncating_divide(n_prior_returns, _BLOCK_RETURNS),
    )
    # Safe to collect: one row per block, or a few thousand rows for a million stocks.
    date_ranges = sorted(
        blocked.groupBy("block").agg(F.min("first"), F.max("last")).collect()
    )
    start, end = F.col("span")[1], F.col("span")[2]
    overlap_days = F.least("last", end) - F.greatest("first", start) + 1
    n_before = F.when(
        F.col("first") < start, F.size(F.filter("day", lambda day: day < start))
    ).otherwise(0)
    n_after = F.when(
        F.col("last") > end, F.size(F.filter("day", lambda day: day > end))
    ).otherwise(0)
    slice_args = F.col("n_before") + 1, F.col("n_returns") - F.col("n_before") - F.col(
        "n_after"
    )
    return (
        blocked.withColumn(
            "span",
            F.explode(
                F.from_json(F.lit(json.dumps(date_ranges)), "array<array<bigint>>")
            ),
        )
        .filter(overlap_days >= min_days)
        .withColumns(
            {
                "low": F.least("block", F.col("span")[0]),
                "high": F.greatest("block", F.col("span")[0]),
            }
        )
        .withColumns({"n_before": n_before, "n_after": n_after})
        .select(
            "low",
            "high",
            "block",
            "symbol",
            *(F.slice(name, *slice_args).alias(name) for name in ("day", "log_rtn")),
        )
    )


def _find_top_peers_in_tile(tile: pa.Table, n: int, min_days: int) -> pa.Table:
    """Return each stock's top `n` peers from the other block, or from its own block for a diagonal tile."""
    by_symbol = pc.sort_indices(tile["symbol"]).to_numpy()
    low, high = (
        by_symbol[pc.equal(tile["block"], tile[side]).to_numpy()[by_symbol]]
        for side in ("low", "high")
    )
    histories = [
        (np.asarray(d.values), np.asarray(r.values))
        for d, r in zip(tile["day"], tile["log_rtn"])
    ]
    counts, correlations = _correlate_in_batches(
        [histories[i] for i in low], [histories[i] for i in high], min_days
    )

    def select_top(
        stocks: np.ndarray,
        peers: np.ndarray,
        counts: np.ndarray,
        correlations: np.ndarray,
    ) -> pa.Table:
        top_indices = np.argsort(-correlations, axis=1, kind="stable")[:, :n]
        rows, ranks = np.isfinite(
            np.take_along_axis(correlations, top_indices, axis=1)
        ).nonzero()
        columns = top_indices[rows, ranks]
        return pa.table(
            {
                "symbol": tile["symbol"].take(stocks[rows]),
                "peer": tile["symbol"].take(peers[columns]),
                "n_days": counts[rows, columns].astype(np.int64),
                "correlation": correlations[rows, columns],
            }
        )

    if tile["low"][0] == tile["high"][0]:
        np.fill_diagonal(correlations, np.nan)
        return select_top(low, high, counts, correlations)
    return pa.concat_tables(
        [
            select_top(low, high, counts, correlations),
            select_top(high, low, counts.T, correlations.T),
        ]
    )


def _correlate_in_batches(
    left: list[_History], right: list[_History], min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Batch two lists of histories and run `_compute_correlations` on each batch pair's common days."""
    counts = np.zeros((len(left), len(right)))
    correlations = np.full((len(left), len(right)), np.nan)
    for (rows, left_days), (columns, right_days) in product(
        _batch_histories(left), _batch_histories(right)
    ):
        if len(days := np.intersect1d(left_days, right_days, assume_unique=True)):
            x = _build_return_matrix(left, rows, days)
            y = _build_return_matrix(right, columns, days)
            cells = np.ix_(rows, columns)
            counts[cells], correlations[cells] = _compute_correlations(x, y, min_days)
    return counts, correlations


def _batch_histories(
    histories: list[_History],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch histories of similar length, yielding each batch's indices and the union of its days."""
    by_length = np.argsort([len(days) for days, _ in histories], kind="stable")
    for indices in np.split(
        by_length, range(_STOCKS_PER_BATCH, len(histories), _STOCKS_PER_BATCH)
    ):
        if len(indices):
            yield indices, np.unique(np.concatenate([histories[i][0] for i in indices]))


def _build_return_matrix(
    histories: list[_History], indices: np.ndarray, days: np.ndarray
) -> np.ndarray:
    """Align the selected histories' returns to ascending `days`, one row per history. Missing values are NaN."""
    # Days not in `days` map to an extra last column, which is dropped from the result.
    column_lookup = np.full(days[-1] - days[0] + 3, len(days))
    column_lookup[days - days[0] + 1] = np.arange(len(days))
    returns = np.full((len(indices), len(days) + 1), np.nan)
    for row, i in zip(returns, indices):
        stock_days, stock_returns = histories[i]
        row[column_lookup.take(stock_days - days[0] + 1, mode="clip")] = stock_returns
    return returns[:, :-1]


def _compute_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise common-day counts and correlations for the rows of two matrices. NaN means missing."""
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    counts = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / counts
        sum_sq_dev_y = sum_sq_y - sum_y**2 / counts
        correlations = (x @ y.T - sum_x * sum_y / counts) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    is_candidate = (counts >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = (sum_sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sum_sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in np.argwhere(is_candidate & is_unstable):
        common = np.stack([x[i], y[j]])[:, mask_x[i] * mask_y[j] > 0]
        correlations[i, j] = (
            np.corrcoef(common - common[:, :1])[0, 1]
            if np.ptp(common, axis=1).all()
            else np.nan
        )
    return counts, np.where(is_candidate, correlations.round(_DECIMALS), np.nan)
