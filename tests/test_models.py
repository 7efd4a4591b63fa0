"""Tests that models outperform their baselines on held-out data, avoid data leakage and are deterministic."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.models.bad_ticks import with_tick_scores
from marketframe.models.clusters import with_cluster
from marketframe.models.imputation import mask_every_nth_row, impute_hidden_prices
from marketframe.models.linear import fit_linear
from marketframe.models.volatility import forecast_volatility, volatility_examples
from marketframe.operators.returns import with_log_returns
from marketframe.operators.series import STOCK_DAYS, with_row_number
from marketframe.plans.learned import risk_return_clusters, screened_time_bars
from marketframe.sources.downloads import get_valid_prices
from marketframe.sources.landed import PRICES, TRADES
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    land,
    to_epoch_millis,
    collect_rows,
    make_typed_trades_df,
)

TEST_START_DATE = date(2023, 7, 1)


@pytest.fixture
def prices(spark, medium_data):
    return get_valid_prices(PRICES.read(spark, medium_data))


def mean_abs_log_error(estimates, method):
    return np.log(estimates[method] / estimates["adj_close"]).abs().mean()


def test_least_squares_splits_weight_between_identical_features(spark):
    examples = spark.range(50).selectExpr(
        "1d AS one", "id * 1d AS x", "id * 1d AS twin", "3d + 2 * id AS y"
    )
    model = fit_linear(examples, ["one", "x", "twin"], "y")
    assert model.weights == pytest.approx({"one": 3, "x": 1, "twin": 1})
    assert model.constant_features == {"one"}


def test_volatility_forecast_is_no_worse_than_linear_baseline(prices):
    returns = with_log_returns(prices)
    training = (
        volatility_examples(returns).where(F.col("date") < TEST_START_DATE).toPandas()
    )
    baseline = np.polynomial.Polynomial.fit(training["previous_rv"], training["rv"], 1)
    held_out = forecast_volatility(returns, TEST_START_DATE).toPandas()
    assert len(held_out) >= 100 and (held_out["forecast"] >= 0).all()
    mae = (held_out["forecast"] - held_out["rv"]).abs().mean()
    assert mae <= (baseline(held_out["previous_rv"]) - held_out["rv"]).abs().mean()


@pytest.mark.parametrize("size", [5, 30, 99, 101])
def test_volatility_forecast_error_stays_near_baseline_on_small_training_sets(
    prices, monkeypatch, size
):
    examples = volatility_examples(with_log_returns(prices))
    training = (
        examples.where(F.col("date") < TEST_START_DATE)
        .orderBy(F.hash("symbol", "date"))
        .limit(size)
    )
    downsampled = training.union(examples.where(F.col("date") >= TEST_START_DATE))
    monkeypatch.setattr(
        "marketframe.models.volatility.volatility_examples", lambda _: downsampled
    )
    held_out = forecast_volatility(None, TEST_START_DATE).toPandas()
    training = training.toPandas()
    baseline = np.polynomial.Polynomial.fit(training["previous_rv"], training["rv"], 1)(
        held_out["previous_rv"]
    )
    assert not np.allclose(held_out["forecast"], baseline)
    assert (held_out["forecast"] - held_out["rv"]).abs().mean() <= 1.05 * (
        baseline - held_out["rv"]
    ).abs().mean()


def test_volatility_forecast_has_no_lookahead_bias(prices):
    def get_september_forecasts(returns):
        forecasts = forecast_volatility(returns, TEST_START_DATE)
        return sorted(
            collect_rows(
                forecasts.where("date = '2023-09-30'").select("symbol", "forecast")
            )
        )

    returns = with_log_returns(prices)
    perturbed_return = F.when(F.col("date") >= date(2023, 9, 1), 9).otherwise(
        1
    ) * F.col("log_rtn")
    assert_same_rows(
        get_september_forecasts(returns.withColumn("log_rtn", perturbed_return)),
        get_september_forecasts(returns),
    )


def test_volatility_forecast_falls_back_to_previous_month_without_training_data(prices):
    forecasts = forecast_volatility(
        with_log_returns(prices), date(1990, 1, 1)
    ).toPandas()
    assert len(forecasts) and (forecasts["forecast"] == forecasts["previous_rv"]).all()


def test_imputation_beats_interpolation_without_leaking_masked_values(prices):
    masked = mask_every_nth_row(prices, 20)
    estimates = impute_hidden_prices(masked).orderBy("symbol", "date").toPandas()
    assert len(estimates) >= 500
    assert mean_abs_log_error(estimates, "method_model") < 0.8 * mean_abs_log_error(
        estimates, "method_interpolate"
    )

    perturbed_columns = {
        name: F.when(F.col("hidden"), 1.0).otherwise(F.col(name))
        for name in ("open", "adj_close")
    }
    perturbed_estimates = (
        impute_hidden_prices(masked.withColumns(perturbed_columns))
        .orderBy("symbol", "date")
        .toPandas()
    )
    assert list(perturbed_estimates["method_model"]) == list(estimates["method_model"])


@pytest.mark.parametrize("run", [2, 5, 20])
def test_imputation_beats_interpolation_on_consecutive_masked_days(prices, run):
    masked = with_row_number(prices, STOCK_DAYS).withColumn(
        "hidden", F.col("position") % (5 * run) >= 4 * run
    )
    estimates = impute_hidden_prices(masked).toPandas()
    assert len(estimates) > 0.9 * masked.where("hidden").count()
    assert mean_abs_log_error(estimates, "method_model") < mean_abs_log_error(
        estimates, "method_interpolate"
    )


def test_imputation_learns_from_other_stocks_alone(spark):
    rng = np.random.default_rng(4)
    market = np.cumsum(rng.normal(0, 0.02, 200))
    rows = [
        (f"S{stock}", day(n), None, None, math.exp(log_price))
        for stock in range(30)
        for n, log_price in enumerate(market + np.cumsum(rng.normal(0, 0.004, 200)))
        if n >= stock
    ]
    prices = make_df(
        spark,
        rows,
        "symbol string, date date, open double, close double, adj_close double",
    )
    estimates = impute_hidden_prices(mask_every_nth_row(prices, 20)).toPandas()
    assert mean_abs_log_error(estimates, "method_model") < 0.4 * mean_abs_log_error(
        estimates, "method_interpolate"
    )


def test_clustering_assigns_each_stock_to_nearest_centroid(spark, medium_data):
    stocks = risk_return_clusters(spark, medium_data).toPandas()
    features = stocks[["volatility", "mean_rtn"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(stocks["cluster"]).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids["volatility"].is_monotonic_increasing
    )
    assert list(distances.argmin(axis=1)) == list(stocks["cluster"])


def test_finds_well_separated_clusters_regardless_of_partitioning(spark):
    rng = random.Random(6)
    centers = {0: (1, 0), 1: (5, 9), 2: (9, 0)}
    rows = [
        (n, rng.gauss(x, 0.3), rng.gauss(y, 0.3))
        for n, (x, y) in centers.items()
        for _ in range(99)
    ]
    for num_partitions in (1, 7):
        df = make_df(spark, rows, "cloud int, x double, y double").repartition(
            num_partitions
        )
        assert with_cluster(df, "x", "y", 3).where("cloud != cluster").isEmpty()


@pytest.mark.parametrize(
    ("points", "classes"),
    [
        ([(0.1, 1)] * 30 + [(0.1, 2), (0.1, 3)], {0, 1, 2}),
        ([(0, 0), (1e-9, 0), (1000, 0)], {0, 1, 2}),
        ([(1, 1), (1, 1), (2, 2)], {0, 1}),
        ([(0.1, 0.3)] * 7, {0}),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, points, classes):
    clustered = with_cluster(make_df(spark, points, "x double, y double"), "x", "y", 3)
    assert {cluster for *_, cluster in collect_rows(clustered)} == classes


def test_clustering_raises_when_not_converged(spark):
    points = spark.range(200).selectExpr("pow(id, 4) AS x", "sin(id) AS y")
    with pytest.raises(RuntimeError, match="not settled"):
        with_cluster(points, "x", "y", 3, max_steps=2)


def test_flags_spikes_but_not_level_shifts_or_volatile_symbols(spark):
    rng = random.Random(8)
    rows = []
    spikes = {0: 10, 99: 0.8, 100: 1.25, 16_383: 1.1, 16_384: 1.1, 16_499: 0}
    for symbol, volatility in [("calm", 0.0005), ("lively", 0.05)]:
        price = 100.0
        for n in [*range(200), *range(16_300, 16_500)]:
            price *= math.exp(rng.gauss(0, volatility)) * (1.5 if n == 150 else 1)
            spike_factor = spikes.get(n, 1) if symbol == "calm" else 1
            rows.append((symbol, n, n, f"{price * spike_factor:.8f}", 1, 1))
    illiquid_rows = [("rare", 1, 1, 1, 1, 1), ("rare", 2, 2, 50, 1, 1)]
    scored = with_tick_scores(make_typed_trades_df(spark, rows + illiquid_rows)).select(
        "symbol", "trade_id", "is_bad"
    )
    scored_rows = collect_rows(scored)
    assert len(scored_rows) == len(rows) + len(illiquid_rows)
    assert {(symbol, n) for symbol, n, is_bad in scored_rows if is_bad} == {
        ("calm", n) for n in spikes
    }


@pytest.mark.parametrize(
    ("spikes", "settings", "bar"),
    [
        (1, {}, (102, 10)),
        (3, {}, (102, 10)),
        (3, {"reach": 2}, (1000, 13)),
        (1, {"threshold": 1e4}, (1000, 11)),
    ],
)
def test_screened_bar_high_excludes_detected_spikes(
    spark, tmp_path, spikes, settings, bar
):
    prices = [
        "100",
        "101",
        "100",
        "101",
        "100",
        *["1000"] * spikes,
        "101",
        "102",
        "101",
        "100",
        "101",
    ]
    raw_trades = [
        ("A", n, to_epoch_millis(at(n)), price, "1", price, None, None)
        for n, price in enumerate(prices)
    ]
    bars = screened_time_bars(spark, land(tmp_path, {TRADES: raw_trades}), **settings)
    assert collect_rows(bars.select("high", "cnt")) == [bar]
