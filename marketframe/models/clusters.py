"""Cluster stocks by risk and return with k-means.

Spark ML samples its initial centroids randomly per partition, so its clusters vary with the
partitioning. This implementation uses fixed initial centroids, so results depend only on the values.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketframe.functions.finance import TRADING_DAYS_PER_YEAR, annualize, squared
from marketframe.workspace import truncate_lineage

Point = tuple[float, float]


def compute_risk_and_return(returns: DataFrame, min_returns: int = 21) -> DataFrame:
    """Compute annualized `volatility` and `mean_rtn` for each stock with at least `min_returns` log returns."""
    return (
        returns.groupBy("symbol")
        .agg(
            annualize(F.sqrt(F.avg(squared("log_rtn"))), TRADING_DAYS_PER_YEAR).alias(
                "volatility"
            ),
            (F.avg("log_rtn") * TRADING_DAYS_PER_YEAR).alias("mean_rtn"),
            F.count("log_rtn").alias("n_returns"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def with_cluster(
    df: DataFrame, x_col: str, y_col: str, k: int, max_steps: int = 1000
) -> DataFrame:
    """Run k-means on two standardized columns and add a `cluster` label, numbered by ascending `x_col`.

    Each iteration is one aggregation that returns `k` centroids. An empty cluster is reseeded with
    the point farthest from its centroid. The algorithm converges when no assignment changes, so every
    point is nearest to its own cluster's mean. Raises `RuntimeError` if that takes more than `max_steps`.
    """
    points = _standardize(truncate_lineage(df), x_col, y_col)
    centroids = [(NormalDist().inv_cdf((rank + 0.5) / k), 0.0) for rank in range(k)]
    checksums = []
    for _ in range(max_steps):
        clusters = _summarize_clusters(points, centroids)
        previous_checksums = checksums
        checksums = sorted((row.cluster, row.members) for row in clusters)
        if checksums == previous_checksums:
            return points.select(
                *df.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
            )
        farthest_points = [row.farthest for row in clusters if row.can_split]
        reseeded = (
            [max(farthest_points).place]
            if farthest_points and len(clusters) < k
            else []
        )
        centroids = sorted([*(row.mean for row in clusters), *reseeded])
    raise RuntimeError(f"the classes have not settled after {max_steps} steps")


def _standardize(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add the z-scores of the two columns as `_x` and `_y`. A constant column becomes 0."""

    def stddev_or_null(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.stddev_pop(name))

    [moments] = df.agg(
        *(F.struct(F.avg(name), stddev_or_null(name)) for name in (x_col, y_col))
    ).collect()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip((x_col, y_col), moments, strict=True)
    ]
    return df.withColumns({"_x": scaled[0], "_y": scaled[1]})


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its index as `cluster`."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        distance = squared(F.col("_x") - centroid[0]) + squared(
            F.col("_y") - centroid[1]
        )
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    return F.array_min(
        F.transform(F.lit([list(centroid) for centroid in centroids]), score_centroid)
    )


def _summarize_clusters(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Collect each cluster's `mean`, `members` checksum, `farthest` point and `can_split` flag."""
    coordinates = F.struct("_x", "_y")
    return (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.cluster")
        .agg(
            F.struct(F.avg("_x"), F.avg("_y")).alias("mean"),
            F.struct(F.count("*"), F.sum(F.hash(coordinates))).alias("members"),
            F.max(F.struct("nearest.distance", coordinates.alias("place"))).alias(
                "farthest"
            ),
            (F.min(coordinates) < F.max(coordinates)).alias("can_split"),
        )
        .collect()
    )
