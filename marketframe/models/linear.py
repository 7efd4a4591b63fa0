"""Fit a least-squares linear regression with a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary in their last bits with task order. Round the weights so that fits
# on the same data are reproducible.
_WEIGHT_DECIMALS = 8
# Singular values below this fraction of the largest are treated as zero, to handle collinear features.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """The fitted weight of each feature column, and the names of the zero-variance features."""

    weights: Mapping[str, float]
    constant_features: frozenset[str]

    def prediction(self) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()), F.lit(0.0)
        )


def fit_linear(
    train_df: DataFrame, features: Sequence[str], target: str, ridge: float = 0
) -> LinearModel:
    """Regress `target` on `features`. Columns must be non-null; include a column of ones for an intercept.

    `ridge` is the L2 regularization strength, expressed as a number of typical examples with a target of 0.
    Only aggregates, such as the pairwise product sums, are collected. All weights are 0 for empty input.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    product_sums = F.array(
        *(F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in index_pairs)
    )
    variance_checks = F.array(*(F.min(name) < F.max(name) for name in features))
    [(sums, variance_flags, n_examples)] = train_df.agg(
        product_sums, variance_checks, F.count("*")
    ).collect()

    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(index_pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    penalty = np.diag(moments.diagonal()[:-1]) * ridge / max(n_examples, 1)
    weights, *_ = np.linalg.lstsq(
        moments[:-1, :-1] + penalty, moments[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
    )
    return LinearModel(
        dict(zip(features, weights.round(_WEIGHT_DECIMALS).tolist(), strict=True)),
        frozenset(
            name
            for name, has_variance in zip(features, variance_flags, strict=True)
            if not has_variance
        ),
    )
