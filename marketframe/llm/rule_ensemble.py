"""An interpretable rule ensemble classifier that Spark evaluates as a column expression.

Candidate rules come from boosted trees: every path from a root is a conjunction of threshold conditions.
Lasso logistic regression then fits the rule weights and shrinks most of them to zero (Friedman and
Popescu, "Predictive learning via rule ensembles", 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_RELAXATION = 0.15


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds for label 1 are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), w).otherwise(0.0)
            for rule, w in self.weights.items()
        ]
        log_odds = F.aggregate(
            F.array(F.lit(self.intercept), *terms), F.lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 3,
    sparsity: float = 0.2,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. A rule must explain about `sparsity * sqrt(rows)` labels to be selected.

    Empty input yields a constant probability of 0.5. Single-class input yields no rules.
    """
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, n_trees, max_depth, seed), key=len
    ):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())

    # A pseudo-observation with label 0.5 that matches no rule keeps the intercept finite for any labels.
    design = np.zeros((len(labels) + 1, len(rules) + 1))
    design[:, 0] = 1
    for column_index, rule in enumerate(rules, 1):
        design[:-1, column_index] = _evaluate_rule(rule, features)
    penalties = np.r_[0, np.full(len(rules), sparsity * np.sqrt(len(labels)))]
    labels = np.r_[labels, 0.5]
    selected = fit_lasso_logistic(design, labels, penalties)[1:].nonzero()[0]

    # Relaxed lasso: a penalty that excludes noise also shrinks the true rules, so refit with a weaker one.
    columns = np.r_[0, selected + 1]
    intercept, *weights = fit_lasso_logistic(
        design[:, columns], labels, _RELAXATION * penalties[columns]
    ).tolist()
    return RuleEnsemble(
        intercept, {rules[i]: w for i, w in zip(selected, weights, strict=True) if w}
    )


def _evaluate_rule(rule: Sequence[Condition], features):
    return reduce(
        lambda acc, x: acc & x, (condition.holds(features) for condition in rule)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit boosted trees, sampling half the rows and features per tree, and return the path to every non-root node."""
    rng = np.random.default_rng(seed)
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    paths = []
    for _ in range(n_trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        in_bag = rng.random(len(labels)) < 0.5
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            sample = rows[in_bag[rows]]
            split = len(path) < max_depth and _find_best_split(
                {n: features[n][sample] for n in sampled_features}, residuals[sample]
            )
            if not split:
                log_odds[rows] += (
                    _LEARNING_RATE
                    * residuals[sample].sum()
                    / (hessians[sample].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                paths.append((*(c for c in path if c[:2] != condition[:2]), condition))
                nodes.append((paths[-1], rows[condition.holds(features)[rows]]))
    return paths


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split that most reduces residual variance, or None if no valid split reduces it."""
    n_rows = len(residuals)
    left_sizes = np.arange(_MIN_LEAF_ROWS, n_rows - _MIN_LEAF_ROWS + 1)
    if not len(left_sizes):
        return None
    best_split, best_gain = None, 1e-12
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        lower = values[order[left_sizes - 1]]
        upper = values[order[left_sizes]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
        gains = np.where(
            lower < upper, left_sums**2 / (left_sizes * (n_rows - left_sizes)), 0
        )
        index = gains.argmax()
        if gains[index] > best_gain:
            best_split = Condition(name, True, float(lower[index] + upper[index]) / 2)
            best_gain = gains[index]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the total log loss plus `penalties @ abs(weights)` using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    while True:
        previous_loss = loss(weights)
        predicted = _sigmoid(design @ weights)
        scaled = (
            design * np.sqrt(np.maximum(predicted * (1 - predicted), 1e-6))[:, None]
        )
        gradient = design.T @ (predicted - labels)
        step = (
            _coordinate_descent(
                scaled.T @ scaled, gradient, weights, penalties, 1e-7 * previous_loss
            )
            - weights
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) <= 1e-5 * previous_loss:
            return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize the penalized quadratic approximation around `initial_weights` by greedy coordinate descent."""
    weights = initial_weights.copy()
    diagonal = hessian.diagonal()
    while True:
        linear_term = diagonal * weights - gradient
        soft_thresholded = (
            np.sign(linear_term)
            * np.maximum(np.abs(linear_term) - penalties, 0)
            / diagonal
        )
        gains = diagonal * (soft_thresholded - weights) ** 2
        coordinate = gains.argmax()
        if gains[coordinate] <= tolerance:
            return weights
        gradient = gradient + hessian[coordinate] * (
            soft_thresholded[coordinate] - weights[coordinate]
        )
        weights[coordinate] = soft_thresholded[coordinate]
