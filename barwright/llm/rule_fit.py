"""Fit a sparse rule ensemble to a small matrix, following RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: every path from a root is a conjunction of
conditions. A logistic regression with a lasso penalty then selects a sparse subset of them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TREES, DEPTH, MIN_LEAF, SHRINKAGE = 30, 3, 2, 0.3

_NEWTON_STEPS = 50
_COORDINATE_STEPS = 2_000
_TOLERANCE = 1e-8


class Condition(NamedTuple):
    """A split on one feature: ``value > threshold`` if ``above``, else ``value <= threshold``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition of ``rule``."""
    masks = [
        (features[:, feature] > threshold) == above
        for feature, above, threshold in rule
    ]
    return np.logical_and.reduce(masks)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def base_margin(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite when a class has no examples."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def generate_candidate_rules(features: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Return boosted tree paths as rules, shortest first, deduplicated by the rows they match."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), base_margin(labels))
    paths = []
    for _ in range(TREES):
        probs = sigmoid(margins)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        columns = np.sort(
            rng.permutation(features.shape[1])[: -(-features.shape[1] // 2)]
        )
        for rule, step in _grow_tree(features, gradient, hessian, rows, columns, ()):
            paths.append(rule)
            margins += SHRINKAGE * step * holds(rule, features)

    unique_rules = {}
    for rule in sorted(filter(None, paths), key=len):
        unique_rules.setdefault(np.packbits(holds(rule, features)).tobytes(), rule)
    return list(unique_rules.values())


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights to minimise mean logistic loss plus ``penalties @ |weights|``.

    Each Newton step solves a quadratic approximation by coordinate descent, then a backtracking
    line search halves the step until the objective does not increase.
    """
    design = np.column_stack([np.ones(len(labels), np.float32), design])
    penalties = np.concatenate([[0], penalties])

    def objective(weights: np.ndarray) -> float:
        margins = design[:, weights != 0] @ weights[weights != 0]
        return np.mean(
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    weights[0] = base_margin(labels)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights.astype(np.float32))
        gradient = (probs - labels).astype(np.float32) @ design / len(labels)
        scaled = design * np.sqrt((probs * (1 - probs) + 1e-6) / len(labels))[:, None]
        step = (
            _coordinate_descent(scaled.T @ scaled, gradient, weights, penalties)
            - weights
        )
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < 100 * _TOLERANCE:
            return float(weights[0]), weights[1:]
    raise ArithmeticError(f"the lasso did not converge in {_NEWTON_STEPS} steps")


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    init_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by greedy coordinate descent."""
    weights = init_weights.copy()
    gradient = gradient.astype(np.float64)
    diagonal = np.diag(hessian)
    for _ in range(_COORDINATE_STEPS):
        rho = diagonal * weights - gradient
        deltas = (
            np.sign(rho) * np.maximum(np.abs(rho) - penalties, 0) / diagonal - weights
        )
        gains = diagonal * deltas**2
        best = gains.argmax()
        if gains[best] < _TOLERANCE / 100:
            break
        weights[best] += deltas[best]
        gradient += deltas[best] * hessian[best]
    return weights


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    path: Rule,
) -> Iterator[tuple[Rule, float]]:
    """Grow a tree, yielding each node's rule and its Newton step (0 for internal nodes)."""
    split = None
    if len(path) < DEPTH and len(rows) >= 2 * MIN_LEAF:
        split = _best_split(
            features[np.ix_(rows, columns)].T, gradient[rows], hessian[rows]
        )
    if split is None:
        yield path, gradient[rows].sum() / (hessian[rows].sum() + 1)
        return
    yield path, 0.0
    feature = int(columns[split[0]])
    threshold = split[1]
    for above in (False, True):
        child_rows = rows[(features[rows, feature] > threshold) == above]
        child_path = (*path, Condition(feature, above, threshold))
        yield from _grow_tree(
            features, gradient, hessian, child_rows, columns, child_path
        )


def _best_split(
    values: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature (row of ``values``) and midpoint threshold with the best gain, if any."""
    order = np.argsort(values, axis=1)
    sorted_vals = np.take_along_axis(values, order, axis=1)
    g_left = gradient[order].cumsum(axis=1)[:, :-1]
    h_left = hessian[order].cumsum(axis=1)[:, :-1]
    g_total, h_total = gradient.sum(), hessian.sum()
    gain = g_left**2 / (h_left + 1) + (g_total - g_left) ** 2 / (h_total - h_left + 1)
    n_left = np.arange(1, len(gradient))
    is_valid = (np.diff(sorted_vals, axis=1) > 0) & (
        np.minimum(n_left, n_left[::-1]) >= MIN_LEAF
    )
    gain = np.where(is_valid, gain - g_total**2 / (h_total + 1), 0)
    row, pos = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (row, float(sorted_vals[row, pos : pos + 2].mean()))
        if gain[row, pos] > 1e-6
        else None
    )
