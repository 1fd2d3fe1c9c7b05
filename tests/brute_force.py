"""Brute-force reference implementations for testing the distributed algorithms."""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd


def kruskal(edges: Sequence[tuple]) -> tuple[list[int], dict]:
    """Return the spanning forest's edge indices and each node's connected component.

    ``edges`` must be sorted best first.
    """
    forest_indices, components = [], {}
    for index, (a, b) in enumerate(edges):
        if b not in components.get(a, {a}):
            forest_indices.append(index)
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return forest_indices, components


def all_correlations(returns: pd.DataFrame) -> pd.DataFrame:
    """Return the overlapping day count and correlation (NaN if undefined) for each column pair."""
    pairs = []
    for a, b in itertools.combinations(sorted(returns), 2):
        x = returns[a].to_numpy()
        y = returns[b].to_numpy()
        overlap = ~np.isnan(x + y)
        is_defined = len(set(x[overlap])) > 1 and len(set(y[overlap])) > 1
        correlation = (
            np.corrcoef(x[overlap], y[overlap])[0, 1] if is_defined else np.nan
        )
        pairs.append((a, b, overlap.sum(), correlation))
    return pd.DataFrame(
        pairs, columns=["ticker_a", "ticker_b", "common_days", "correlation"]
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example ranks above a negative one."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def garch_path(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> tuple:
    """Iteratively compute the GARCH(1,1) loss and next-step volatility for each parameter pair."""
    long_run_variance = np.mean(returns**2)
    variance, loss = long_run_variance, 0.0
    for ret in returns:
        loss = loss + np.log(variance) + ret**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)
