"""Tests that minimum-variance portfolio weights satisfy the optimality conditions."""

import numpy as np
import pandas as pd
import pytest

from barwright.models.minimum_variance import (
    solve_minimum_variance,
    minimum_variance_weights,
)
from barwright.schemas import TABLES
from tests.building import make_df, make_packed_series


def assert_minimum_variance(weights, covariance):
    """Assert that the weights are long-only, sum to one and minimise variance within tolerance.

    Variance is convex, so its directional derivatives towards the assets bound the optimality gap.
    """
    variance = weights @ covariance @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert 2 * (variance - (covariance @ weights).min()) <= 1e-3 * variance + 1e-12


@pytest.mark.parametrize(
    "covariance, weights",
    [
        ([[1, 0], [0, 3]], [0.75, 0.25]),
        ([[1, 2], [2, 4]], [1, 0]),
        ([[1, -2], [-2, 4]], [2 / 3, 1 / 3]),
        ([[5]], [1]),
    ],
    ids=["independent", "in_step", "hedged", "alone"],
)
def test_weights_match_analytical_solution(covariance, weights):
    assert solve_minimum_variance(np.array(covariance, float)) == pytest.approx(
        weights, abs=1e-9
    )


@pytest.mark.parametrize("seed", range(20))
def test_solver_handles_singular_and_poorly_scaled_covariance(seed):
    rng = np.random.default_rng(seed)
    num_days = rng.integers(5, 200)
    returns = rng.normal(size=(80, num_days)) + seed % 3 * rng.normal(size=num_days)
    returns = (
        np.vstack([returns, returns[:5]])
        * np.resize(10 ** rng.uniform(-4, 0, 80), 85)[:, None]
    )
    assert_minimum_variance(
        solve_minimum_variance(returns @ returns.T / num_days),
        returns @ returns.T / num_days,
    )


def test_watchlist_split_across_tasks_converges_to_optimum(spark):
    rng = np.random.default_rng(0)
    samples = (rng.normal(size=(120, 14)) + rng.normal(size=(120, 1))) / np.arange(
        50, 64
    )
    samples[rng.random(samples.shape) < 0.2] = np.nan
    returns = pd.DataFrame(samples).add_prefix("T")
    tickers_by_list = {
        1: [*returns, "T0", "STILL", None],
        2: ["T3", "T4"],
        3: ["UNKNOWN"],
        4: None,
    }
    watchlists = [
        {"list_id": list_id, "tickers": tickers}
        for list_id, tickers in tickers_by_list.items()
    ]
    weights_df = minimum_variance_weights(
        make_packed_series(spark, returns.assign(STILL=0.0)),
        make_df(spark, watchlists, TABLES["watchlists"]),
        side=8,
    ).toPandas()

    assert weights_df.list_id.value_counts().to_dict() == {1: 14, 2: 2}
    scaled_returns = ((returns - returns.mean()) / np.sqrt(returns.count() - 1)).fillna(
        0
    )
    for _, members in weights_df.groupby("list_id"):
        matrix = scaled_returns[members.ticker].to_numpy()
        weights = members.weight.to_numpy()
        assert_minimum_variance(weights, matrix.T @ matrix)
        assert np.allclose(
            members.list_variance, ((matrix @ weights) ** 2).sum(), atol=0
        )
        assert list(members.return_count) == list(returns.count()[members.ticker])
