"""Long-only minimum-variance portfolio weights for each watchlist.

A task solves one list's quadratic programme over a working set of its members. For most lists that
is all of them. Larger lists use column generation: solve for a subset, price the remaining members
against the result in parallel, and add those that reduce the variance most to the holdings, until
none improves it. The optimum needs at most one holding per day, so task size does not grow with
the list.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import salted_join
from barwright.operators.partitioning import repartition_for_compute
from barwright.operators.ranking import top_n_per_group
from barwright.operators.series import days_held, in_chunks, moving_series, to_matrix
from barwright.operators.tiles import TILE_SIDE
from barwright.sources.scratch import materialise

# A member improves a portfolio if their covariance is below the portfolio variance by more than
# these tolerances. When none does, the optimality gap is at most twice the tolerance.
RELATIVE_GAIN, ABSOLUTE_GAIN = 1e-4, 4e-13

_MAX_STEPS = 1_000
_MEMBER_KEYS = ["list_id", "ticker"]
_PORTFOLIO_SCHEMA = """list_id long, list_variance double, holdings map<string, double>,
    path_days array<int>, path array<double>"""


def minimum_variance_weights(
    series: DataFrame,
    watchlists: DataFrame,
    min_returns: int = 60,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``return_count``, ``weight`` and ``list_variance`` for each watchlist member.

    Members are a list's distinct tickers with at least ``min_returns`` packed returns and non-zero
    variance. Missing days are imputed with the ticker's mean return.
    """
    series = materialise(moving_series(series, min_returns), "series")
    exploded = watchlists.select(
        "list_id", F.explode(F.array_distinct("tickers")).alias("ticker")
    )
    counts = series.select("ticker", F.size("days").cast("long").alias("return_count"))
    members = materialise(
        salted_join(exploded, counts, ["ticker"], "list_id"), "members"
    )

    working_set = top_n_per_group(members, ["list_id"], side, ["ticker"]).select(
        _MEMBER_KEYS
    )
    converged_dfs = []
    while True:
        solver_input = repartition_for_compute(
            salted_join(working_set, series, ["ticker"], "list_id"), "list_id"
        )
        portfolios = materialise(
            solver_input.groupBy("list_id").applyInArrow(
                _solve_portfolio, _PORTFOLIO_SCHEMA
            ),
            "weights",
        )
        candidates = members.join(portfolios, "list_id", "semi").join(
            working_set, _MEMBER_KEYS, "anti"
        )
        entering = (
            None
            if candidates.isEmpty()
            else _select_entering_members(candidates, series, portfolios, side)
        )
        if entering is None or entering.isEmpty():
            break
        converged_dfs.append(portfolios.join(entering, "list_id", "anti"))
        holdings = _explode_holdings(portfolios.join(entering, "list_id", "semi"))
        working_set = holdings.select(_MEMBER_KEYS).union(entering.select(_MEMBER_KEYS))

    portfolios = functools.reduce(DataFrame.union, converged_dfs, portfolios)
    weighted = members.join(_explode_holdings(portfolios), _MEMBER_KEYS, "left").fillna(
        0, ["weight"]
    )
    variances = portfolios.select("list_id", "list_variance")
    return salted_join(weighted, variances, ["list_id"], "ticker")


def solve_minimum_variance(covariance: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimise ``w @ covariance @ w``.

    Up to scale they also minimise that variance plus a penalty on the sum's distance from 1, which
    is a non-negative least-squares problem. It is solved by an active-set method: free the members
    that would reduce the variance, and step towards their optimum until a weight reaches zero.
    """
    penalised = covariance + covariance.diagonal().min()
    scale = penalised.diagonal() ** -0.5
    # The ridge term keeps the system non-singular when members have identical returns.
    system = penalised * np.outer(scale, scale) + 1e-14 * np.eye(len(scale))
    solution = np.zeros(len(scale))
    is_free = np.ones(len(scale), bool)
    for _ in range(_MAX_STEPS + 10 * len(scale)):
        target = np.zeros(len(scale))
        target[is_free] = np.linalg.solve(
            system[np.ix_(is_free, is_free)], scale[is_free]
        )
        if len(blocking := np.flatnonzero(target < 0)):
            step_sizes = solution[blocking] / (solution[blocking] - target[blocking])
            solution = np.maximum(solution + step_sizes.min() * (target - solution), 0)
            is_free[blocking[step_sizes == step_sizes.min()]] = False
            continue
        solution = target
        weights = target * scale / (target @ scale)
        entering = (
            _reduces_variance(covariance @ weights, weights @ covariance @ weights)
            & ~is_free
        )
        if not entering.any():
            return weights
        is_free |= entering
    raise ArithmeticError("the minimum-variance weights did not converge")


def _reduces_variance(covariance: np.ndarray, variance: np.ndarray) -> np.ndarray:
    return covariance < variance * (1 - RELATIVE_GAIN) - ABSOLUTE_GAIN


def _centre_and_scale(rows: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Centre and scale the returns so that their dot products are covariances."""
    matrix = to_matrix(rows, days)
    dof = (~np.isnan(matrix)).sum(axis=1, keepdims=True) - 1
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True)) / np.sqrt(
        dof
    )


def _solve_portfolio(members: pa.Table) -> pa.Table:
    members, days = members.sort_by("ticker"), days_held(members)
    deviations = _centre_and_scale(members, days)
    weights = solve_minimum_variance(deviations @ deviations.T)
    portfolio_deviations = weights @ deviations
    holdings = [
        pair for pair in zip(members["ticker"].to_pylist(), weights) if pair[1] > 0
    ]
    return pa.table(
        {
            "list_id": members["list_id"][:1],
            "list_variance": [portfolio_deviations @ portfolio_deviations],
            "holdings": pa.array([holdings], pa.map_(pa.string(), pa.float64())),
            "path_days": [days],
            "path": [portfolio_deviations],
        }
    )


def _select_entering_members(
    candidates: DataFrame, series: DataFrame, portfolios: DataFrame, limit: int
) -> DataFrame:
    """Select up to ``limit`` candidates per list with the largest marginal variance reduction."""

    def price_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            days = days_held(chunk)
            portfolio_deviations = to_matrix(
                pa.table({"days": chunk["path_days"], "returns": chunk["path"]}), days
            )
            covariance = np.nansum(
                _centre_and_scale(chunk, days) * portfolio_deviations, axis=1
            )
            priced = chunk.select(_MEMBER_KEYS).append_column(
                "covariance", pa.array(covariance)
            )
            yield priced.filter(
                _reduces_variance(covariance, chunk["list_variance"].to_numpy())
            )

    candidate_series = salted_join(candidates, series, ["ticker"], "list_id")
    joined = salted_join(
        candidate_series, portfolios.drop("holdings"), ["list_id"], "ticker"
    )
    improving = joined.mapInArrow(
        price_candidates, "list_id long, ticker string, covariance double"
    )
    return materialise(
        top_n_per_group(improving, ["list_id"], limit, ["covariance", "ticker"]),
        "improving",
    )


def _explode_holdings(portfolios: DataFrame) -> DataFrame:
    return portfolios.select("list_id", F.explode("holdings").alias("ticker", "weight"))
