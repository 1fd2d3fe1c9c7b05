"""A GARCH(1,1) volatility model per ticker, fitted with variance targeting.

The long-run variance v is fixed at the mean squared return. The variance starts at v and follows
``h' = v * (1 - alpha - beta) + alpha * r**2 + beta * h``. Tickers are fitted independently within
their partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_COLUMNS = ("alpha", "beta", "loss", "next_volatility")

# Coarse-to-fine grid search: steps of 0.05 first, then steps of 0.01 around the best point.
GRID_STEPS = 100
COARSE_STEP = 5


def fit_garch(series: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each ticker in packed ``series`` with at least ``min_returns`` returns, not all zero."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.array(
                [_fit_ticker(row.values.to_numpy() ** 2) for row in batch["returns"]]
            )
            columns = [
                batch["ticker"],
                batch["return_count"],
                *fits.reshape(-1, len(FIT_COLUMNS)).T,
            ]
            yield pa.record_batch(
                columns, names=["ticker", "return_count", *FIT_COLUMNS]
            )

    eligible = series.select(
        "ticker", F.size("returns").cast("long").alias("return_count"), "returns"
    ).filter(
        (F.col("return_count") >= min_returns) & F.exists("returns", lambda r: r != 0)
    )
    fit_schema = ", ".join(f"{name} double" for name in FIT_COLUMNS)
    return eligible.mapInArrow(
        fit_partition, f"ticker string, return_count long, {fit_schema}"
    )


def _fit_ticker(sq_returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit one ticker's squared returns and return the ``FIT_COLUMNS`` values."""
    variance = sq_returns.mean()
    coarse = np.arange(0, GRID_STEPS, COARSE_STEP)
    offsets = np.arange(1 - COARSE_STEP, COARSE_STEP)
    alpha, beta, _, _ = _grid_search(sq_returns / variance, coarse, coarse)
    alpha, beta, loss, next_var = _grid_search(
        sq_returns / variance, alpha + offsets, beta + offsets
    )
    return (
        alpha / GRID_STEPS,
        beta / GRID_STEPS,
        loss + np.log(variance),
        np.sqrt(next_var * variance),
    )


def _grid_search(
    sq_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple:
    """Return the best alpha and beta on the grid, with their loss and next-step variance.

    ``sq_returns`` must be scaled to mean 1. The variance is then ``1 + alpha * excess``, where
    the excess sums the earlier ``sq_returns - 1``, decayed by beta per step. The excess does not
    depend on alpha and is computed with a prefix scan that doubles the lag on each pass.
    """
    best = (0, 0, np.inf, 1.0)
    for beta in betas[(betas >= 0) & (betas < GRID_STEPS)]:
        excess = np.concatenate([[0.0], sq_returns - 1])
        lag = 1
        while lag < len(excess):
            excess[lag:] += (beta / GRID_STEPS) ** lag * excess[:-lag]
            lag *= 2
        valid_alphas = alphas[(alphas >= 0) & (alphas + beta < GRID_STEPS)]
        variances = 1 + np.outer(valid_alphas / GRID_STEPS, excess)
        losses = (np.log(variances[:, :-1]) + sq_returns / variances[:, :-1]).mean(
            axis=1
        )
        if len(losses) and losses.min() < best[2]:
            best = (
                valid_alphas[losses.argmin()],
                beta,
                losses.min(),
                variances[losses.argmin(), -1],
            )
    return best
