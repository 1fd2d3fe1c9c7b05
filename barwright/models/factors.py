"""Principal component analysis (PCA) of the market's standardised returns.

The day-by-ticker matrix X is never materialised. Subspace iteration (Halko, Martinsson and
Tropp, "Finding structure with randomness", 2011) works on a thin basis Q with one row per day:
in each pass, every task computes the partial product for its tickers, and Spark sums these into
``X @ X.T @ Q``. Only these per-day matrices leave the executors, regardless of the ticker count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.models.result import ModelResult, log_and_build_result
from barwright.operators.series import in_chunks, moving_series, standardised, to_matrix
from barwright.sources.scratch import materialise

OVERSAMPLING_DIMS = 45
MAX_PASSES = 50

# Stop when doubling the passes at the current rate would add less than this fraction of variance.
TOLERANCE = 5e-3

# Components with less than this fraction of the largest variance are treated as numerical noise.
RANK_TOLERANCE = 1e-11


def factor_loadings(
    series: DataFrame, n_factors: int = 3, min_returns: int = 60, seed: int = 0
) -> ModelResult:
    """Compute each ticker's ``loading_<n>`` on the leading factors of packed ``series``.

    Loadings are orthonormal across tickers and have non-negative sums; those beyond the rank of
    the return matrix are null. The metrics are each factor's explained variance ratio.
    """
    series = materialise(moving_series(series, min_returns), "series")
    day_counts = (
        series.select(F.explode("days").alias("day")).groupBy("day").count().toArrow()
    )
    days = np.sort(day_counts["day"].to_numpy())
    weights, explained_var, converged = np.zeros((0, 0)), np.zeros(0), True
    if len(days):
        weights, explained_var, converged = _fit_day_weights(
            series, days, n_factors, seed
        )

    # A standardised series of n returns has a sum of squares of n - 1.
    total_var = day_counts["count"].to_numpy().sum() - series.count()
    metrics = {
        f"share_{n}": float(var / total_var) for n, var in enumerate(explained_var, 1)
    }

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, len(days)):
            yield pa.record_batch(
                {
                    "ticker": chunk["ticker"],
                    "return_count": pc.list_value_length(chunk["days"]).cast(
                        pa.int64()
                    ),
                    "loadings": list(standardised(to_matrix(chunk, days)) @ weights),
                }
            )

    projected = series.mapInArrow(
        project, "ticker string, return_count long, loadings array<double>"
    )
    loading_cols = [
        F.get("loadings", n).alias(f"loading_{n + 1}") for n in range(n_factors)
    ]
    loadings_df = projected.select("ticker", "return_count", *loading_cols)
    return log_and_build_result("return factors", loadings_df, converged, **metrics)


def _fit_day_weights(
    series: DataFrame, days: np.ndarray, n_factors: int, seed: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return weights W for the loadings ``X.T @ W``, explained variances and a convergence flag."""
    initial = np.random.default_rng(seed).standard_normal(
        (len(days), n_factors + OVERSAMPLING_DIMS)
    )
    basis, prev_var = np.linalg.qr(initial)[0], 0.0
    for n_passes in range(1, MAX_PASSES + 1):
        product, day_sums = _multiply_gram_matrix(series, days, basis)
        # ``basis @ whitening`` gives orthonormal loadings; the SVD rotates them to principal axes.
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        is_nonzero = eigvals > RANK_TOLERANCE * eigvals.max()
        whitening = eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])
        next_basis, sigma, rotation = np.linalg.svd(
            product @ whitening, full_matrices=False
        )
        weights = basis @ whitening @ rotation[:n_factors].T
        explained_var = sigma[:n_factors] ** 2

        spans_range = not is_nonzero.all() or len(eigvals) == len(days)
        if converged := spans_range or np.allclose(
            prev_var, explained_var, TOLERANCE / n_passes
        ):
            break
        basis, prev_var = next_basis, explained_var
    return weights * np.where(day_sums @ weights < 0, -1, 1), explained_var, converged


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X @ X.T @ basis`` and each day's sum over all tickers."""
    n_cols = basis.shape[1] + 1

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((len(days), n_cols))
        for chunk in in_chunks(batches, len(days)):
            z_scores = standardised(to_matrix(chunk, days))
            partial_sum += z_scores.T @ np.column_stack(
                [z_scores @ basis, np.ones(len(chunk))]
            )
        yield pa.record_batch(
            {"day": days, **{f"c{n}": partial_sum[:, n] for n in range(n_cols)}}
        )

    schema = ", ".join(["day int", *[f"c{n} double" for n in range(n_cols)]])
    sum_exprs = [F.expr(f"sum(c{n}) AS c{n}") for n in range(n_cols)]
    totals = (
        series.mapInArrow(multiply_partition, schema)
        .groupBy("day")
        .agg(*sum_exprs)
        .toArrow()
    )
    product = np.column_stack(totals.sort_by("day").drop_columns("day").columns)
    return product[:, :-1], product[:, -1]
