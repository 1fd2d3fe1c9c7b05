"""Detect calm and turbulent market regimes with a two-state hidden Markov model.

Spark aggregates all bars to one row per day, and the model is fitted to that small daily series.
Daily stress is gamma-distributed with a state-specific mean. The states share a shape parameter,
so lower stress is never stronger evidence of turbulence than higher stress.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import robust_scale
from barwright.functions.windows import ticker_window, unbounded_window
from barwright.models.result import ModelResult, log_and_build_result
from barwright.schemas import BOOLEAN, DOUBLE, fields
from barwright.sources.scratch import materialise

# Returns beyond this multiple of the ticker's robust scale are compressed logarithmically, so a
# single bad price is not mistaken for market turbulence.
LINEAR_RANGE = 5.0

# Pseudocounts added to the transition counts; the prior regime duration is about 50 days.
PRIOR_TRANSITIONS = np.array([[49.0, 1.0], [1.0, 49.0]])
MAX_ITERATIONS = 100

# Tolerance for treating stress as constant, and the lower bound on the state means.
MIN_STRESS = 1e-9


def detect_regimes(returns: DataFrame) -> ModelResult:
    """Label each date that has bars as CALM or TURBULENT, with the supporting statistics.

    Returns are normalised by their ticker's robust scale, so listings and delistings are not
    mistaken for regime changes. ``stress`` measures daily volatility as their mean magnitude across
    tickers, and is typically about 1. Labels use the full history and are not forecasts. If stress
    is constant, every date is labelled CALM.
    """
    days = _aggregate_market_days(returns)
    schema = fields(days.schema, turbulent_probability=DOUBLE, converged=BOOLEAN)
    scored = materialise(
        days.groupBy().applyInArrow(_with_probabilities, schema), "regimes"
    )

    is_turbulent = F.col("turbulent_probability") > 0.5
    regimes = scored.withColumn(
        "regime", F.when(is_turbulent, "TURBULENT").otherwise("CALM")
    )
    share, converged = regimes.agg(
        F.avg(is_turbulent.cast("int")), F.every("converged")
    ).first()
    return log_and_build_result(
        "market regimes",
        regimes.drop("converged"),
        converged is not False,
        turbulent_share=share,
    )


def _aggregate_market_days(returns: DataFrame) -> DataFrame:
    daily_return = F.col("daily_return")
    scale = robust_scale(daily_return, unbounded_window(ticker_window()))
    return (
        returns.withColumn("relative", F.try_divide(daily_return, scale))
        .groupBy("date")
        .agg(
            F.count("*").alias("tickers"),
            F.avg(daily_return).alias("mean_return"),
            F.avg(LINEAR_RANGE * F.asinh(F.abs("relative") / LINEAR_RANGE)).alias(
                "stress"
            ),
        )
    )


def _with_probabilities(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    probabilities, converged = _fit_two_state_hmm(days["stress"].to_numpy())
    scored = days.append_column("turbulent_probability", pa.array(probabilities))
    return scored.append_column("converged", pa.repeat(converged, len(days)))


def _fit_two_state_hmm(signal: np.ndarray) -> tuple[np.ndarray, bool]:
    """Run Baum-Welch and return daily high-stress state probabilities and a convergence flag.

    NaN values are treated as missing observations.
    """
    observed = ~np.isnan(signal)
    values = signal[observed, None] + MIN_STRESS
    if not observed.any() or np.ptp(values) < MIN_STRESS:
        return np.zeros(len(signal)), True

    means = values.mean() + np.array([0, values.std()])
    dispersion = prior_dispersion = values.var() / values.mean() ** 2
    counts = PRIOR_TRANSITIONS
    likelihoods = np.ones((len(signal), 2))
    for _ in range(MAX_ITERATIONS):
        neg_log_lik = (values / means + np.log(means)) / dispersion
        likelihoods[observed] = np.exp(
            neg_log_lik.min(axis=1, keepdims=True) - neg_log_lik
        )
        posteriors, expected_counts = _forward_backward(
            likelihoods, counts / counts.sum(axis=1, keepdims=True)
        )

        weights = posteriors[observed] + np.finfo(float).eps
        prev_means = means
        means = (weights * values).sum(axis=0) / weights.sum(axis=0)
        # Add the overall dispersion as a pseudo-observation so small samples cannot yield zero.
        dispersion = (
            (weights * (values / means - 1) ** 2).sum() + prior_dispersion
        ) / (len(values) + 1)
        counts = PRIOR_TRANSITIONS + expected_counts
        if converged := np.allclose(means, prev_means, atol=1e-3):
            break
    return posteriors[:, means.argmax()], converged


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily posterior state probabilities and expected transition counts."""
    forward = likelihoods.copy()
    backward = likelihoods.copy()
    for day in range(1, len(likelihoods)):
        forward[day] *= forward[day - 1] @ transitions / forward[day - 1].sum()
        backward[-day - 1] *= transitions @ backward[-day] / backward[-day].sum()
    joint_probs = forward[:-1, :, None] * transitions * backward[1:, None, :]
    joint_probs /= joint_probs.sum(axis=(1, 2), keepdims=True)
    return np.vstack(
        [joint_probs[0].sum(axis=1), joint_probs.sum(axis=1)]
    ), joint_probs.sum(axis=0)
