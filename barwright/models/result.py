"""The result type shared by all models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and ``metrics``; a metric is None if the data is insufficient.

    ``converged`` is False if the fit reached its iteration limit without converging.
    """

    rows: DataFrame
    metrics: dict[str, float | None]
    converged: bool = True


def log_and_build_result(
    model_name: str, rows: DataFrame, converged: bool = True, **metrics: float | None
) -> ModelResult:
    """Log the metrics, warn if the fit did not converge, and return a ``ModelResult``."""
    log.info("%s: %s", model_name, metrics)
    if not converged:
        log.warning(
            "%s: the fit reached its limit of iterations before it settled", model_name
        )
    return ModelResult(rows, metrics, converged)
