"""Detect bars that are sector-level outliers in return, range and open-to-close change jointly."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import sample_std
from barwright.operators.joins import join_sector_metrics

FEATURES = ("daily_return", "daily_range", "price_change")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# Below this determinant the features are too close to collinear for a meaningful distance.
MIN_DETERMINANT = 1e-6


def detect_outlier_bars(
    gold: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_bars: int = 30
) -> DataFrame:
    """Return bars whose per-sector squared Mahalanobis distance ``score`` exceeds ``threshold``."""
    bars = gold.select("ticker", "date", "sector", *FEATURES).dropna(
        subset=list(FEATURES)
    )
    with_stats = join_sector_metrics(
        bars, _compute_sector_stats(bars, min_bars), ["sector"]
    )
    return with_stats.select(
        *bars.columns, _squared_mahalanobis().alias("score")
    ).filter(F.col("score") > threshold)


def _compute_sector_stats(bars: DataFrame, min_bars: int) -> DataFrame:
    """Compute sector means ``m<i>``, standard deviations ``s<i>`` and correlations ``r<ij>``."""
    indexed_features = list(enumerate(FEATURES))
    stats = bars.groupBy("sector").agg(
        F.count("*").alias("bars"),
        *[F.avg(name).alias(f"m{i}") for i, name in indexed_features],
        *[sample_std(name).alias(f"s{i}") for i, name in indexed_features],
        *[
            F.try_divide(F.covar_samp(a, b), sample_std(a) * sample_std(b)).alias(
                f"r{i}{j}"
            )
            for (i, a), (j, b) in itertools.combinations(indexed_features, 2)
        ],
    )
    # Correlation is undefined for a constant feature, which makes the determinant null.
    determinant = F.expr("1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12")
    return stats.withColumn("determinant", determinant).filter(
        (F.col("bars") >= min_bars) & (F.col("determinant") >= MIN_DETERMINANT)
    )


def _squared_mahalanobis() -> Column:
    """Build the squared Mahalanobis distance, inverting the correlation matrix by cofactors."""
    x, y, z = (
        F.expr(f"try_divide({name} - m{i}, s{i})") for i, name in enumerate(FEATURES)
    )
    xy = F.col("r01")
    xz = F.col("r02")
    yz = F.col("r12")
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    return F.try_divide(squared_terms + 2 * cross_terms, "determinant")
