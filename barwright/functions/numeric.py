"""Numeric expressions that return the same result with ANSI mode on or off."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null where ``old`` is null or zero."""
    return F.try_divide(new - old, old)


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage with two decimals, rounding half away from zero."""
    return F.round(fraction * 100, 2)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None))


def robust_scale(value: Column | str, window: WindowSpec) -> Column:
    """Return ``avg(sqrt(abs(value))) ** 2`` over ``window``, an outlier-resistant scale."""
    return F.avg(F.sqrt(F.abs(value))).over(window) ** 2


def is_positive(col_name: str) -> Column:
    """Return true for values above zero, excluding NaN, which Spark sorts above every number."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def has_distinct_values(value: Column | str) -> Column:
    """Aggregate: return whether a group has at least two distinct values.

    Merging partial variances of equal values can produce a tiny positive number, so variance is
    not a reliable test for a constant series.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation; null for n < 2, exactly 0 if constant."""
    return F.when(has_distinct_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def stable_mean(value: Column | str) -> Column:
    """Aggregate: return the mean clipped to the group's range, so it is exact for equal values."""
    return clip(F.avg(value), F.min(value), F.max(value))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
