"""Diff two gold snapshots without relying on a change log."""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.partitioning import copartition
from barwright.schemas import BAR_KEY, BAR_VALUES

COMPARED_INDICATORS = ("daily_return", "sma_20", "rsi", "volatility_20", "z_score")

# Indicator differences within this tolerance, relative to max(|value|, 1), count as rounding error.
TOLERANCE = 1e-6


def diff_gold_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return bars ``added``, ``removed``, ``restated`` or ``recomputed`` (derived values only)."""
    compared_values = F.struct(*BAR_VALUES, *COMPARED_INDICATORS, "anomaly_flag")
    old, new = copartition(
        old.select(*BAR_KEY, compared_values.alias("old")),
        new.select(*BAR_KEY, compared_values.alias("new")),
        *BAR_KEY,
    )
    joined = old.join(new, list(BAR_KEY), "full")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(_any_column_matches(_is_distinct, BAR_VALUES), "restated")
        .when(
            _any_column_matches(_is_distinct, ["anomaly_flag"])
            | _any_column_matches(_exceeds_tolerance, COMPARED_INDICATORS),
            "recomputed",
        )
    )
    output_columns = [
        F.col(snapshot)[column].alias(f"{snapshot}_{name}")
        for column, name in (
            ("close", "close"),
            ("z_score", "z_score"),
            ("anomaly_flag", "flag"),
        )
        for snapshot in ("old", "new")
    ]
    return joined.select(*BAR_KEY, change_type.alias("change"), *output_columns).dropna(
        subset="change"
    )


def _any_column_matches(
    predicate: Callable[[Column, Column], Column], columns: Sequence[str]
) -> Column:
    return functools.reduce(
        operator.or_,
        [predicate(F.col("old")[name], F.col("new")[name]) for name in columns],
    )


def _is_distinct(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def _exceeds_tolerance(old: Column, new: Column) -> Column:
    above_tolerance = F.abs(new - old) > TOLERANCE * F.greatest(
        F.abs(F.nanvl(old, new)), F.lit(1.0)
    )
    return _is_distinct(old, new) & F.coalesce(above_tolerance, F.lit(True))
