"""Window definitions over price series.

A window partition of one ticker's daily bars has at most one row per date, because bar versions
and copies are deduplicated before any window runs. Series without such a size bound, like raw
trades, use ``operators.long_series`` instead.
"""

from pyspark.sql import Window, WindowSpec


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def trailing_window(window: WindowSpec, period: int) -> WindowSpec:
    """Return a frame of the current and ``period`` preceding rows (``period + 1`` when full)."""
    if period < 1:
        raise ValueError(f"the period must be at least 1, got {period}")
    return window.rowsBetween(-period, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame, still ordered so Spark shares the sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
