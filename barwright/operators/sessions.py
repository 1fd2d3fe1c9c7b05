"""Align bars with the trading calendar.

The calendar has one row per day regardless of the number of tickers, so it is always broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.windows import ticker_window, expanding_window


def with_session_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_session``: whether the calendar lists the row's date as open."""
    joined = df.join(_broadcast_open_sessions(calendar), "date", "left")
    return joined.withColumn("is_session", F.col("is_open").isNotNull()).drop("is_open")


def forward_fill(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per session from a ticker's first bar to its last, forward-filling closes."""
    fill_end = F.coalesce(F.date_sub(F.lead("date").over(ticker_window()), 1), "date")
    fill_ranges = bars.withColumns(
        {"source_date": F.col("date"), "last_covered": fill_end}
    )
    is_filled = F.col("source_date") < F.col("date")
    return _explode_to_sessions(
        fill_ranges, "source_date", "last_covered", calendar
    ).select(
        "ticker",
        "date",
        "source_date",
        "close",
        "adj_close",
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )


def find_missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find gaps of consecutive sessions without a bar within each ticker's history."""
    window = ticker_window()
    # Only a bar on a trading session ends a gap, so the running count of those bars is the gap ID.
    gap_ranges = with_session_flag(bars.select("ticker", "date"), calendar).select(
        "ticker",
        F.count_if("is_session").over(expanding_window(window)).alias("run"),
        F.date_add("date", 1).alias("first_blank"),
        F.date_sub(F.lead("date").over(window), 1).alias("last_blank"),
    )
    return (
        _explode_to_sessions(gap_ranges, "first_blank", "last_blank", calendar)
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").alias("missing_sessions"),
        )
        .drop("run")
    )


def _explode_to_sessions(
    df: DataFrame, start_col: str, end_col: str, calendar: DataFrame
) -> DataFrame:
    """Explode each row into one row per session ``date`` from ``start_col`` to ``end_col``.

    Ranges are clipped to the calendar first, so a bar misdated by centuries adds no extra work.
    """
    min_date, max_date = calendar.agg(F.min("date"), F.max("date")).first()
    start = F.greatest(start_col, F.lit(min_date))
    end = F.least(end_col, F.lit(max_date))
    exploded = df.filter(F.col(end_col).isNotNull() & (start <= end)).withColumn(
        "date", F.explode(F.sequence(start, end))
    )
    return exploded.join(_broadcast_open_sessions(calendar), "date", "left_semi")


def _broadcast_open_sessions(calendar: DataFrame) -> DataFrame:
    return F.broadcast(calendar.filter("is_open"))
