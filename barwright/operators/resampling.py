"""Resample daily bars to weekly, monthly and other calendar periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import relative_change


def period_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample bars by calendar ``week``, ``month``, ``quarter`` or ``year``, with period returns."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in periods
    ]
    resampled = (
        bars.select("*", F.inline(F.array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.max_by("adj_close", "date").alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
    window = Window.partitionBy("ticker", "period").orderBy("period_start")
    previous_close = F.lag("close").over(window)
    return resampled.withColumn(
        "period_return", relative_change(F.col("close"), previous_close)
    )


def month_end_prices(bars: DataFrame) -> DataFrame:
    """Return the last positive adjusted close per ticker and ``month_start`` as ``price``."""
    return (
        bars.filter(F.col("adj_close") > 0)
        .groupBy("ticker", F.trunc("date", "month").alias("month_start"))
        .agg(F.max_by("adj_close", "date").alias("price"))
    )


def price_months_ago(months: int) -> Column:
    """Return the price ``months`` calendar months earlier in ``month_end_prices``, or null."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    lag_window = (
        Window.partitionBy("ticker").orderBy(month_index).rangeBetween(-months, -months)
    )
    return F.max("price").over(lag_window)


def monthly_return_table(bars: DataFrame) -> DataFrame:
    """Pivot monthly returns into columns ``m01`` to ``m12``, with one row per ticker and year."""
    returns = month_end_prices(bars).select(
        "ticker",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        (F.col("price") / price_months_ago(1) - 1).alias("change"),
    )
    return returns.groupBy("ticker", "year").agg(
        *[
            F.expr(f"max(change) FILTER (WHERE month = {month}) AS m{month:02d}")
            for month in range(1, 13)
        ]
    )
