"""Rolling indicators over each ticker's bars.

A period of N covers the current bar and up to N preceding bars; early bars use a partial window. A
null operand or zero divisor yields null. ``series`` is the window spec, by default partitioned by
ticker and ordered by date. Operators that use the same spec share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.numeric import nan_to_null, relative_change
from barwright.functions.windows import ticker_window, expanding_window, trailing_window
from barwright.schemas import INDICATORS

TREND_PERIOD = 20
RSI_PERIOD = 14
ANOMALY_THRESHOLD = 2.0
OVERBOUGHT = 70.0
OVERSOLD = 30.0

# The oldest return in a window needs the previous close, so a bar's indicators depend on this
# many preceding bars, and changing a bar affects the same number of following bars.
LOOKBACK = TREND_PERIOD + 1

# Spark recomputes a sliding frame for every row, so longer averages are built from partial sums
# over short runs of bars. This avoids the precision loss of differencing a cumulative sum.
LONGEST_PLAIN_PERIOD = 64
RUN_LENGTH = 16


def with_returns(
    bars: DataFrame, price: str = "close", series: WindowSpec | None = None
) -> DataFrame:
    """Add ``prev_close`` and ``daily_return``, the relative change since the previous bar."""
    lagged = bars.withColumn("prev_close", F.lag(price).over(series or ticker_window()))
    return lagged.withColumn(
        "daily_return", relative_change(F.col(price), F.col("prev_close"))
    )


def with_total_returns(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive adjusted close and add the total return as ``daily_return``."""
    price = F.col("adj_close")
    return bars.filter(price > 0).withColumn(
        "daily_return", price / F.lag(price).over(ticker_window()) - 1
    )


def with_moving_averages(
    bars: DataFrame,
    periods: Sequence[int] = (TREND_PERIOD,),
    price: str = "close",
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add the simple moving average ``sma_<period>`` for each period."""
    series = series or ticker_window()
    partial_sums = bars.withColumns(
        {
            "_run_sum": F.sum(price).over(trailing_window(series, RUN_LENGTH - 1)),
            "_prices": F.count(price).over(expanding_window(series)),
        }
    )
    sma_cols = {
        f"sma_{period}": _moving_average(price, series, period) for period in periods
    }
    return partial_sums.withColumns(sma_cols).drop("_run_sum", "_prices")


def with_rsi(
    bars: DataFrame,
    period: int = RSI_PERIOD,
    price: str = "close",
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add the relative strength index based on simple averages, plus its intermediate columns.

    ``price_change`` is the difference from the previous price. ``rsi`` is null for a window with no
    losses; ``smoothing.compute_wilder_rsi`` returns a value in that case too.
    """
    series = series or ticker_window()
    changes = bars.withColumn("price_change", F.col(price) - F.lag(price).over(series))
    gains_losses = changes.withColumns(_gain_and_loss(F.col("price_change")))
    return _with_rsi(
        gains_losses.withColumns(_mean_moves(trailing_window(series, period)))
    )


def with_volatility(
    returns: DataFrame, period: int = TREND_PERIOD, series: WindowSpec | None = None
) -> DataFrame:
    """Add ``volatility_<period>``, the sample standard deviation of ``daily_return``."""
    window = trailing_window(series or ticker_window(), period)
    return returns.withColumn(
        f"volatility_{period}", F.stddev_samp("daily_return").over(window)
    )


def with_price_features(bars: DataFrame) -> DataFrame:
    """Add the bar's range relative to its close, and its open-to-close ``price_change``."""
    return bars.withColumns(
        {
            "daily_range": F.try_divide(F.col("high") - F.col("low"), "close"),
            "price_change": relative_change(F.col("close"), F.col("open")),
        }
    )


def with_anomaly_flags(
    returns: DataFrame,
    period: int = TREND_PERIOD,
    threshold: float = ANOMALY_THRESHOLD,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add the rolling z-score of ``daily_return`` and flag each bar as SPIKE, CRASH or NORMAL."""
    window = trailing_window(series or ticker_window(), period)
    return _with_anomaly_flag(returns.withColumns(_return_moments(window)), threshold)


def with_indicators(
    bars: DataFrame, price: str = "close", series: WindowSpec | None = None
) -> DataFrame:
    """Add all gold-layer indicator columns, computing the rolling aggregates in a single pass."""
    series = series or ticker_window()
    trend_window = trailing_window(series, TREND_PERIOD)
    gains_losses = with_returns(bars, price, series).withColumns(
        _gain_and_loss(F.col(price) - F.col("prev_close"))
    )
    rolling_stats = gains_losses.withColumns(
        {
            "sma_20": F.avg(price).over(trend_window),
            **_return_moments(trend_window),
            **_mean_moves(trailing_window(series, RSI_PERIOD)),
        }
    ).withColumn("volatility_20", F.col("std_return"))
    enriched = with_price_features(
        _with_anomaly_flag(_with_rsi(rolling_stats), ANOMALY_THRESHOLD)
    )
    return enriched.select(*bars.columns, *INDICATORS, "anomaly_flag")


def last_bar_indicators(bars: DataFrame) -> DataFrame:
    """Compute the gold row for each ticker's latest bar, using only its lookback window."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    ranked = bars.withColumn("age", F.row_number().over(newest_first))
    recent_bars = with_indicators(ranked.filter(F.col("age") <= LOOKBACK + 1))
    return recent_bars.filter(F.col("age") == 1).drop("age")


def _moving_average(price: str, series: WindowSpec, period: int) -> Column:
    if period <= LONGEST_PLAIN_PERIOD:
        return F.avg(price).over(trailing_window(series, period))
    num_runs, remainder = divmod(period, RUN_LENGTH)
    total = F.zeroifnull(
        F.sum(price).over(series.rowsBetween(-remainder, Window.currentRow))
    )
    for run in range(num_runs):
        total += F.zeroifnull(
            F.lag("_run_sum", remainder + 1 + run * RUN_LENGTH).over(series)
        )
    return F.try_divide(
        total, F.col("_prices") - F.lag("_prices", period + 1, 0).over(series)
    )


def _gain_and_loss(change: Column) -> dict[str, Column]:
    return {
        "gain": F.when(change > 0, change).otherwise(0.0),
        "loss": F.when(change < 0, -change).otherwise(0.0),
    }


def _mean_moves(window: WindowSpec) -> dict[str, Column]:
    return {f"avg_{name}": F.avg(name).over(window) for name in ("gain", "loss")}


def _return_moments(window: WindowSpec) -> dict[str, Column]:
    return {
        "mean_return": F.avg("daily_return").over(window),
        "std_return": F.stddev_samp("daily_return").over(window),
    }


def _with_rsi(df: DataFrame) -> DataFrame:
    with_rs = df.withColumn("rs", F.try_divide("avg_gain", "avg_loss"))
    return with_rs.withColumn("rsi", 100 - 100 / (1 + F.col("rs")))


def _with_anomaly_flag(df: DataFrame, threshold: float) -> DataFrame:
    z_score = F.col("z_score")
    flag = (
        F.when(z_score > threshold, "SPIKE")
        .when(z_score < -threshold, "CRASH")
        .otherwise("NORMAL")
    )
    deviation = F.col("daily_return") - F.col("mean_return")
    scored = df.withColumn(
        "z_score", nan_to_null(F.try_divide(deviation, "std_return"))
    )
    return scored.withColumn("anomaly_flag", flag)
