"""Trading signals derived from technical indicators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import relative_change
from barwright.functions.windows import (
    ticker_window,
    preceding_window,
    expanding_window,
    trailing_window,
)
from barwright.operators import indicators

# Differences within this tolerance, relative to the long average, are floating-point error.
CROSSING_TOLERANCE = 1e-12


def find_moving_average_crossovers(
    bars: DataFrame, short: int = 20, long: int = 50
) -> DataFrame:
    """Find bars where the short moving average crosses above (UP) or below (DOWN) the long one."""
    short_sma = F.col(f"sma_{short}")
    long_sma = F.col(f"sma_{long}")
    without_ties = indicators.with_moving_averages(bars, (short, long)).filter(
        F.abs(short_sma - long_sma) > CROSSING_TOLERANCE * F.abs(long_sma)
    )
    return (
        without_ties.withColumn(
            "direction", F.when(short_sma > long_sma, "UP").otherwise("DOWN")
        )
        .withColumn("before", F.lag("direction").over(ticker_window()))
        .filter(F.col("direction") != F.col("before"))
        .select("ticker", "date", "direction", "close", short_sma, long_sma)
    )


def find_bollinger_breakouts(
    bars: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Find closes more than ``num_std`` standard deviations from the mean of a full window."""
    window = ticker_window()
    rolling_window = trailing_window(window, period)
    close = F.col("close")
    sma = F.col(f"sma_{period}")
    stddev = F.col("deviation")
    stats = bars.withColumns(
        {
            "bar_no": F.row_number().over(window),
            f"sma_{period}": F.avg(close).over(rolling_window),
            "deviation": F.stddev_samp(close).over(rolling_window),
        }
    )
    lower = sma - num_std * stddev
    upper = sma + num_std * stddev
    with_bands = stats.filter((F.col("bar_no") > period) & (stddev > 0)).select(
        "ticker",
        "date",
        F.when(close > upper, "UPPER").when(close < lower, "LOWER").alias("side"),
        close,
        sma,
        lower.alias("lower_band"),
        upper.alias("upper_band"),
    )
    return with_bands.filter(F.col("side").isNotNull())


def compute_rolling_highs_and_lows(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compare each bar with the highest high and lowest low of the prior ``days`` calendar days.

    Spark would rescan a sliding frame for every bar. Splitting time into blocks of ``days`` makes
    each frame a prefix of the current block plus a suffix of the previous one, and both are running
    aggregates (van Herk, "A fast algorithm for local minimum and maximum filters", 1992).
    """
    epoch_day = F.unix_date("date")
    is_prev_block = F.col("shift") == 1
    block_window = Window.partitionBy("ticker", "block")
    prefix_window = preceding_window(block_window.orderBy("offset"))
    suffix_window = expanding_window(
        block_window.orderBy(F.desc("offset"), F.desc("shift"))
    )

    with_blocks = bars.withColumns(
        {"block": F.floor(epoch_day / days), "offset": F.pmod(epoch_day, days)}
    )
    with_prefix = with_blocks.withColumns(
        {
            "head_bars": F.count("*").over(prefix_window),
            "head_high": F.max("high").over(prefix_window),
            "head_low": F.min("low").over(prefix_window),
        }
    )
    replicated = with_prefix.withColumn("shift", F.explode(F.lit([0, 1])))
    with_suffix = replicated.withColumn(
        "block", F.col("block") + F.col("shift")
    ).withColumns(
        {
            "tail_bars": F.count_if(is_prev_block).over(suffix_window),
            "tail_high": F.max(F.when(is_prev_block, F.col("high"))).over(
                suffix_window
            ),
            "tail_low": F.min(F.when(is_prev_block, F.col("low"))).over(suffix_window),
        }
    )

    bar_count = F.col("head_bars") + F.col("tail_bars")
    prior_high = F.greatest("head_high", "tail_high")
    prior_low = F.least("head_low", "tail_low")
    return with_suffix.filter(~is_prev_block).select(
        "ticker",
        "date",
        bar_count.alias("window_bars"),
        prior_high.alias("prior_high"),
        prior_low.alias("prior_low"),
        ((bar_count > 0) & (F.col("high") > prior_high)).alias("is_new_high"),
        ((bar_count > 0) & (F.col("low") < prior_low)).alias("is_new_low"),
    )


def generate_rsi_trades(
    bars: DataFrame,
    buy_below: float = indicators.OVERSOLD,
    sell_above: float = indicators.OVERBOUGHT,
) -> DataFrame:
    """Generate trades that enter on an oversold bar and exit on the next overbought one.

    Consecutive duplicate signals do not change the position. Once they are dropped, entries and
    exits alternate, so each entry's exit is the next row.
    """
    window = ticker_window()
    rsi = F.round("rsi", 2)
    signals = (
        indicators.with_rsi(bars)
        .withColumn("buy", F.when(rsi < buy_below, True).when(rsi > sell_above, False))
        .filter(F.col("buy").isNotNull() & (F.col("close") > 0))
    )
    position_changes = signals.withColumn(
        "held", F.lag("buy", default=False).over(window)
    ).filter(F.col("buy") != F.col("held"))
    trades = position_changes.select(
        "ticker",
        "buy",
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        F.lead("date").over(window).alias("exit_date"),
        F.lead("close").over(window).alias("exit_close"),
    )
    return (
        trades.filter("buy")
        .drop("buy")
        .withColumn(
            "trade_return", relative_change(F.col("exit_close"), F.col("entry_close"))
        )
    )
