"""Technical indicator and signal queries over each ticker's price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import (
    corporate_actions,
    indicators,
    resampling,
    signals,
    smoothing,
)
from barwright.queries import inputs
from barwright.sources.tables import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's previous close and daily return."""
    returns_df = inputs.load_price_returns(spark, data_dir)
    return returns_df.select("ticker", "date", "close", "prev_close", "daily_return")


def rolling_volatility(
    spark: SparkSession, data_dir: str, period: int = 20
) -> DataFrame:
    """Compute the rolling standard deviation of each ticker's daily returns."""
    returns_df = inputs.load_price_returns(spark, data_dir).select(
        "ticker", "date", "daily_return"
    )
    return indicators.with_volatility(returns_df, period)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range relative to its close, and its open-to-close change."""
    features_df = indicators.with_price_features(
        inputs.read_latest_bars(spark, data_dir)
    )
    return features_df.select("ticker", "date", "daily_range", "price_change")


def moving_averages(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (5, 50, 200)
) -> DataFrame:
    """Compute a simple moving average of the close for each of the given periods."""
    closes_df = inputs.read_bars_by_ticker(spark, data_dir).select(
        "ticker", "date", "close"
    )
    return indicators.with_moving_averages(closes_df, periods)


def rsi_standalone(spark: SparkSession, data_dir: str, period: int = 9) -> DataFrame:
    """Compute a short-period relative strength index (RSI) with its intermediate columns."""
    return indicators.with_rsi(
        inputs.read_bars_by_ticker(spark, data_dir), period
    ).select(
        "ticker",
        "date",
        "price_change",
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
        "rs",
        "rsi",
    )


def zscore_anomalies_long_period(
    spark: SparkSession, data_dir: str, period: int = 60
) -> DataFrame:
    """Flag z-score anomalies using a lookback window of one quarter instead of one month."""
    return indicators.with_anomaly_flags(
        inputs.load_price_returns(spark, data_dir), period
    ).select(
        "ticker",
        "date",
        "daily_return",
        "mean_return",
        "std_return",
        "z_score",
        "anomaly_flag",
    )


def adjusted_close_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators on the adjusted close so that splits are not flagged as crashes."""
    return indicators.with_indicators(
        inputs.read_bars_by_ticker(spark, data_dir), "adj_close"
    ).select(
        "ticker",
        "date",
        "adj_close",
        "daily_return",
        "sma_20",
        "rsi",
        "volatility_20",
        "z_score",
        "anomaly_flag",
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal."""
    return smoothing.compute_macd(inputs.read_bars_by_ticker(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI using Wilder's smoothing."""
    return smoothing.compute_wilder_rsi(inputs.read_bars_by_ticker(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 20-bar SMA crosses the 50-bar SMA."""
    return signals.find_moving_average_crossovers(
        inputs.read_bars_by_ticker(spark, data_dir)
    )


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside the Bollinger Bands (moving average +/- two standard deviations)."""
    return signals.find_bollinger_breakouts(inputs.read_bars_by_ticker(spark, data_dir))


def yearly_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling 52-week high and low and identify breakouts."""
    return signals.compute_rolling_highs_and_lows(
        inputs.read_bars_by_ticker(spark, data_dir)
    )


def rsi_signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each oversold signal with the next overbought signal and compute the trade return."""
    return signals.generate_rsi_trades(inputs.read_bars_by_ticker(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with period returns."""
    return resampling.period_bars(inputs.read_bars_by_ticker(spark, data_dir))


def monthly_returns_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly returns to one row per ticker and year, with a column per month."""
    return resampling.monthly_return_table(inputs.read_bars_by_ticker(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes for subsequent stock splits."""
    actions_df = read_table(spark, data_dir, "corporate_actions")
    return corporate_actions.adjust_for_splits(
        inputs.read_latest_bars(spark, data_dir), actions_df
    )


def anomalies_at_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike and crash with the matching split or dividend, if any."""
    actions_df = read_table(spark, data_dir, "corporate_actions")
    return corporate_actions.attribute_anomalies(
        inputs.read_latest_bars(spark, data_dir), actions_df
    )


def adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each change in the provider's adjustment factor to a corporate action, if any."""
    actions_df = read_table(spark, data_dir, "corporate_actions")
    return corporate_actions.attribute_adjustments(
        inputs.read_latest_bars(spark, data_dir), actions_df
    )
