"""Batch queries on the trade feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import ticks
from barwright.plans import intake
from barwright.sources.scratch import new_scratch_path
from barwright.sources.tables import read_table


def ticks_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw ticks into daily bars and write the result."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return intake.write_feed_bars(ticks_df, new_scratch_path(spark, "feed-bars"))


def intraday_gold_indicators(
    spark: SparkSession, data_dir: str, interval: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Compute the gold indicators on intraday bars, using five-minute intervals by default."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return ticks.intraday_indicators(ticks.valid_ticks(ticks_df), interval)


def tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous trades by applying the z-score rule across each ticker's tick history."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return ticks.anomalous_ticks(ticks.valid_ticks(ticks_df))


def tick_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the running intraday volume, VWAP, high and low to each trade."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return ticks.with_day_totals(ticks.valid_ticks(ticks_df))


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feed latency per ticker and day, counting trades that arrive too late or early."""
    return ticks.delay_profile(read_table(spark, data_dir, "price_ticks"))
