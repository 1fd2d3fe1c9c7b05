"""Tests for bars and running metrics computed from the trade feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwright.functions.clock import utc_date
from barwright.queries import trades
from barwright.queries.catalog import get_reference_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("seconds", [2, 3600])
def test_indicators_match_reference_at_custom_intervals(spark, odd_dir, seconds):
    sql = get_reference_sql("intraday_gold_indicators").replace(
        "5 MINUTES", f"{seconds} SECONDS"
    )
    bars_df = trades.intraday_gold_indicators(
        spark, odd_dir, dt.timedelta(seconds=seconds)
    )
    assert_same_rows(bars_df, run_sql(odd_dir, sql))


def test_interval_must_be_positive(spark, odd_dir):
    with pytest.raises(ValueError, match="must be positive"):
        trades.intraday_gold_indicators(spark, odd_dir, dt.timedelta(0))


def test_final_running_metrics_match_daily_bar_and_vwap_is_within_range(spark, odd_dir):
    metrics = F.struct(
        F.col("day_volume").alias("volume"),
        "vwap",
        F.col("day_high").alias("high"),
        F.col("day_low").alias("low"),
    )
    last_trades_df = (
        trades.tick_running_vwap(spark, odd_dir)
        .groupBy("ticker", utc_date("traded_at").alias("date"))
        .agg(F.max_by(metrics, F.struct("traded_at", "tick_id")).alias("last"))
        .select("ticker", "date", "last.*")
    )
    bars_df = trades.ticks_to_daily_bars(spark, odd_dir)
    assert_same_rows(last_trades_df, bars_df.select(last_trades_df.columns))
    assert bars_df.filter("vwap NOT BETWEEN low AND high").isEmpty()
