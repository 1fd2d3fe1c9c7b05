"""Streaming queries that replay a stored table in micro-batches until it is fully processed.

A stopped query resumes from its checkpoint when called again with the same ``work_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.queries import inputs
from barwright.sources.folders import join_path
from barwright.sources.layer import Layout
from barwright.sources.scratch import staged
from barwright.streaming import bars, feed
from barwright.streaming.replay import Replay


def stream_silver_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the silver layer as bronze rows arrive."""
    replay = Replay(spark, data_dir, "daily_bars", work_dir)
    sector_map = inputs.sector_map(spark, data_dir)
    layout = Layout().sized_for(replay.size)
    return replay.run(
        bars.silver_job(replay.stream, sector_map, replay.table_path, layout)
    )


def stream_gold_indicators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update indicators as bars arrive, recomputing them for late and restated bars."""
    replay = Replay(spark, data_dir, "daily_bars", work_dir)
    sector_map = inputs.sector_map(spark, data_dir)
    layout = Layout().sized_for(replay.size)
    return replay.run(
        bars.gold_job(replay.stream, sector_map, replay.table_path, layout)
    ).select(
        "ticker",
        "date",
        "sector",
        "close",
        "daily_return",
        "sma_20",
        "rsi",
        "volatility_20",
        "z_score",
        "anomaly_flag",
    )


def stream_minute_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate live ticks into one-minute bars, routing very late trades to a separate path."""
    replay = Replay(spark, data_dir, "price_ticks", work_dir)
    late_path = join_path(replay.work_dir, "late")
    return replay.run(
        feed.interval_bars_job(replay.stream, replay.table_path, late_path)
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a snapshot of each ticker's latest trade and its totals for that day."""
    replay = Replay(spark, data_dir, "price_ticks", work_dir)
    sector_map = inputs.sector_map(spark, data_dir)
    return replay.run(
        feed.latest_quotes_job(replay.stream, sector_map, replay.table_path)
    )


def stream_sector_turnover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate traded value per sector over 15-minute windows that slide every 5 minutes."""
    replay = Replay(spark, data_dir, "price_ticks", work_dir)
    sector_map = inputs.sector_map(spark, data_dir)
    return replay.run(
        feed.sector_turnover_job(replay.stream, sector_map, replay.table_path)
    )


def stream_price_move_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert once a day per direction when a price moves 2% or more from the previous close."""
    replay = Replay(spark, data_dir, "price_ticks", work_dir)
    with staged(
        inputs.read_latest_bars(spark, data_dir).select("ticker", "date", "close"),
        "closes",
    ) as closes_df:
        return replay.run(
            feed.price_alerts_job(replay.stream, lambda: closes_df, replay.table_path)
        )


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than ten minutes in a ticker's live feed."""
    replay = Replay(spark, data_dir, "price_ticks", work_dir)
    return replay.run(feed.feed_gaps_job(replay.stream, replay.table_path))
