"""Streaming jobs that incrementally update tables from the live trade feed.

Final results do not depend on micro-batch boundaries, arrival order or restarts, and late trades
are never dropped. The jobs hold no state in memory: it is stored in day-partitioned tables next to
the target table, and a batch only touches the days it contains. These tables track batch IDs, so
they are tied to one checkpoint directory and must not be written to by a query using another.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.clock import (
    interval_start,
    to_micros,
    micros_between,
    utc_date,
)
from barwright.functions.numeric import relative_change
from barwright.functions.windows import preceding_window
from barwright.operators.cleaning import get_latest_records, with_sector
from barwright.operators.joins import as_of_join, salted_join
from barwright.operators.ticks import LATE_AFTER, TICK_ORDER, is_late, is_trade
from barwright.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, fields
from barwright.sources.folders import join_path
from barwright.sources.layer import Layer, Layout
from barwright.sources.scratch import overwriter, staged
from barwright.streaming.runner import StreamJob
from barwright.streaming.seen import new_trades

GAP_THRESHOLD = dt.timedelta(minutes=10)
PRICE_ALERT_THRESHOLD = 0.02

# Each bar stores the keys of its first and last trade so that out-of-order trades merge correctly.
TRADE_KEY_SCHEMA = fields(traded_at=TIMESTAMP, tick_id=LONG)

INTERVAL_BAR_SCHEMA = fields(
    ticker=STRING,
    bar_start=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    tick_count=LONG,
    first=TRADE_KEY_SCHEMA,
    last=TRADE_KEY_SCHEMA,
)
LATEST_QUOTE_SCHEMA = fields(
    ticker=STRING,
    sector=STRING,
    tick_id=LONG,
    traded_at=TIMESTAMP,
    price=DOUBLE,
    day_open=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
    day_volume=LONG,
    first=TRADE_KEY_SCHEMA,
)
TURNOVER_SCHEMA = fields(
    window_start=TIMESTAMP, sector=STRING, tick_count=LONG, volume=LONG, turnover=DOUBLE
)
ALERT_SCHEMA = fields(
    ticker=STRING,
    date=DATE,
    direction=STRING,
    tick_id=LONG,
    traded_at=TIMESTAMP,
    price=DOUBLE,
    prev_close=DOUBLE,
    move=DOUBLE,
)
PREVIOUS_CLOSE_SCHEMA = fields(ticker=STRING, date=DATE, prev_close=DOUBLE)
# One row per activity session and the gap after it; gap_end is null for a day's last session.
FEED_GAP_SCHEMA = fields(
    ticker=STRING,
    date=DATE,
    active_from=TIMESTAMP,
    gap_start=TIMESTAMP,
    gap_end=TIMESTAMP,
)


def interval_bars_job(
    feed: DataFrame,
    path: str,
    late_path: str,
    interval: dt.timedelta = dt.timedelta(minutes=1),
    late_after: dt.timedelta = LATE_AFTER,
) -> StreamJob:
    """Maintain one OHLCV bar per ticker and ``interval``, routing late trades to ``late_path``.

    Lateness is computed from each trade's event and arrival timestamps, so the split is
    deterministic on replay.
    """
    table = _day_partitioned_layer(feed, path, INTERVAL_BAR_SCHEMA, "bar_start")

    def merge_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _aggregate_bars(existing.unionByName(updates), "bar_start")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with new_trades(batch, batch_id, _get_sibling_path(path, "seen")) as trades:
            late_trades = trades.filter(is_late(late_after)).hint("rebalance")
            overwriter(late_trades).parquet(join_path(late_path, f"batch={batch_id}"))
            bar_start = interval_start("last.traded_at", interval).alias("bar_start")
            bars = _aggregate_bars(
                _to_single_trade_bars(trades.filter(~is_late(late_after))), bar_start
            )
            table.merge(bars, merge_bars, str(batch_id))

    writer = feed.writeStream.foreachBatch(process_batch)
    return StreamJob(
        feed.sparkSession, writer, lambda: table.read().drop("first", "last")
    )


def latest_quotes_job(feed: DataFrame, sector_map: DataFrame, path: str) -> StreamJob:
    """Maintain each ticker's latest trade, with the aggregates for that trade's UTC day.

    A ticker's latest date never decreases, so aggregates for earlier days can be discarded.
    """
    table = Layer(
        feed.sparkSession, path, LATEST_QUOTE_SCHEMA, Layout(time=None)
    ).create_if_missing()
    trade_key = F.struct(*TICK_ORDER)

    def get_latest_quotes(quotes: DataFrame) -> DataFrame:
        daily_quotes = quotes.groupBy(
            "ticker", utc_date("traded_at").alias("date")
        ).agg(
            F.max(F.struct(*TICK_ORDER, "price")).alias("last"),
            F.min_by("day_open", "first").alias("day_open"),
            F.max("day_high").alias("day_high"),
            F.min("day_low").alias("day_low"),
            F.sum("day_volume").alias("day_volume"),
            F.min("first").alias("first"),
        )
        return (
            get_latest_records(daily_quotes, ["ticker"], "date")
            .select("*", "last.*")
            .drop("last", "date")
        )

    def merge_quotes(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return with_sector(
            get_latest_quotes(existing.drop("sector").unionByName(updates)), sector_map
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with new_trades(batch, batch_id, _get_sibling_path(path, "seen")) as trades:
            price_columns = dict.fromkeys(
                ("day_open", "day_high", "day_low"), F.col("price")
            )
            quotes = trades.withColumns(
                {**price_columns, "day_volume": F.col("volume"), "first": trade_key}
            )
            table.merge(get_latest_quotes(quotes), merge_quotes, str(batch_id))

    writer = feed.writeStream.foreachBatch(process_batch)
    return StreamJob(feed.sparkSession, writer, lambda: table.read().drop("first"))


def sector_turnover_job(
    feed: DataFrame,
    sector_map: DataFrame,
    path: str,
    slide: dt.timedelta = dt.timedelta(minutes=5),
    slides_per_window: int = 3,
) -> StreamJob:
    """Maintain turnover (traded value) per sector over sliding windows.

    Trades are pre-aggregated by ticker and slide interval before the sector join and the window
    expansion, so high-volume tickers or sectors do not cause skew.
    """
    table = _day_partitioned_layer(feed, path, TURNOVER_SCHEMA, "window_start")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tick_count", "volume", "turnover")
    ]

    def merge_turnover(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("window_start", "sector")
            .agg(*sum_exprs)
        )

    def aggregate_by_window(trades: DataFrame) -> DataFrame:
        slide_totals = trades.groupBy(
            "ticker", interval_start("traded_at", slide).alias("slide")
        ).agg(
            F.count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        )
        window = F.window(
            "slide",
            _format_duration(slide * slides_per_window),
            _format_duration(slide),
        )
        windowed = with_sector(slide_totals, sector_map).withColumn(
            "window_start", window["start"]
        )
        return windowed.groupBy("window_start", "sector").agg(*sum_exprs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with new_trades(batch, batch_id, _get_sibling_path(path, "seen")) as trades:
            table.merge(aggregate_by_window(trades), merge_turnover, str(batch_id))

    return StreamJob(
        feed.sparkSession, feed.writeStream.foreachBatch(process_batch), table.read
    )


def price_alerts_job(
    feed: DataFrame,
    read_bars: Callable[[], DataFrame],
    path: str,
    threshold: float = PRICE_ALERT_THRESHOLD,
) -> StreamJob:
    """Record each day's first trades at least ``threshold`` above and below the previous close.

    ``read_bars`` returns one close per ticker and date. The previous close is looked up only on a
    ticker's first trade of the day, then cached in a table. Duplicates cannot change which trade is
    earliest, so this job does not need to track trade IDs.
    """
    table = _day_partitioned_layer(feed, path, ALERT_SCHEMA)
    cached_closes = _day_partitioned_layer(
        feed, _get_sibling_path(path, "closes"), PREVIOUS_CLOSE_SCHEMA
    )
    join_keys = ["ticker", "date"]

    def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
        first_trade = F.min(F.struct(*TICK_ORDER, "price", "prev_close", "move")).alias(
            "first"
        )
        group_keys = [*join_keys, "direction"]
        return (
            alerts.groupBy(*group_keys).agg(first_trade).select(*group_keys, "first.*")
        )

    def load_previous_closes(ticker_days: DataFrame) -> DataFrame:
        cached_closes.finish_merge()
        partitions = cached_closes.cells_of(ticker_days)
        missing_keys = ticker_days.join(
            cached_closes.read(partitions), join_keys, "left_anti"
        )
        min_date, max_date = missing_keys.agg(F.min("date"), F.max("date")).first()
        if min_date is not None:
            new_closes = _get_previous_closes(
                missing_keys, read_bars(), min_date, max_date
            )
            cached_closes.merge(new_closes, DataFrame.unionByName)
        return cached_closes.read(partitions).filter(F.col("prev_close") > 0)

    def process_batch(batch: DataFrame, _: int) -> None:
        # Only the first trade at each price can be the day's first to cross a threshold.
        first_at_price = (
            batch.filter(is_trade())
            .groupBy("ticker", utc_date("traded_at").alias("date"), "price")
            .agg(F.min(F.struct(*TICK_ORDER)).alias("first"))
            .select(*join_keys, "price", "first.*")
        )
        with staged(first_at_price, "first-trades") as trades:
            closes = load_previous_closes(trades.select(*join_keys).distinct())
            move = relative_change(F.col("price"), F.col("prev_close"))
            rounded_move = F.round(move, 6)
            direction = F.when(rounded_move >= threshold, "UP").when(
                rounded_move <= -threshold, "DOWN"
            )
            moves = salted_join(trades, closes, join_keys, "price").withColumns(
                {"move": move, "direction": direction}
            )
            alerts = get_earliest_alerts(moves.filter(F.col("direction").isNotNull()))
            table.merge(
                alerts,
                lambda existing, updates: get_earliest_alerts(
                    existing.unionByName(updates)
                ),
            )

    return StreamJob(
        feed.sparkSession, feed.writeStream.foreachBatch(process_batch), table.read
    )


def feed_gaps_job(
    feed: DataFrame, path: str, gap_threshold: dt.timedelta = GAP_THRESHOLD
) -> StreamJob:
    """Track gaps longer than ``gap_threshold`` between a ticker's trades within a UTC day.

    Such a gap cannot fit inside an interval of that length, so each interval is pre-aggregated to
    its first and last trade time. These ranges are then sessionized together with the stored
    sessions. Late trades shorten, split or close gaps, and duplicate trades have no effect.
    """
    table = _day_partitioned_layer(feed, path, FEED_GAP_SCHEMA)
    day_window = Window.partitionBy("ticker", "date").orderBy(
        "active_from", "gap_start"
    )

    def merge_sessions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        gap_micros = micros_between(
            F.max("gap_start").over(preceding_window(day_window)), "active_from"
        )
        return (
            existing.drop("gap_end")
            .unionByName(updates)
            .withColumn("follows_gap", gap_micros > to_micros(gap_threshold))
            .withColumn("spell", F.count_if("follows_gap").over(day_window))
            .groupBy("ticker", "date", "spell")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("gap_start").alias("gap_start"),
            )
            .withColumn("gap_end", F.lead("active_from").over(day_window))
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        active_ranges = (
            batch.filter(is_trade())
            .withColumn("interval", interval_start("traded_at", gap_threshold))
            .groupBy("ticker", utc_date("traded_at").alias("date"), "interval")
            .agg(
                F.min("traded_at").alias("active_from"),
                F.max("traded_at").alias("gap_start"),
            )
        )
        table.merge(active_ranges.drop("interval"), merge_sessions)

    def read_gaps() -> DataFrame:
        gap_seconds = (micros_between("gap_start", "gap_end") / 1e6).alias(
            "gap_seconds"
        )
        completed_gaps = table.read().filter(F.col("gap_end").isNotNull())
        return completed_gaps.select("ticker", "gap_start", "gap_end", gap_seconds)

    return StreamJob(
        feed.sparkSession, feed.writeStream.foreachBatch(process_batch), read_gaps
    )


def _day_partitioned_layer(
    feed: DataFrame, path: str, schema: StructType, time_col: str = "date"
) -> Layer:
    """Return a day-partitioned table, creating it if it does not exist.

    Nearly every ticker appears in every batch, so bucketing by ticker would not reduce rewrites.
    """
    return Layer(
        feed.sparkSession, path, schema, Layout(time_col, "day", 1)
    ).create_if_missing()


def _get_sibling_path(path: str, suffix: str) -> str:
    return f"{join_path(path)}_{suffix}"


def _to_single_trade_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade into a single-trade bar."""
    return trades.select(
        "ticker",
        "volume",
        F.lit(1).alias("tick_count"),
        *[F.col("price").alias(name) for name in ("open", "high", "low", "close")],
        *[F.struct(*TICK_ORDER).alias(name) for name in ("first", "last")],
    )


def _aggregate_bars(bars: DataFrame, bar_start: Column | str) -> DataFrame:
    """Aggregate to one bar per ticker and ``bar_start``. Input bars must not share any trades."""
    return bars.groupBy("ticker", bar_start).agg(
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _get_previous_closes(
    ticker_days: DataFrame, bars: DataFrame, min_date: dt.date, max_date: dt.date
) -> DataFrame:
    """Look up the previous close for each ticker and date with an as-of join.

    Bars earlier than ``min_date`` are pre-aggregated to one row per ticker before the shuffle.
    """
    date = F.col("date")
    closes = (
        bars.filter(date < F.lit(max_date))
        .groupBy("ticker", F.when(date >= F.lit(min_date), date))
        .agg(F.max(date).alias("date"), F.max_by("close", date).alias("prev_close"))
        .select("ticker", "date", "prev_close")
        .join(ticker_days, "ticker", "left_semi")
    )
    return as_of_join(ticker_days, closes, strict=True)


def _format_duration(duration: dt.timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
