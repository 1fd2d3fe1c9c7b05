"""Incrementally recompute only the indicator rows affected by changed bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.windows import (
    ticker_window,
    expanding_window,
    unbounded_window,
)
from barwright.operators.indicators import LOOKBACK, with_indicators
from barwright.operators.joins import broadcast_if_small, with_listed_dates
from barwright.operators.partitioning import (
    PARTITION_KEY_COLUMN,
    repartition_by_bucket,
    bucketed_ticker_window,
    get_shuffle_partitions,
)
from barwright.schemas import BAR_KEY


def find_required_spans(
    changes: DataFrame, bars: DataFrame, *span_keys: Column
) -> DataFrame:
    """Return the ticker, start date and bar count of each span ``recompute_affected_rows`` needs.

    ``span_keys`` group dates into spans, such as months. A span is required if it contains a change
    or fewer than ``LOOKBACK`` bars separate it from one that does. Only counts are shuffled.
    """
    changed_tickers = changes.select("ticker").distinct()
    history = bars.join(
        broadcast_if_small(changed_tickers, changed_tickers.count()),
        "ticker",
        "left_semi",
    )
    spans = (
        history.select(*BAR_KEY, F.lit(False).alias("changed"))
        .union(changes.select(*BAR_KEY, F.lit(True)))
        .groupBy("ticker", *span_keys)
        .agg(
            F.min("date").alias("date"),
            F.count("*").alias("bars"),
            F.max("changed").alias("changed"),
        )
    )
    cumulative_bars = F.sum("bars").over(expanding_window(ticker_window()))
    with_offsets = spans.withColumns(
        {"start": cumulative_bars - F.col("bars"), "end": cumulative_bars}
    )

    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    start = F.col("start")
    end = F.col("end")
    changed = F.col("changed")
    since_change = start - F.max(F.when(changed, end)).over(
        expanding_window(ticker_window())
    )
    until_change = (
        F.min(F.when(changed, start)).over(expanding_window(newest_first)) - end
    )
    distances = with_offsets.withColumn("distance", F.least(since_change, until_change))
    return distances.filter(F.col("distance") < LOOKBACK).select(*BAR_KEY, "bars")


def recompute_affected_rows(
    changes: DataFrame,
    bars: DataFrame,
    version_column: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Recompute gold rows for changed bars and the later bars whose indicators depend on them.

    ``changes`` has the columns of the stored ``bars`` plus ``withdrawn``, one row per ticker and
    date. If ``version_column`` is set, a change applies only if its version exceeds the stored
    bar's. Indicators are computed only within ``LOOKBACK`` bars of a change. The rows are
    repartitioned into ``num_partitions`` partitions.
    """
    timeline = _build_change_timeline(
        changes, bars, version_column, num_partitions or get_shuffle_partitions(bars)
    )
    required_rows = timeline.filter(
        F.expr("(_reached OR _needed) AND withdrawn IS NOT TRUE")
    )
    input_bars = required_rows.select(*bars.columns, PARTITION_KEY_COLUMN, "_reached")
    return (
        with_indicators(input_bars, series=bucketed_ticker_window())
        .filter("_reached")
        .drop(PARTITION_KEY_COLUMN, "_reached")
    )


def find_affected_date_ranges(
    changes: DataFrame,
    bars: DataFrame,
    version_column: str | None,
    num_partitions: int,
    *span_keys: Column
) -> DataFrame:
    """Return the per-ticker ranges (``date`` to ``last``) that ``recompute_affected_rows`` replaces.

    Ranges include withdrawn bars and never cross the span boundaries defined by ``span_keys``.
    """
    run_id = F.count_if(~F.col("_reached")).over(
        expanding_window(bucketed_ticker_window())
    )
    return (
        _build_change_timeline(changes, bars, version_column, num_partitions)
        .withColumn("_run", run_id)
        .filter("_reached")
        .groupBy(PARTITION_KEY_COLUMN, "ticker", "_run", *span_keys)
        .agg(F.min("date").alias("date"), F.max("date").alias("last"))
        .select(*BAR_KEY, "last")
    )


def exclude_date_ranges(rows: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Keep rows outside the materialised ``date_ranges``, i.e. past an even number of boundaries."""
    boundary = F.explode(F.array("date", F.date_add("last", 1))).alias("date")
    boundaries_crossed = F.array_size(
        F.filter("_dates", lambda day: day <= F.col("date"))
    )
    with_boundaries = with_listed_dates(rows, date_ranges.select("ticker", boundary))
    return with_boundaries.filter(F.zeroifnull(boundaries_crossed) % 2 == 0).select(
        rows.columns
    )


def _build_change_timeline(
    changes: DataFrame, bars: DataFrame, version_column: str | None, num_partitions: int
) -> DataFrame:
    """Keep each bar's latest version; flag affected (``_reached``) and lookback (``_needed``) rows."""
    is_stored = F.col("withdrawn").isNull()
    precedence = (
        [F.desc(version_column), is_stored.desc()] if version_column else [is_stored]
    )
    dedup_window = Window.partitionBy(PARTITION_KEY_COLUMN, "ticker").orderBy(
        "date", *precedence
    )
    timeline = (
        repartition_by_bucket(
            changes.unionByName(bars, allowMissingColumns=True), num_partitions
        )
        .withColumn(
            "_beaten", F.lag("date").over(dedup_window).eqNullSafe(F.col("date"))
        )
        .filter(~F.col("_beaten"))
    )

    # Compare the running change count with its lag and lead to detect changes in lookback range.
    window = bucketed_ticker_window()
    change_count = F.col("_seen")
    with_change_counts = timeline.withColumns(
        {
            "_seen": F.count("withdrawn").over(expanding_window(window)),
            "_all": F.count("withdrawn").over(unbounded_window(window)),
        }
    )
    return with_change_counts.withColumns(
        {
            "_reached": change_count
            > F.lag(change_count, LOOKBACK + 1, 0).over(window),
            "_needed": change_count
            < F.coalesce(F.lead(change_count, LOOKBACK).over(window), "_all"),
        }
    )


def recompute_date_range(
    bars: DataFrame, start_date: dt.date, end_date: dt.date, num_partitions: int
) -> DataFrame:
    """Recompute gold rows from ``start_date`` to ``end_date``, both inclusive.

    Uses only that range and its lookback bars, repartitioned into ``num_partitions`` partitions.
    """
    date = F.col("date")
    newest_first = Window.partitionBy("ticker").orderBy(date.desc())
    lookback_bars = (
        bars.filter(date < start_date)
        .withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= LOOKBACK)
        .drop("age")
    )
    input_bars = bars.filter(date.between(start_date, end_date)).unionByName(
        lookback_bars
    )
    return with_indicators(
        repartition_by_bucket(input_bars, num_partitions),
        series=bucketed_ticker_window(),
    ).filter(date >= start_date)
