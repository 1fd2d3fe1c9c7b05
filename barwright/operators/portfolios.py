"""Performance metrics for watchlists, momentum portfolios and post-anomaly returns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import relative_change, sample_std
from barwright.functions.windows import ticker_window
from barwright.operators.joins import salted_join
from barwright.operators.long_series import SlicedSeries, exact_medians
from barwright.operators.resampling import month_end_prices, price_months_ago
from barwright.sources.scratch import materialise

# Watchlists are pre-aggregated in parts of this many members. A task holds one sum per part and day.
MEMBERS_PER_PART = 256
PARTS_PER_TASK = 128


def watchlist_performance(series: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Evaluate each watchlist as an equal-weighted portfolio of known tickers, rebalanced daily.

    ``series`` holds returns packed into arrays. Popular tickers appear on many lists, so the join
    is salted. The arrays are exploded only after repartitioning by list and part.
    """
    member = F.posexplode(F.array_distinct("tickers")).alias("number", "ticker")
    memberships = watchlists.select("list_id", member).select(
        "list_id", F.floor(F.col("number") / MEMBERS_PER_PART).alias("part"), "ticker"
    )
    part_count = memberships.select("list_id", "part").distinct().count()
    cores = series.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(part_count / PARTS_PER_TASK))
    exploded_returns = F.posexplode_outer(F.arrays_zip("days", "returns")).alias(
        "place", "point"
    )
    member_returns = (
        salted_join(memberships, series, ["ticker"], "list_id")
        .repartition(num_partitions, "list_id", "part")
        .select("list_id", "part", exploded_returns)
    )
    # Count each member once, on its first row. A member without returns has a single null row.
    partial_sums = member_returns.groupBy("list_id", "part", "point.days").agg(
        F.sum("point.returns").alias("total"),
        F.count("point.returns").alias("returns"),
        F.count_if(F.zeroifnull("place") == 0).alias("joined"),
    )
    daily_returns = (
        partial_sums.repartition(num_partitions, "list_id")
        .groupBy("list_id", "days")
        .agg(
            F.try_divide(F.sum("total"), F.sum("returns")).alias("list_return"),
            F.sum("joined").alias("joined"),
        )
    )
    list_metrics = daily_returns.groupBy("list_id").agg(
        F.sum("joined").alias("members"),
        F.count("list_return").alias("return_days"),
        (F.product(1 + F.col("list_return")) - 1).alias("total_return"),
        sample_std("list_return").alias("volatility"),
        F.min("list_return").alias("worst_return"),
    )
    all_lists = watchlists.select("list_id").join(list_metrics, "list_id", "left")
    return all_lists.fillna(0, ["members", "return_days"])


def momentum_quintiles(bars: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Rank tickers into monthly quintiles by trailing return and compute that month's return."""
    formation_price = price_months_ago(1)
    ticker_months = month_end_prices(bars).select(
        "month_start",
        "ticker",
        (formation_price / price_months_ago(1 + lookback_months) - 1).alias("momentum"),
        (F.col("price") / formation_price - 1).alias("outcome"),
    )

    # Each month covers the whole market, so rank it in slices. The counts have one row per month.
    sliced_months = SlicedSeries(
        ticker_months.filter(F.col("momentum").isNotNull()),
        ["month_start"],
        ["momentum", "ticker"],
    )
    monthly_counts = F.broadcast(sliced_months.rows.groupBy("month_start").count())
    ranked = sliced_months.with_row_numbers("rank").join(monthly_counts, "month_start")
    quintile = F.expr("CAST(5 * (rank - 1) DIV count + 1 AS INT) AS quintile")
    return ranked.groupBy("month_start", quintile).agg(
        F.count("*").alias("members"),
        F.avg("momentum").alias("mean_momentum"),
        F.avg("outcome").alias("mean_outcome"),
    )


def returns_after_anomalies(
    flagged_bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarise forward returns by anomaly flag and horizon, with ``horizons`` given in bars."""
    close = F.col("close")
    forward_return = F.col("forward_return")
    horizon_returns = [
        relative_change(F.lead(close, horizon).over(ticker_window()), close)
        for horizon in horizons
    ]
    staged = materialise(
        flagged_bars.select("anomaly_flag", F.array(*horizon_returns).alias("ahead")),
        "outcomes",
    )

    by_horizon = F.arrays_zip(
        F.lit(list(horizons)).alias("horizon"), F.col("ahead").alias("forward_return")
    )
    events = staged.select("anomaly_flag", F.inline(by_horizon)).filter(
        forward_return.isNotNull()
    )
    group_keys = ["anomaly_flag", "horizon"]
    metrics = exact_medians(
        events,
        group_keys,
        "forward_return",
        F.count("*").alias("event_count"),
        F.avg(forward_return).alias("mean_return"),
        (F.count_if(forward_return > 0) / F.count("*")).alias("share_up"),
    )
    return metrics.select(
        *group_keys,
        "event_count",
        "mean_return",
        F.col("median").alias("median_return"),
        "share_up"
    )
