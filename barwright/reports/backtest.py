"""Backtest the dashboard's insight lists with a one-session holding period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.windows import expanding_window
from barwright.reports.dashboard import INSIGHTS, build_insight_history
from barwright.sources.scratch import materialise

START_LEVEL = 100.0


def backtest_insights(gold_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute mean and compounded forward returns per session for each list and the market.

    The forward return (``outcome``) is the change in adjusted close up to the ticker's latest
    bar as of the next session. Lists use only same-day indicators to avoid look-ahead bias.
    """
    sessions_df = _number_sessions(calendar_df)
    bars_df = materialise(_with_forward_returns(gold_df, sessions_df), "outcomes")
    start_date, end_date = bars_df.agg(F.min("date"), F.max("date")).first()
    tradable_df = bars_df.filter(F.col("outcome").isNotNull())

    prev_session = F.lag("session").over(
        Window.partitionBy("insight", "ticker").orderBy("session")
    )
    list_returns_df = (
        build_insight_history(tradable_df, keep=["session", "outcome"])
        .withColumn("is_new", ~prev_session.eqNullSafe(F.col("session") - 1))
        .groupBy("insight", "date")
        .agg(
            F.count("*").alias("members"),
            F.count_if("is_new").alias("entered"),
            F.avg("outcome").alias("list_return"),
        )
    )
    market_returns_df = tradable_df.groupBy("date").agg(
        F.avg("outcome").alias("market_return")
    )
    backtest_sessions_df = sessions_df.filter(
        (F.col("date") >= F.lit(start_date)) & (F.col("next_date") <= F.lit(end_date))
    )
    daily_returns_df = (
        backtest_sessions_df.select(
            F.explode(F.lit(list(INSIGHTS))).alias("insight"), "date"
        )
        .join(market_returns_df, "date", "left")
        .join(list_returns_df, ["insight", "date"], "left")
        .select(*list_returns_df.columns, "market_return")
        .fillna(0)
    )
    cumulative_window = expanding_window(Window.partitionBy("insight").orderBy("date"))
    return daily_returns_df.withColumns(
        {
            f"{prefix}_level": START_LEVEL
            * F.product(1 + F.col(f"{prefix}_return")).over(cumulative_window)
            for prefix in ("list", "market")
        }
    )


def _number_sessions(calendar_df: DataFrame) -> DataFrame:
    """Number the trading sessions in date order.

    The calendar has one row per day, so an unpartitioned window is safe for any market size.
    """
    date_window = Window.orderBy("date")
    return calendar_df.filter("is_open").select(
        "date",
        F.row_number().over(date_window).alias("session"),
        F.coalesce(F.date_add(F.lag("date").over(date_window), 1), "date").alias(
            "since"
        ),
        F.lead("date").over(date_window).alias("next_date"),
    )


def _with_forward_returns(gold_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Add each bar's one-session forward return as ``outcome``.

    A bar on a non-trading day is assigned to the next session and has a null ``outcome``.
    """
    session_lookup_df = sessions_df.select(
        "session",
        F.col("date").alias("opens"),
        F.explode(F.sequence("since", "date")).alias("day"),
    )
    forward_window = Window.partitionBy("ticker").orderBy("session").rangeBetween(0, 1)
    entry_price = F.col("adj_close")
    exit_price = F.max_by("adj_close", "date").over(forward_window)
    forward_return = F.when(
        (entry_price > 0) & (exit_price > 0), exit_price / entry_price - 1
    ).otherwise(0.0)
    return gold_df.join(
        F.broadcast(session_lookup_df), F.col("date") == F.col("day"), "left"
    ).select(
        *("ticker", "date", "session", "daily_return", "volatility_20", "rsi"),
        F.when(F.col("date") == F.col("opens"), forward_return).alias("outcome"),
    )
