"""Per-ticker risk metrics. ``returns`` is the output of ``indicators.with_total_returns``."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import sample_std, has_distinct_values
from barwright.functions.windows import (
    ticker_window,
    expanding_window,
    unbounded_window,
)

SESSIONS_PER_YEAR = 252


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in adjusted close and its recovery date."""
    window = ticker_window()
    price = F.col("adj_close")
    date = F.col("date")
    peak = F.col("peak")
    drawdowns = (
        bars.filter(price > 0)
        .withColumn("peak", F.max(price).over(expanding_window(window)))
        .withColumn("drawdown", 1 - price / peak)
    )
    # The minimum struct identifies the largest drawdown, with ties broken by earliest date.
    trough_candidate = F.struct((-F.col("drawdown")).alias("height"), date, peak)
    with_trough = drawdowns.withColumn(
        "trough", F.min(trough_candidate).over(unbounded_window(window))
    )

    trough_date = F.when(F.col("trough.height") < 0, F.col("trough.date"))
    at_peak = price >= F.col("trough.peak")
    return with_trough.groupBy("ticker").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.max(F.when(at_peak & (date < trough_date), date)).alias("peak_date"),
        F.max(trough_date).alias("trough_date"),
        F.min(F.when(at_peak & (date > trough_date), date)).alias("recovery_date"),
        F.max_by("drawdown", date).alias("current_drawdown"),
    )


def compute_risk_metrics(returns: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute annualised return and volatility, Sharpe ratio, value at risk and expected shortfall.

    The tail metrics use the worst ``1 / tail_divisor`` of daily returns.
    """
    daily_return = F.col("daily_return")
    worst_first = Window.partitionBy("ticker").orderBy(daily_return)
    tail_size = F.ceil(F.count("*").over(unbounded_window(worst_first)) / tail_divisor)
    ranked = returns.filter(daily_return.isNotNull()).withColumn(
        "tail_return",
        F.when(F.row_number().over(worst_first) <= tail_size, daily_return),
    )
    annual_return = F.avg(daily_return) * SESSIONS_PER_YEAR
    annual_volatility = sample_std(daily_return) * math.sqrt(SESSIONS_PER_YEAR)
    return ranked.groupBy("ticker").agg(
        F.count("*").alias("return_count"),
        annual_return.alias("annual_return"),
        annual_volatility.alias("annual_volatility"),
        F.try_divide(annual_return, annual_volatility).alias("sharpe_ratio"),
        (0 - F.max("tail_return")).alias("value_at_risk"),
        (0 - F.avg("tail_return")).alias("expected_shortfall"),
    )


def compute_betas(returns: DataFrame, benchmark: str) -> DataFrame:
    """Fit a least-squares regression of each ticker's returns on the ``benchmark`` ticker's."""
    # Safe to broadcast: the benchmark has one row per day regardless of market size.
    market_returns = F.broadcast(
        returns.filter(F.col("ticker") == benchmark).select(
            "date", F.col("daily_return").alias("market_return")
        )
    )
    has_both_returns = (
        F.col("daily_return").isNotNull() & F.col("market_return").isNotNull()
    )
    paired_returns = returns.join(market_returns, "date", "left").select(
        "ticker",
        F.when(has_both_returns, F.col("market_return")).alias("x"),
        F.when(has_both_returns, F.col("daily_return")).alias("y"),
    )
    beta = F.when(
        has_distinct_values("x"),
        F.try_divide(F.covar_pop("x", "y"), F.covar_pop("x", "x")),
    )
    reverse_beta = F.when(
        has_distinct_values("y"),
        F.try_divide(F.covar_pop("x", "y"), F.covar_pop("y", "y")),
    )
    return paired_returns.groupBy("ticker").agg(
        F.count("x").alias("common_days"),
        beta.alias("beta"),
        (F.avg("y") - beta * F.avg("x")).alias("alpha"),
        (beta * reverse_beta).alias("r_squared"),
    )
