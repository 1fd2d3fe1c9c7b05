"""Risk and return queries for tickers, sectors and portfolios."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models.minimum_variance import minimum_variance_weights
from barwright.operators import indicators, portfolios, risk, sectors
from barwright.operators.cleaning import with_sector
from barwright.operators.series import pack_returns
from barwright.queries import inputs
from barwright.reports import summaries
from barwright.reports.backtest import backtest_insights
from barwright.sources.tables import read_table

BENCHMARK_TICKER = "QORVANE.XQ"


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(inputs.read_bars_by_ticker(spark, data_dir))


def ticker_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annual return, volatility, risk-adjusted return and tail risk."""
    metrics_df = risk.compute_risk_metrics(inputs.load_total_returns(spark, data_dir))
    enriched_df = with_sector(metrics_df, inputs.sector_map(spark, data_dir))
    return enriched_df.select("ticker", "sector", *metrics_df.drop("ticker").columns)


def beta_to_bellwether(
    spark: SparkSession, data_dir: str, bellwether: str = BENCHMARK_TICKER
) -> DataFrame:
    """Compute each ticker's beta, alpha and goodness of fit against the benchmark ticker."""
    return risk.compute_betas(inputs.load_total_returns(spark, data_dir), bellwether)


def sector_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index for each sector."""
    returns_df = inputs.load_total_returns(spark, data_dir)
    return sectors.compute_index_levels(returns_df, inputs.sector_map(spark, data_dir))


def rolling_sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling return correlation between each ticker and its sector peers."""
    returns_df = inputs.load_total_returns(spark, data_dir)
    return sectors.compute_rolling_peer_correlation(
        returns_df, inputs.sector_map(spark, data_dir)
    )


def sector_performance_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sector returns using point-in-time sector membership."""
    enriched_df = sectors.with_point_in_time_sector(
        inputs.read_latest_bars(spark, data_dir),
        inputs.sector_map(spark, data_dir),
        read_table(spark, data_dir, "sector_changes"),
    )
    return summaries.compute_yearly_sector_returns(indicators.with_returns(enriched_df))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail and central quantiles of each sector's returns."""
    returns_df = inputs.load_price_returns(spark, data_dir)
    return sectors.compute_return_quantiles(
        with_sector(returns_df, inputs.sector_map(spark, data_dir))
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each watchlist as an equal-weighted portfolio, rebalanced daily."""
    series_df = pack_returns(inputs.load_total_returns(spark, data_dir))
    return portfolios.watchlist_performance(
        series_df, read_table(spark, data_dir, "watchlists")
    )


def watchlist_minimum_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for each watchlist."""
    series_df = pack_returns(inputs.load_total_returns(spark, data_dir))
    return minimum_variance_weights(
        series_df, read_table(spark, data_dir, "watchlists")
    )


def insight_lists_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each insight list against the market with a one-session holding period."""
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return backtest_insights(inputs.load_indicators(spark, data_dir), calendar_df)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers into monthly quintiles by past return and compute their forward returns."""
    return portfolios.momentum_quintiles(inputs.read_bars_by_ticker(spark, data_dir))


def anomaly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns after spikes, crashes and normal days."""
    return portfolios.returns_after_anomalies(inputs.load_indicators(spark, data_dir))
