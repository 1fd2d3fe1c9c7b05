"""Queries for dashboard reports, summary tables and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.cleaning import is_complete, with_sector
from barwright.operators.indicators import last_bar_indicators
from barwright.plans import reporting
from barwright.queries import inputs
from barwright.reports import adhoc, dashboard, summaries
from barwright.sources.scratch import materialise
from barwright.sources.tables import read_table

ANOMALIES_PER_TICKER_QUERY = """
SELECT ticker, sector, count(*) AS bars,
       count_if(anomaly_flag = 'SPIKE') AS spikes, count_if(anomaly_flag = 'CRASH') AS crashes,
       avg(volatility_20) AS avg_volatility
FROM gold
GROUP BY ticker, sector
ORDER BY spikes + crashes DESC, ticker
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    ticker: str = dashboard.ALL,
    sector: str = "Lenders",
    rows: int = 10,
) -> DataFrame:
    """Build gold, refresh the dashboard with the given filters and return its ranked rows."""
    settings = inputs.prepare_scratch_gold(spark, data_dir)
    return reporting.refresh_dashboard(
        spark, settings, ticker, sector, rows
    ).report_lines()


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, return mean and dispersion, mean volatility and date range."""
    return dashboard.TickerTotals.of(inputs.load_indicators(spark, data_dir)).overview()


def overview_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview metrics for each ticker and sector filter option."""
    return dashboard.compute_overview_by_filter(inputs.compute_gold(spark, data_dir))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's ticker and sector filter options."""
    tickers_df = inputs.read_latest_bars(spark, data_dir).select("ticker").distinct()
    return dashboard.filter_choices(
        with_sector(tickers_df, inputs.sector_map(spark, data_dir))
    )


def top_volatile_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 tickers with the highest mean rolling volatility."""
    return dashboard.TickerTotals.of(
        inputs.load_indicators(spark, data_dir)
    ).most_volatile()


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return, volatility and open-to-close change per sector."""
    return dashboard.TickerTotals.of(
        inputs.compute_gold(spark, data_dir)
    ).sector_performance()


def extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 anomalous bars with the highest z-scores."""
    return dashboard.extreme_moves(inputs.compute_gold(spark, data_dir))


def sector_extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top 15 anomalies by magnitude, including both spikes and crashes."""
    return dashboard.get_extreme_moves_per_sector(inputs.compute_gold(spark, data_dir))


def consistent_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with low volatility and a positive return on the latest date."""
    return dashboard.consistent_performers(_get_latest_gold(spark, data_dir))


def overbought_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with an RSI above 70 on the latest date."""
    return dashboard.overbought(_get_latest_gold(spark, data_dir))


def oversold_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with an RSI below 30 on the latest date."""
    return dashboard.oversold(_get_latest_gold(spark, data_dir))


def daily_insight_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three insight lists for every historical date."""
    return dashboard.build_insight_history(inputs.load_indicators(spark, data_dir))


def adhoc_gold_query(
    spark: SparkSession,
    data_dir: str,
    text: str = ANOMALIES_PER_TICKER_QUERY,
    ticker: str = dashboard.ALL,
    sector: str = dashboard.ALL,
) -> DataFrame:
    """Run read-only user SQL on filtered gold data. Defaults to anomaly counts per ticker."""
    gold_df = dashboard.filter_gold(
        inputs.compute_gold(spark, data_dir), ticker, sector
    )
    return adhoc.run_query(gold_df, text).rows_or_raise()


def adhoc_sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL editor's default query, which computes mean volatility per sector."""
    return adhoc_gold_query(spark, data_dir, adhoc.SECTOR_VOLATILITY_QUERY)


def gold_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, write its four summary tables and return the sector summary."""
    settings = inputs.prepare_scratch_gold(spark, data_dir)
    return reporting.summarise_gold(spark, settings)["sector_summary"]


def top_tickers_by_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tickers with the highest mean daily return."""
    returns_df = inputs.load_price_returns(spark, data_dir)
    return summaries.best_tickers(
        summaries.aggregate_return_totals(returns_df, "ticker")
    )


def anomaly_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per anomaly flag."""
    gold_df = inputs.load_indicators(spark, data_dir)
    return summaries.flag_counts(
        summaries.aggregate_return_totals(gold_df, "anomaly_flag")
    )


def top_zscore_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bars with the highest z-scores, regardless of anomaly flag."""
    return summaries.highest_z_scores(inputs.compute_gold(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance, decline, spike and crash counts and the advance-decline line."""
    return summaries.compute_market_breadth(inputs.load_indicators(spark, data_dir))


def approx_anomalous_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct anomalous ticker counts per month, per year and overall using sketches."""
    monthly_sketches_df = summaries.build_monthly_anomaly_sketches(
        inputs.load_indicators(spark, data_dir)
    )
    return summaries.estimate_anomalous_tickers(
        materialise(monthly_sketches_df, "monthly-anomalies")
    )


def gold_row_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the summary columns of ten arbitrary gold rows."""
    # Ten tickers with a complete bar yield at least ten gold rows, so skip computing the rest.
    valid_tickers_df = (
        read_table(spark, data_dir, "daily_bars").filter(is_complete()).select("ticker")
    )
    tickers = [
        ticker for (ticker,) in valid_tickers_df.distinct().take(summaries.PREVIEW_ROWS)
    ]
    return summaries.preview_rows(
        inputs.compute_gold(spark, data_dir).filter(F.col("ticker").isin(tickers))
    )


def gold_partition_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first eight gold rows per partition, across at least four partitions."""
    summary_df = inputs.compute_gold(spark, data_dir).select(*summaries.SUMMARY_COLUMNS)
    return summaries.preview_partitions(materialise(summary_df, "gold-summary"))


def _get_latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    last_bars_df = last_bar_indicators(inputs.read_bars_by_ticker(spark, data_dir))
    return with_sector(last_bars_df, inputs.sector_map(spark, data_dir))
