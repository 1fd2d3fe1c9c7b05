"""Jobs that read the stored layers and write report tables."""

import contextvars
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.config import Settings
from barwright.operators.cleaning import with_sector
from barwright.operators.revisions import diff_gold_snapshots
from barwright.plans.layers import gold_layer, read_sector_map
from barwright.reports import dashboard, summaries
from barwright.schemas import DATE, DOUBLE, INT, STRING, fields
from barwright.sources.bronze import read_bronze
from barwright.sources.folders import join_path
from barwright.sources.layer import Layer
from barwright.sources.scratch import save, scratch_scope, materialise

log = logging.getLogger(__name__)

ROW_LIMITS = range(5, 51)
REPORT_ROW_SCHEMA = fields(
    report=STRING, position=INT, ticker=STRING, date=DATE, value=DOUBLE
)

# The metric column used to rank each dashboard report.
RANKING_METRICS = {
    "top_volatile_tickers": "avg_volatility_pct",
    "sector_performance": "avg_return_pct",
    "extreme_moves": "z_score",
    "consistent_performers": "daily_return_pct",
    "overbought_tickers": "rsi",
    "oversold_tickers": "rsi",
}


@dataclass(frozen=True)
class Dashboard:
    """The output ``tables`` by name. If ``notice`` is set, the ranked reports are empty."""

    tables: dict[str, DataFrame]
    notice: str | None

    def report_lines(self) -> DataFrame:
        """Union all ranked reports into one table, with each row's ranking metric as ``value``."""
        report_dfs = [
            self.tables[name].withColumns(
                {"report": F.lit(name), "value": F.col(metric)}
            )
            for name, metric in RANKING_METRICS.items()
        ]
        return reduce(DataFrame.union, [df.to(REPORT_ROW_SCHEMA) for df in report_dfs])


def refresh_dashboard(
    spark: SparkSession,
    settings: Settings,
    ticker: str = dashboard.ALL,
    sector: str = dashboard.ALL,
    rows: int = dashboard.DEFAULT_ROWS,
) -> Dashboard:
    """Write all dashboard tables for the given filters.

    Gold is scanned three times: for per-ticker totals, for flagged bars, and for the latest date's
    rows. The last scan reads only the latest period.
    """
    if rows not in ROW_LIMITS:
        raise ValueError(
            f"the row limit must be {ROW_LIMITS[0]} to {ROW_LIMITS[-1]}, got {rows}"
        )
    layer = gold_layer(spark, settings)
    gold = layer.read()
    with scratch_scope(spark):
        ticker_totals = materialise(
            dashboard.TickerTotals.of(gold).rows, "ticker-totals"
        )
        totals = dashboard.TickerTotals(
            dashboard.filter_gold(ticker_totals, ticker, sector)
        )
        latest_date, notice = (
            totals.rows.agg(F.max("max_date")).toArrow()[0][0].as_py(),
            None,
        )
        if latest_date is None:
            notice = f"Gold has no rows for ticker {ticker!r} and sector {sector!r}."
            log.warning(notice)
            # Overwrite the previous reports with empty ones without rescanning gold.
            filtered_gold = latest_bars = gold.limit(0)
        else:
            filtered_gold = dashboard.filter_gold(gold, ticker, sector)
            latest_period_df = layer.read([layer.layout.period_of(latest_date)])
            latest_date_df = latest_period_df.filter(
                F.col("date") == F.lit(latest_date)
            )
            latest_bars = materialise(
                dashboard.filter_gold(latest_date_df, ticker, sector), "latest-bars"
            )
        reports = {
            "filter_choices": partial(dashboard.filter_choices, ticker_totals),
            "market_overview": totals.overview,
            "top_volatile_tickers": partial(totals.most_volatile, rows),
            "sector_performance": totals.sector_performance,
            "extreme_moves": partial(
                dashboard.extreme_moves, filtered_gold, dashboard.MOVES_PER_ROW * rows
            ),
            "consistent_performers": partial(
                dashboard.consistent_performers, latest_bars, rows
            ),
            "overbought_tickers": partial(dashboard.overbought, latest_bars, rows),
            "oversold_tickers": partial(dashboard.oversold, latest_bars, rows),
        }
        return Dashboard(
            write_reports(spark, reports, join_path(settings.jobs_path, "dashboard")),
            notice,
        )


def summarise_gold(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Write the four gold summary tables, three of which share one aggregation."""
    gold = gold_layer(spark, settings).read().select(*summaries.SUMMARY_COLUMNS)
    with scratch_scope(spark):
        totals = materialise(
            summaries.aggregate_return_totals(gold, "ticker", "sector", "anomaly_flag"),
            "totals",
        )
        reports = {
            "sector_summary": partial(summaries.sector_summary, totals),
            "top_tickers_by_mean_return": partial(summaries.best_tickers, totals),
            "anomaly_flag_counts": partial(summaries.flag_counts, totals),
            "top_zscore_bars": partial(summaries.highest_z_scores, gold),
        }
        return write_reports(spark, reports, join_path(settings.jobs_path, "summary"))


def write_close_totals(
    spark: SparkSession, settings: Settings, source: str | None = None
) -> DataFrame:
    """Write each ticker's sum of closes over all bronze rows as an ingestion checksum."""
    closes = read_bronze(spark, source or settings.bronze_path, ["ticker", "close"])
    close_sums = (
        closes.filter(F.col("ticker").isNotNull() & F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(F.sum("close").alias("sum_close"))
    )
    sector_map = read_sector_map(spark, settings)
    totals = save(
        with_sector(close_sums, sector_map),
        join_path(settings.jobs_path, "close_totals"),
    )
    log.info("close totals of %d tickers, such as %s", totals.count(), totals.take(5))
    return totals


def write_revision_report(
    spark: SparkSession, settings: Settings, old_path: str
) -> DataFrame:
    """Write the diff between the gold snapshot at ``old_path`` and the configured gold layer."""
    new_gold = gold_layer(spark, settings)
    old_gold = Layer(spark, old_path, new_gold.schema)
    return save(
        diff_gold_snapshots(old_gold.read(), new_gold.read()),
        join_path(settings.jobs_path, "revisions"),
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Write reports under ``output_dir`` concurrently, as each ends in a low-parallelism stage."""

    def write_report(name: str, caller_context: contextvars.Context) -> DataFrame:
        return save(caller_context.run(reports[name]), join_path(output_dir, name))

    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_report),
                name,
                contextvars.copy_context(),
            )
            for name in reports
        }
    return {name: future.result() for name, future in futures.items()}
