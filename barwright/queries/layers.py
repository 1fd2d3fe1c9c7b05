"""Queries that build, validate and maintain the medallion layers and return each job's output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwright.config import Settings
from barwright.operators import quality, sessions
from barwright.operators.cleaning import get_first_delivered_bars
from barwright.plans import intake, layers, maintenance, reporting, sector_history
from barwright.queries import inputs
from barwright.sources.scratch import new_scratch_path
from barwright.sources.tables import read_table, table_path


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2015-2024 multi-ticker downloads into the bronze layer in long format."""
    return layers.build_bronze(
        spark, inputs.create_scratch_settings(spark, data_dir)
    ).drop("position")


def bronze_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the per-ticker CSV exports into bronze, quarantining invalid files and lines."""
    files_df = read_table(spark, data_dir, "price_files")
    output_paths = new_scratch_path(spark, "bronze"), new_scratch_path(
        spark, "quarantine"
    )
    return intake.ingest_price_files(files_df, *output_paths).bronze


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer with one complete bar per ticker and date, enriched with sector."""
    return _build_silver_from_daily_bars(
        spark, inputs.create_scratch_settings(spark, data_dir)
    )


def silver_clean_keep_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer, dropping nulls but keeping NaN prices."""
    return _build_silver_from_daily_bars(
        spark, inputs.create_scratch_settings(spark, data_dir, keep_nan=True)
    )


def silver_consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate downloads, landed bars and exports into silver, recording each bar's source."""
    return intake.consolidate_silver(
        spark, inputs.create_scratch_settings(spark, data_dir)
    )


def gold_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then derive the gold layer with all indicators and anomaly flags."""
    settings = inputs.create_scratch_settings(spark, data_dir)
    _build_silver_from_daily_bars(spark, settings)
    return layers.build_gold(spark, settings)


def layers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold stages on the raw downloads and return the gold layer."""
    settings = inputs.create_scratch_settings(spark, data_dir)
    layers.build_layers(spark, settings)
    return layers.gold_layer(spark, settings).read()


def layers_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after silver, resume it, and return yearly counts for the layers."""
    settings = inputs.create_scratch_settings(spark, data_dir)
    layers.build_layers(spark, settings, stop_after="silver")
    layers.build_layers(spark, settings, resume=True)
    return layers.summarise_layers_by_year(spark, settings)


def ticker_close_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the close prices of all raw rows per ticker, join the sector and write the result."""
    settings = inputs.create_scratch_settings(spark, data_dir)
    return reporting.write_close_totals(
        spark, settings, table_path(data_dir, "daily_bars")
    )


def bar_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw bars that fail validation and return them with their failure reasons."""
    validation_result = intake.validate_bars(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "trading_calendar"),
        new_scratch_path(spark, "passed"),
        new_scratch_path(spark, "quarantine"),
    )
    return validation_result.quarantined.select("bar_id", "ticker", "date", "reasons")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per ticker, including dropped rows."""
    return quality.reconcile_row_counts(read_table(spark, data_dir, "daily_bars"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more bars with an unchanged close, which distort the indicators."""
    return quality.find_stale_runs(inputs.read_bars_by_ticker(spark, data_dir))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then merge in the inserts, updates and deletes from ``bar_updates``."""
    settings = inputs.create_scratch_settings(spark, data_dir)
    _build_silver_from_daily_bars(spark, settings)
    maintenance.update_layers(
        read_table(spark, data_dir, "bar_updates"), settings, ["silver"]
    )
    return layers.silver_layer(spark, settings).read().drop("source", "source_id")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then refresh it incrementally from ``bar_updates``."""
    settings = inputs.prepare_scratch_gold(spark, data_dir)
    maintenance.update_layers(
        read_table(spark, data_dir, "bar_updates"), settings, ["gold"]
    )
    return layers.gold_layer(spark, settings).read()


def gold_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold with and without ``bar_updates`` and return the diff between the versions."""
    old_settings, new_settings = (
        inputs.prepare_scratch_gold(spark, data_dir) for _ in range(2)
    )
    maintenance.update_layers(
        read_table(spark, data_dir, "bar_updates"), new_settings, ["gold"]
    )
    return reporting.write_revision_report(spark, new_settings, old_settings.gold_path)


def gold_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2024, 7, 1),
    last: dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """Build gold from the originally delivered bars, then backfill a range from restated bars."""
    sector_map = inputs.sector_map(spark, data_dir)
    original_bars_df = get_first_delivered_bars(
        read_table(spark, data_dir, "daily_bars")
    )
    gold_layer = layers.gold_layer(
        spark, inputs.create_scratch_settings(spark, data_dir)
    )
    layers.write_gold(gold_layer, original_bars_df, sector_map)
    maintenance.backfill_gold(
        gold_layer, inputs.read_latest_bars(spark, data_dir), sector_map, first, last
    )
    return gold_layer.read()


def sector_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a history table from the sector map and merge sector changes into it."""
    history_table = sector_history.initialise_history(
        inputs.sector_map(spark, data_dir), new_scratch_path(spark, "sector-history")
    )
    sector_history.merge_sector_changes(
        history_table, read_table(spark, data_dir, "sector_changes")
    )
    return sector_history.read_periods(history_table)


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's ranges of missing trading sessions so they can be downloaded again."""
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return sessions.find_missing_sessions(
        inputs.read_bars_by_ticker(spark, data_dir), calendar_df
    )


def calendar_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to the trading calendar and forward-fill missing close prices."""
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return sessions.forward_fill(
        inputs.read_bars_by_ticker(spark, data_dir), calendar_df
    )


def _build_silver_from_daily_bars(spark: SparkSession, settings: Settings) -> DataFrame:
    return layers.build_silver(
        spark, settings, table_path(settings.data_dir, "daily_bars")
    )
