"""Build the medallion layers: bronze (raw), silver (cleaned) and gold (with indicators)."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.config import Settings
from barwright.functions.clock import utc_date
from barwright.operators.cleaning import get_latest_bars, with_sector
from barwright.operators.indicators import LOOKBACK, with_indicators
from barwright.operators.long_series import SlicedSeries
from barwright.operators.partitioning import (
    repartition_by_bucket,
    bucketed_ticker_window,
)
from barwright.sources import downloads
from barwright.sources.bronze import bar_versions, read_bronze, write_bronze
from barwright.sources.folders import Folder, join_path
from barwright.sources.layer import Layer
from barwright.sources.scratch import scratch_scope
from barwright.sources.tables import read_table, create_sector_map, table_path

log = logging.getLogger(__name__)


def silver_layer(spark: SparkSession, settings: Settings) -> Layer:
    """Return the silver layer, including its lineage columns."""
    return _bar_layer(spark, settings, settings.silver_path, schemas.STORED_SILVER)


def gold_layer(spark: SparkSession, settings: Settings) -> Layer:
    """Return the gold layer."""
    return _bar_layer(spark, settings, settings.gold_path, schemas.GOLD)


def _bar_layer(
    spark: SparkSession, settings: Settings, path: str, daily_schema: StructType
) -> Layer:
    schema = (
        schemas.with_timestamp_date(daily_schema)
        if settings.is_intraday
        else daily_schema
    )
    return Layer(spark, path, schema, settings.layout)


def read_sector_map(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the sector map from the settings, falling back to the ``sector_map`` table."""
    if settings.sectors:
        return create_sector_map(spark, settings.sectors)
    return read_table(spark, settings.data_dir, "sector_map")


def read_silver(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the silver bars with their sectors."""
    return silver_layer(spark, settings).read().select(schemas.SILVER.names)


def read_bronze_bars(
    spark: SparkSession, settings: Settings, source: str | None = None
) -> DataFrame:
    """Read the latest version of each bar from bronze, or from the bronze table at ``source``."""
    bronze = read_bronze(
        spark, source or settings.bronze_path, intraday=settings.is_intraday
    )
    return get_latest_bars(
        bar_versions(bronze, settings.is_intraday), "version", settings.keep_nan
    )


def build_bronze(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write raw quotes for the configured dates and tickers to bronze and return the layer."""
    path = settings.download_path or table_path(settings.data_dir, "download_frames")
    if settings.download_form == "column_groups":
        frames = downloads.read_wide_frames(spark, path)
        unpack = downloads.unpack_column_groups
    else:
        frames = spark.read.schema(schemas.TABLES["download_frames"]).parquet(path)
        unpack = downloads.unpack_downloads
    quotes = unpack(
        downloads.within_dates(frames, settings.start_date, settings.end_date)
    )
    if settings.tickers:
        quotes = quotes.filter(F.col("ticker").isin(settings.tickers))
    return write_bronze(quotes, settings.bronze_path)


def build_silver(
    spark: SparkSession, settings: Settings, source: str | None = None
) -> DataFrame:
    """Write one complete bar per ticker and date, with its sector, and return the layer."""
    silver = with_sector(
        read_bronze_bars(spark, settings, source), read_sector_map(spark, settings)
    )
    layer = silver_layer(spark, settings)
    layer.write(silver.to(layer.schema))
    return read_silver(spark, settings)


def write_gold(
    gold: Layer, bars: DataFrame, sector_map: DataFrame | None = None
) -> Layer:
    """Overwrite gold with daily ``bars`` and all indicators.

    ``sector_map`` is required if the bars have no sector column.
    """

    def enrich_bars(bars: DataFrame, num_partitions: int) -> DataFrame:
        df = with_indicators(
            repartition_by_bucket(bars, num_partitions), series=bucketed_ticker_window()
        )
        return df if sector_map is None else with_sector(df, sector_map, num_partitions)

    return gold.write(bars, enrich_bars)


def build_gold(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compute all indicators from silver, write the result to gold and return the layer.

    A ticker's daily bar count is bounded by the calendar. Intraday series are much longer, so they
    are processed in slices.
    """
    silver = read_silver(spark, settings)
    layer = gold_layer(spark, settings)
    if not settings.is_intraday:
        return write_gold(layer, silver).read()
    with scratch_scope(spark):
        gold = SlicedSeries(silver, ["ticker"], ["date"]).over_trailing_rows(
            LOOKBACK, lambda bars, window: with_indicators(bars, series=window)
        )
        return layer.write(gold).read()


LAYER_BUILDERS: dict[str, Callable[[SparkSession, Settings], DataFrame]] = {
    "bronze": build_bronze,
    "silver": build_silver,
    "gold": build_gold,
}


def build_layers(
    spark: SparkSession,
    settings: Settings,
    resume: bool = False,
    stop_after: str = "gold",
) -> list[str]:
    """Build the layers in order and return the names of those built. A failure aborts the job.

    Progress is saved before and after each layer. With ``resume``, layers already completed with
    the same settings are skipped, and the build restarts from the first incomplete layer.
    """
    progress_log = Folder(spark, join_path(settings.jobs_path, "progress"))
    run_config = {
        name: str(value) for name, value in vars(settings).items() if name != "spark"
    }
    last_run = progress_log.latest_note()[1]
    skippable = (
        last_run["complete"]
        if resume and last_run and last_run["settings"] == run_config
        else []
    )
    completed, built = [], []

    def save_progress() -> None:
        progress_log.add_note(
            progress_log.latest_note()[0] + 1,
            {"settings": run_config, "complete": completed},
        )

    for name in list(LAYER_BUILDERS)[: list(LAYER_BUILDERS).index(stop_after) + 1]:
        folder = Folder(spark, getattr(settings, f"{name}_path"))
        if not built and name in skippable and folder.is_complete():
            log.info("%s is complete already", name)
            completed.append(name)
            continue
        save_progress()
        LAYER_BUILDERS[name](spark, settings)
        completed.append(name)
        built.append(name)
        log.info("%s is built", name)
    if built:
        save_progress()
    return built


def summarise_layers_by_year(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return summary counts for all three layers for each year that has bronze rows."""
    year = F.year(utc_date("date") if settings.is_intraday else "date").alias("year")
    bronze = bar_versions(
        read_bronze(spark, settings.bronze_path), settings.is_intraday
    )
    silver_counts = (
        read_silver(spark, settings)
        .groupBy(year)
        .agg(F.count("*").alias("silver_rows"))
    )
    gold_counts = (
        gold_layer(spark, settings)
        .read()
        .groupBy(year)
        .agg(
            F.count("*").alias("gold_rows"),
            F.count_distinct("ticker").alias("tickers"),
            F.count("daily_return").alias("return_rows"),
            F.count_if(F.col("anomaly_flag") != "NORMAL").alias("anomaly_rows"),
        )
    )
    bronze_counts = bronze.groupBy(year).agg(F.count("*").alias("bronze_rows"))
    counts = bronze_counts.join(silver_counts, "year", "left").join(
        gold_counts, "year", "left"
    )
    return counts.fillna(0, counts.drop("year").columns)
