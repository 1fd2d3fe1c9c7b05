"""Shared inputs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from barwright.config import Settings
from barwright.operators import indicators
from barwright.operators.cleaning import get_latest_bars, with_sector
from barwright.operators.partitioning import repartition_for_compute
from barwright.plans.layers import gold_layer, write_gold
from barwright.sources.scratch import new_scratch_path
from barwright.sources.tables import read_table


def read_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest complete version of each bar in ``daily_bars``."""
    return get_latest_bars(read_table(spark, data_dir, "daily_bars"))


def read_bars_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest bars, repartitioned by ticker for window functions."""
    return repartition_for_compute(read_latest_bars(spark, data_dir), "ticker")


def load_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars with returns based on the unadjusted close."""
    return indicators.with_returns(read_bars_by_ticker(spark, data_dir))


def load_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars with returns based on the close adjusted for splits and dividends."""
    return indicators.with_total_returns(read_bars_by_ticker(spark, data_dir))


def sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticker-to-sector lookup table."""
    return read_table(spark, data_dir, "sector_map")


def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmaterialised gold rows without sectors; Spark prunes unused indicators."""
    return indicators.with_indicators(read_bars_by_ticker(spark, data_dir))


def compute_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sectors to the result of ``load_indicators``."""
    return with_sector(load_indicators(spark, data_dir), sector_map(spark, data_dir))


def create_scratch_settings(spark: SparkSession, data_dir: str, **options) -> Settings:
    """Create settings that store all layers in a new scratch directory."""
    return Settings.under(new_scratch_path(spark, "layers"), data_dir, **options)


def prepare_scratch_gold(spark: SparkSession, data_dir: str) -> Settings:
    """Write a scratch gold layer from ``daily_bars`` and return its settings."""
    settings = create_scratch_settings(spark, data_dir)
    write_gold(
        gold_layer(spark, settings),
        read_latest_bars(spark, data_dir),
        sector_map(spark, data_dir),
    )
    return settings
