"""Readers for the input tables, always with an explicit schema."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import TABLES
from barwright.sources.folders import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` using its schema from ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def create_sector_map(spark: SparkSession, sectors: Mapping[str, str]) -> DataFrame:
    """Create a ``sector_map`` DataFrame from a manually maintained ticker-to-sector mapping."""
    # Spark has size statistics for a DataFrame created from Arrow, so it can auto-broadcast it.
    arrow_table = pa.table({"ticker": list(sectors), "sector": list(sectors.values())})
    return spark.createDataFrame(arrow_table, TABLES["sector_map"])
