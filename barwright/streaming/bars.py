"""Streaming jobs that build the silver and gold tables from bronze rows.

A bar may be restated years later, so late rows are never dropped. The only state is the target
table, which stores each bar's ``bar_id``. Reprocessing a micro-batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators.cleaning import is_complete, get_latest_records, with_sector
from barwright.plans.maintenance import apply_bar_changes
from barwright.sources.layer import Layer, Layout
from barwright.streaming.runner import StreamJob

STREAMING_SILVER_SCHEMA = schemas.fields(schemas.SILVER, bar_id=schemas.LONG)
STREAMING_GOLD_SCHEMA = schemas.fields(schemas.GOLD, bar_id=schemas.LONG)


def silver_job(
    bronze: DataFrame, sector_map: DataFrame, path: str, layout: Layout = Layout()
) -> StreamJob:
    """Upsert the latest complete version of each bar, with its sector, into silver at ``path``."""
    spark = bronze.sparkSession
    silver = Layer(spark, path, STREAMING_SILVER_SCHEMA, layout).create_if_missing()

    def process_batch(batch: DataFrame, _: int) -> None:
        silver.upsert(
            _get_latest_bars(batch, sector_map), schemas.BAR_KEY, version="bar_id"
        )

    return StreamJob(spark, bronze.writeStream.foreachBatch(process_batch), silver.read)


def gold_job(
    bronze: DataFrame, sector_map: DataFrame, path: str, layout: Layout = Layout()
) -> StreamJob:
    """Update the gold table at ``path`` on every micro-batch, handling late and restated bars."""
    spark = bronze.sparkSession
    gold = Layer(spark, path, STREAMING_GOLD_SCHEMA, layout).create_if_missing()

    def process_batch(batch: DataFrame, _: int) -> None:
        updates = _get_latest_bars(batch, sector_map).withColumn(
            "withdrawn", F.lit(False)
        )
        apply_bar_changes(gold, updates, version="bar_id")

    return StreamJob(spark, bronze.writeStream.foreachBatch(process_batch), gold.read)


def _get_latest_bars(batch: DataFrame, sector_map: DataFrame) -> DataFrame:
    return with_sector(
        get_latest_records(batch.filter(is_complete()), schemas.BAR_KEY, "bar_id"),
        sector_map,
    )
