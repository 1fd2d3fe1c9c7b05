"""Helpers for sizing partitions and repartitioning DataFrames."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.sources.folders import get_input_bytes

ROWS_PER_PARTITION = 500_000

# Target Parquet bytes per sort task. The data is about ten times larger in memory.
TASK_BYTES = 16 * 2**20
SMALLEST_TASK_BYTES = 2**20

# Column in which ``repartition_by_bucket`` stores each row's partition ID.
PARTITION_KEY_COLUMN = "_share"

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
PARTITION_ID_STRIDE = 2**33


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, without a shuffle."""
    return F.monotonically_increasing_id() % PARTITION_ID_STRIDE


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a CPU-intensive step.

    Adaptive query execution (AQE) coalesces partitions by size, which would leave cores idle during
    rolling windows. A partition count near the core count is therefore pinned; a much larger one is
    left to AQE. Large inputs get one partition per ``TASK_BYTES`` to keep task size bounded.
    Downstream windows, joins and aggregations on the same keys reuse this shuffle.
    """
    configured = get_shuffle_partitions(rows)
    required = math.ceil(get_input_bytes(rows) / TASK_BYTES)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if configured <= 2 * cores:
        return rows.repartition(max(configured, required), *keys)
    return (
        rows.repartition(required, *keys)
        if required > cores
        else rows.repartition(*keys)
    )


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Return a task count for ``size`` Parquet bytes that bounds task size and uses the cores."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, size // SMALLEST_TASK_BYTES
    )
    return max(1, useful_parallelism, math.ceil(size / TASK_BYTES))


def repartition_by_bucket(
    rows: DataFrame, num_partitions: int, key: Column | str = "ticker"
) -> DataFrame:
    """Repartition using the same hash that assigns tickers to a layer's buckets.

    If ``num_partitions`` is a multiple of the bucket count, each partition holds tickers from one
    bucket and can be written without another shuffle. Windows and joins reuse this shuffle if their
    keys include ``PARTITION_KEY_COLUMN``.
    """
    partition_id = F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
    return rows.withColumn(PARTITION_KEY_COLUMN, partition_id).repartitionById(
        num_partitions, PARTITION_KEY_COLUMN
    )


def bucketed_ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date, for use after ``repartition_by_bucket``."""
    return Window.partitionBy(PARTITION_KEY_COLUMN, "ticker").orderBy("date")


def copartition(
    left: DataFrame, right: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Co-partition two stored tables on the join ``keys`` so each partition sorts in memory."""
    num_partitions = math.ceil(
        max(get_input_bytes(left), get_input_bytes(right)) / TASK_BYTES
    )
    if num_partitions <= left.sparkSession.sparkContext.defaultParallelism:
        return left, right
    return left.repartition(num_partitions, *keys), right.repartition(
        num_partitions, *keys
    )


def choose_partition_count(stored_table: DataFrame) -> int:
    """Return the shuffle partition count, reduced as far as the core count for a small table."""
    configured = get_shuffle_partitions(stored_table)
    cores = stored_table.sparkSession.sparkContext.defaultParallelism
    if configured <= cores:
        return configured
    return min(configured, max(cores, stored_table.count() // ROWS_PER_PARTITION))
