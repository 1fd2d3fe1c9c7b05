"""Deduplicate trades across micro-batches, with no lateness limit or growing in-memory state."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.clock import utc_date
from barwright.operators.ticks import is_trade
from barwright.sources.folders import Folder, join_path
from barwright.sources.scratch import staged


@contextlib.contextmanager
def new_trades(batch: DataFrame, batch_id: int, seen_path: str) -> Iterator[DataFrame]:
    """Yield the valid trades in ``batch`` not seen in earlier batches. Retries yield the same rows.

    Trade IDs are appended to a table partitioned by trade day. A duplicate has the same timestamp
    as its original, so a batch reads only the partitions for its own days, and its cost does not
    grow with the history.
    """
    spark = batch.sparkSession
    day = F.unix_date(utc_date("traded_at")).alias("day")
    with contextlib.ExitStack() as stack:
        trades = stack.enter_context(
            staged(batch.filter(is_trade()).distinct(), "trades")
        )
        seen_folder = Folder(spark, seen_path)
        partitions = [
            f"day={epoch_day}"
            for (epoch_day,) in trades.select(day).distinct().collect()
        ]
        if existing_paths := [
            join_path(seen_path, name) for name in partitions if seen_folder.holds(name)
        ]:
            seen_ids = spark.read.schema("tick_id long, batch_id long").parquet(
                *existing_paths
            )
            # Semi-join first so that a small batch is broadcast and stored IDs are not shuffled.
            duplicates = seen_ids.filter(F.col("batch_id") < batch_id).join(
                trades, "tick_id", "left_semi"
            )
            deduplicated = trades.join(duplicates, "tick_id", "left_anti")
            trades = stack.enter_context(staged(deduplicated, "new-trades"))
        new_ids = trades.select(
            "tick_id", F.lit(batch_id).cast("long").alias("batch_id"), day
        )
        new_ids.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(seen_path)
        yield trades
