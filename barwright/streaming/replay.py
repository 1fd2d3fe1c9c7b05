"""Replay a stored input table through a streaming job, for backfills or testing."""

import math

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.partitioning import choose_partition_count
from barwright.sources.folders import Folder, join_path, get_input_bytes
from barwright.sources.scratch import overwriter, new_scratch_path
from barwright.sources.tables import read_table, table_path
from barwright.streaming.runner import StreamJob, read_folder_stream

FILES_PER_BATCH = 4


class Replay:
    """Expose an input table as a ``stream`` of at least ``min_batches`` size-limited micro-batches.

    ``size`` is the input size in bytes. ``work_dir`` contains the job's ``table_path`` and
    checkpoint, and defaults to a new scratch directory. Pass the same directory again to resume an
    interrupted replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        work_dir: str | None = None,
        min_batches: int = 3,
    ):
        self.work_dir = work_dir or new_scratch_path(spark, "replay")
        self.table_path = join_path(self.work_dir, "table")
        self._rows = read_table(spark, data_dir, table_name)

        # Read the table in place if it has enough files; otherwise split it into more files first.
        source_dir = table_path(data_dir, table_name)
        if len(self._rows.inputFiles()) < min_batches:
            source_dir = join_path(self.work_dir, "arrivals")
            self._cut_into_files(source_dir, min_batches * FILES_PER_BATCH)
        self.size = get_input_bytes(
            spark.read.schema(self._rows.schema).parquet(source_dir)
        )
        self.stream = read_folder_stream(
            spark, source_dir, table_name, (self.size - 1) // max(min_batches - 1, 1)
        )

    def run(self, job: StreamJob) -> DataFrame:
        """Run ``job`` until ``stream`` is fully consumed and return its target table."""
        return job.catch_up(
            join_path(self.work_dir, "checkpoint"), choose_partition_count(self._rows)
        )

    def _cut_into_files(self, path: str, num_files: int) -> None:
        if not Folder(self._rows.sparkSession, path).is_complete():
            rows_per_file = math.ceil(self._rows.count() / num_files)
            overwriter(self._rows).option("maxRecordsPerFile", rows_per_file).parquet(
                path
            )
