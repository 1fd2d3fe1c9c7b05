"""Read directories as file streams and run jobs that merge each micro-batch into a table."""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barwright.schemas import TABLES
from barwright.session import overridden

# Maximum input bytes per core in one micro-batch, regardless of the backlog size.
BATCH_BYTES_PER_CORE = 128 * 2**20

# A query copies the session config at startup, so overrides are applied only while it starts.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its ``writer`` and a ``read`` function for its target table.

    Restarting with the same checkpoint directory resumes where the job stopped. An interrupted
    micro-batch is retried, and the writer merges it idempotently so it is applied exactly once.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, checkpoint_path: str, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the job without blocking, using a trigger such as ``processingTime="10 seconds"``.

        ``partitions`` overrides the session's shuffle partitions.
        """
        overrides = (
            {}
            if partitions is None
            else {"spark.sql.shuffle.partitions": str(partitions)}
        )
        with _START_LOCK, overridden(self.spark, overrides):
            writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
            return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(
        self, checkpoint_path: str, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop the query and return the target table."""
        query = self.start(checkpoint_path, partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: float = math.inf
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with the schema of ``table``.

    ``batch_bytes`` lowers the micro-batch size limit; a batch always includes at least one file.
    """
    max_bytes = min(
        batch_bytes, BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(TABLES[table]).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max(max_bytes, 1)).parquet(str(folder))
