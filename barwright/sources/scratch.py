"""Materialise intermediate results on shared storage so that they survive executor loss."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barwright.sources.folders import Folder, join_path

_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, inside the current ``scratch_scope`` if any."""
    return join_path(
        _scope.get() or _get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}"
    )


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir`` that outlives any scope, for a restart to find."""
    return join_path(_get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory allocated in this run by ``new_scratch_path`` or ``new_persistent_path``."""
    parent, name = folder.rsplit("/", 1)
    Folder(spark, parent).remove(name)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Intended for jobs that save their own output."""
    scope_path = new_scratch_path(spark, "job")
    reset_token = _scope.set(scope_path)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        delete_scratch_folder(spark, scope_path)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation.

    Besides truncating the lineage, this gives downstream steps column pruning, a cheap ``count``
    and accurate size statistics for join strategy selection.
    """
    return save(rows, new_scratch_path(rows.sparkSession, label))


@contextlib.contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the table on exit so micro-batches do not leak files."""
    staging_path = new_scratch_path(rows.sparkSession, label)
    try:
        yield save(rows, staging_path)
    finally:
        delete_scratch_folder(rows.sparkSession, staging_path)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and read the result back."""
    overwriter(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwriter(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole directory and writes a ``_SUCCESS`` marker."""
    # Disable dictionary encoding for doubles: Parquet nearly always falls back to plain encoding.
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(
            **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols}
        )
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``rows``, preserving ordering and partitioning."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))
    return rows.checkpoint()


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="barwright-")
