"""A partitioned Parquet table that supports full rebuilds and merges.

A merge first stages the new rows for the affected partitions in a scratch table, so a failure
during staging leaves the table unchanged. It then records the pending merge in the table metadata
and overwrites only those partitions. If the overwrite is interrupted, the next writer replays it.
The table directory contains only current Parquet files, so any Parquet reader can read it.

Large partitions are written only once: they are staged in their final layout, Spark truncates each
target partition, and the staged files are moved into it.
"""

import dataclasses
import datetime as dt
import math
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from barwright.functions.clock import utc_date
from barwright.operators.partitioning import (
    PARTITION_KEY_COLUMN,
    repartition_by_bucket,
    repartition_for_compute,
    estimate_task_count,
)
from barwright.sources.folders import Folder, join_path, get_input_bytes
from barwright.sources.scratch import (
    delete_scratch_folder,
    new_persistent_path,
    overwriter,
    staged,
)

PARTITION_GRANULARITIES = ("year", "month", "day")

# Layouts target this partition size, assuming the period counts of ten years of trading days.
TARGET_PARTITION_BYTES = 64 * 2**20
TYPICAL_PERIOD_COUNTS = {"year": 10, "month": 120, "day": 2_500}
MIN_BUCKETS, MAX_BUCKETS = 4, 1_024

# Below this size per partition, copying all partitions in one job is faster than moving each.
MOVED_CELL_BYTES = 2**20
MAX_CONCURRENT_PARTITIONS = 8

# A merge compacts partitions whose average file size is below this threshold, after allowing
# for MAX_EXTRA_FILES files per partition.
SMALL_FILE_BYTES = 2**19
MAX_EXTRA_FILES = 4


class LayerNotFoundError(FileNotFoundError):
    """Raised when the path does not contain a fully written table."""


@dataclasses.dataclass(frozen=True)
class Layout:
    """Partitioning by calendar ``period`` of the optional ``time`` column and by ticker bucket.

    Each partition is a directory such as ``month=202403/bucket=7``. If ``period`` or ``buckets``
    is None, it is derived from the data size when the table is built.
    """

    time: str | None = "date"
    period: str | None = None
    buckets: int | None = None

    def __post_init__(self):
        if self.period not in (*PARTITION_GRANULARITIES, None):
            raise ValueError(
                f"the period must be one of {PARTITION_GRANULARITIES}, got {self.period!r}"
            )
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"there must be at least one bucket, got {self.buckets}")

    def sized_for(self, size: int) -> "Layout":
        """Return a copy with any unset period or bucket count resolved for ``size`` bytes."""
        num_partitions = size / TARGET_PARTITION_BYTES
        period = self.period or (
            "month" if num_partitions > TYPICAL_PERIOD_COUNTS["month"] else "year"
        )
        num_buckets = math.ceil(
            num_partitions / TYPICAL_PERIOD_COUNTS[period]
            if self.time
            else num_partitions
        )
        return Layout(
            self.time,
            period,
            self.buckets or min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS),
        )

    def columns(self, schema: StructType) -> dict[str, Column]:
        """Return the partition column expressions, keyed by column name."""
        partition_cols = {}
        if self.time:
            is_timestamp = isinstance(schema[self.time].dataType, TimestampType)
            date = utc_date(self.time) if is_timestamp else F.col(self.time)
            partition_cols[self.period] = self._period_number(
                F.year(date), F.month(date), F.day(date)
            )
        if self.buckets > 1 or not self.time:
            partition_cols["bucket"] = F.pmod(F.xxhash64("ticker"), F.lit(self.buckets))
        return partition_cols

    def tasks_for(self, spark: SparkSession, size: int) -> int:
        """Return the task count for ``size`` bytes, rounded up to a multiple of ``buckets``."""
        return self.buckets * math.ceil(estimate_task_count(spark, size) / self.buckets)

    def period_of(self, day: dt.date) -> str:
        """Return the name of the period directory that contains ``day``."""
        return f"{self.period}={self._period_number(day.year, day.month, day.day)}"

    def _period_number(
        self, period_key: Column | int, *date_parts: Column | int
    ) -> Column | int:
        for part in date_parts[: PARTITION_GRANULARITIES.index(self.period)]:
            period_key = period_key * 100 + part
        return period_key


class Layer:
    """A single-writer table at ``path``. Merges preserve the layout of the last full build.

    A DataFrame read from the table is valid until the next merge into its partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._wanted_layout = layout
        self._root = Folder(spark, path)
        self._notes = Folder(spark, join_path(path, "_notes"))
        self._own_note: str | None = None

    @property
    def layout(self) -> Layout:
        """The layout that the table was built with."""
        return Layout(**self._state()[1]["layout"])

    def write(
        self,
        rows: DataFrame,
        enrich: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> "Layer":
        """Overwrite the table with ``rows``, or with ``enrich(rows, num_tasks)`` if provided.

        ``enrich`` must call ``repartition_by_bucket`` with that task count. Any columns it adds
        afterwards are written without being shuffled.
        """
        input_bytes = get_input_bytes(rows)
        layout = self._wanted_layout.sized_for(input_bytes)
        if enrich:
            rows = enrich(rows, layout.tasks_for(self.spark, input_bytes))
        self._writer(rows, layout, arranged=enrich is not None).parquet(self.path)
        if not any("=" in name for name in self._root.names()):
            self._empty("/".join(f"{name}=0" for name in layout.columns(self.schema)))
        self._own_note = self._notes.add_note(1, {"layout": dataclasses.asdict(layout)})
        return self

    def create_if_missing(self) -> "Layer":
        """Create an empty table if the directory is missing or empty."""
        return self if self._root.names() else self.write(self._scan([]))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or periods, such as ``year=2024``."""
        self._require_complete()
        if partitions is None:
            return self._scan([self.path])
        return self._scan(
            [join_path(self.path, p) for p in partitions if self._root.holds(p)]
        )

    def read_histories(self, tickers: DataFrame) -> DataFrame:
        """Read all periods of the buckets that contain any ``ticker`` in ``tickers``."""
        bucket = self.layout.columns(self.schema).get("bucket")
        if bucket is None:
            return self.read()
        bucket_ids = [
            bucket_id for (bucket_id,) in tickers.select(bucket).distinct().collect()
        ]
        return self._scan([self.path], F.col("bucket").isin(bucket_ids))

    def cells_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition paths of ``rows``, bounded by the number of periods and buckets."""
        partition_cols = self.layout.columns(self.schema)
        path_parts = [
            F.concat(F.lit(f"{name}="), value) for name, value in partition_cols.items()
        ]
        partitions_df = rows.select(F.concat_ws("/", *path_parts)).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def cells_between(self, first: dt.date, last: dt.date) -> list[str]:
        """Return all possible partition paths for dates from ``first`` to ``last``, inclusive."""
        layout = self.layout
        days = (first + dt.timedelta(n) for n in range((last - first).days + 1))
        periods = sorted(set(map(layout.period_of, days)))
        if layout.buckets == 1:
            return periods
        return [
            f"{period}/bucket={n}" for period in periods for n in range(layout.buckets)
        ]

    def upsert(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        version: str | None = None,
        delete: Column | None = None,
    ) -> None:
        """Update or insert one row per ``key``, which must determine the row's partition.

        If a ``version`` column is given, a change applies only if its version is higher than the
        existing row's. Changes matching the ``delete`` condition delete the row.
        """

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            is_deleted = (
                F.lit(False) if delete is None else F.coalesce(delete, F.lit(True))
            )
            flagged_df = changes_df.select(
                *existing_df.columns, is_deleted.alias("_gone")
            )
            combined_df = existing_df.unionByName(flagged_df, allowMissingColumns=True)
            num_tasks = self.layout.tasks_for(self.spark, get_input_bytes(combined_df))

            is_existing = F.col("_gone").isNull()
            key_window = Window.partitionBy(PARTITION_KEY_COLUMN, *key)
            if version is None:
                rank = F.rank().over(key_window.orderBy(is_existing))
            else:
                rank = F.row_number().over(
                    key_window.orderBy(F.desc(version), is_existing.desc())
                )
            repartitioned_df = repartition_by_bucket(
                combined_df, num_tasks, "ticker" if "ticker" in key else F.struct(*key)
            )
            return repartitioned_df.withColumn("_place", rank).filter(
                "_place = 1 AND _gone IS NOT TRUE"
            )

        self.merge(changes_df, apply_changes, arranged="ticker" in key)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        token: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``token`` is an idempotency key: the merge is skipped if the previous merge used the same
        token, so a restarted stream can safely replay its last batch.
        """
        with staged(changes_df, "changes") as staged_df:
            partitions = self.cells_of(staged_df)
            self.rewrite(
                partitions,
                lambda existing_df: merge_fn(existing_df, staged_df),
                token,
                arranged,
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``transform(existing_df)``.

        Set ``arranged`` if ``transform`` preserves the input partitioning or repartitions by
        bucket. Large partitions then skip the shuffle until small files require compaction.
        """
        self.finish_merge()
        metadata_version, state = self._state()
        if not partitions or (token is not None and token == state.get("token")):
            return
        staging_path = new_persistent_path(self.spark, "merge")
        staging_dir = Folder(self.spark, staging_path)
        layout = Layout(**state["layout"])
        try:
            existing_df = self.read(partitions)
            updated_df = transform(existing_df).select(self.schema.names)
            is_large = get_input_bytes(updated_df) >= MOVED_CELL_BYTES * len(partitions)
            if is_large and self._root.shares_file_system(staging_dir):
                max_files = (
                    MAX_EXTRA_FILES * len(partitions)
                    + get_input_bytes(existing_df) / SMALL_FILE_BYTES
                )
                skip_shuffle = arranged and len(existing_df.inputFiles()) <= max_files
                self._writer(updated_df, layout, skip_shuffle).parquet(staging_path)
                file_counts = staging_dir.file_counts(
                    depth=len(layout.columns(self.schema))
                )
            else:
                overwriter(updated_df).parquet(staging_path)
                file_counts = None
            staged_partitions = set(
                self.cells_of(self._staged(staging_path))
                if file_counts is None
                else file_counts
            )
            if unexpected_partitions := staged_partitions - set(partitions):
                raise ValueError(
                    f"the new rows leave the rewritten cells: {sorted(unexpected_partitions)}"
                )
        except Exception:
            delete_scratch_folder(self.spark, staging_path)
            raise
        emptied_partitions = [
            p for p in partitions if p not in staged_partitions and self._root.holds(p)
        ]
        pending_merge = {
            "token": token,
            "pending": staging_path,
            "files": file_counts,
            "emptied": emptied_partitions,
        }
        self._note(metadata_version + 1, state | pending_merge)
        self.finish_merge()
        delete_scratch_folder(self.spark, staging_path)

    def finish_merge(self) -> None:
        """Commit the pending merge, if there is one. Only the table's writer may call this."""
        metadata_version, state = self._state()
        if "pending" not in state:
            return
        staging_path = state.pop("pending")
        file_counts = state.pop("files", None)
        if file_counts is None:
            writer = self._writer(self._staged(staging_path), Layout(**state["layout"]))
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        else:
            with ThreadPoolExecutor(MAX_CONCURRENT_PARTITIONS) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(self.spark)(self._move_in),
                        staging_path,
                        *item,
                    )
                    for item in file_counts.items()
                ]
            for future in futures:
                future.result()
        for partition in state.pop("emptied"):
            self._empty(partition)
        self._note(metadata_version + 1, state)

    def _move_in(self, folder: str, partition: str, file_count: int) -> None:
        """Replace a partition with its staged files; resume if fewer than ``file_count`` remain."""
        source = join_path(folder, partition)
        target = join_path(self.path, partition)
        staging_dir = Folder(self.spark, source)
        file_names = [name for name in staging_dir.names() if name.endswith(".parquet")]
        if len(file_names) == file_count:
            self._empty(partition)
            if not staging_dir.move(file_names.pop(), target):
                overwriter(self._staged(source)).parquet(target)
                return
        for name in file_names:
            if not staging_dir.move(name, target):
                raise OSError(f"could not move {join_path(source, name)} to {target}")

    def _staged(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _require_complete(self) -> None:
        if not self._root.is_complete():
            raise LayerNotFoundError(
                f"no complete table at {self.path}; run the job that builds it"
            )

    def _empty(self, partition: str) -> None:
        """Truncate a partition, leaving an empty Parquet file so readers can infer the schema."""
        overwriter(self._scan([])).parquet(join_path(self.path, partition))

    def _state(self) -> tuple[int, dict]:
        self._require_complete()
        metadata_version, state = self._notes.latest_note()
        if state is None and not self.read().isEmpty():
            raise LayerNotFoundError(
                f"{self.path} has no record of its layout; build it again"
            )
        return metadata_version, state or {
            "layout": dataclasses.asdict(self._wanted_layout.sized_for(0))
        }

    def _note(self, metadata_version: int, state: dict) -> None:
        previous_file, self._own_note = self._own_note, self._notes.add_note(
            metadata_version, state
        )
        if previous_file and previous_file < self._own_note:
            self._notes.remove(previous_file)

    def _scan(self, paths: list[str], predicate: Column | str = "true") -> DataFrame:
        if not paths:
            dtypes = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in dtypes.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.filter(predicate).select(self.schema.names)

    def _writer(
        self, rows: DataFrame, layout: Layout, arranged: bool = False
    ) -> DataFrameWriter:
        """Build a partitioned writer, shuffling by the partition columns unless ``arranged``.

        Without the shuffle, each task would write to every partition. The rebalance hint also
        splits large partitions, but would coalesce a small table into a single task.
        """
        partition_cols = layout.columns(self.schema)
        output_df = rows.select(self.schema.names).withColumns(partition_cols)
        if not arranged:
            is_small = get_input_bytes(rows) <= TARGET_PARTITION_BYTES
            output_df = (
                repartition_for_compute(output_df, *partition_cols)
                if is_small
                else output_df.hint("rebalance", *partition_cols)
            )
        return (
            overwriter(output_df)
            .option("compression", "zstd")
            .partitionBy(*partition_cols)
        )
