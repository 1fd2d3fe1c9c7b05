"""Clean and deduplicate raw data into one complete bar per ticker and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.clock import utc_date
from barwright.operators.partitioning import PARTITION_KEY_COLUMN, repartition_by_bucket
from barwright.schemas import BAR, BAR_KEY, BAR_VALUES, PRICES


def is_complete(keep_nan: bool = False) -> Column:
    """Return a predicate matching bars with no nulls and, unless ``keep_nan`` is set, no NaNs."""
    conditions = [f"{name} IS NOT NULL" for name in BAR.names]
    if not keep_nan:
        conditions += [f"NOT isnan({name})" for name in BAR_VALUES]
    return F.expr(" AND ".join(conditions))


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key; tied rows must be identical.

    Uses an aggregate instead of a ranking window: with map-side partial aggregation, a skewed key
    shuffles only one row per task, and unused columns are pruned.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, version_col)]
    return df.groupBy(*key_cols).agg(
        *[
            F.expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`")
            for name in value_cols
        ],
        F.max(version_col).alias(version_col),
    )


def get_latest_bars(
    bronze: DataFrame, version_col: str = "bar_id", keep_nan: bool = False
) -> DataFrame:
    """Return the latest complete version of each bar.

    Incomplete rows are dropped first, so an invalid restatement never replaces a valid bar.
    Integers cannot be NaN, so with ``keep_nan`` a bar with NaN volume is kept with a null volume.
    """
    complete_bars = bronze.filter(is_complete(keep_nan)).select(*BAR.names, version_col)
    bars = get_latest_records(complete_bars, BAR_KEY, version_col).drop(version_col)
    return bars.withColumn("volume", F.col("volume").try_cast("long"))


def consolidate_bars(
    downloaded: DataFrame, landed: DataFrame, exported: DataFrame
) -> DataFrame:
    """Merge the three bronze sources into one complete bar per ticker and date, with lineage.

    ``source`` precedence is ``download``, then ``landed``, then ``file``. Within a source, ties are
    broken by highest ``source_id``, then latest timestamp, then last position in the list or file.
    """

    def to_versioned_bars(
        df: DataFrame, priority: int, source: str, id_col: str, *tiebreakers: Column
    ) -> DataFrame:
        version_parts = (F.lit(priority), F.col(id_col), *tiebreakers)
        return df.filter(is_complete()).select(
            *BAR_KEY,
            *PRICES,
            F.col("volume").try_cast("long").alias("volume"),
            F.lit(source).alias("source"),
            F.col(id_col).alias("source_id"),
            F.array(*[part.cast("long") for part in version_parts]).alias("version"),
        )

    dated_downloads = downloaded.withColumns(
        {"instant": F.unix_micros("date"), "date": utc_date("date")}
    )
    candidates = (
        to_versioned_bars(
            dated_downloads,
            3,
            "download",
            "download_id",
            F.col("instant"),
            F.col("position"),
        )
        .union(to_versioned_bars(landed, 2, "landed", "bar_id"))
        .union(to_versioned_bars(exported, 1, "file", "file_id", F.col("line_no")))
    )
    return get_latest_records(candidates, BAR_KEY, "version").drop("version")


def get_first_delivered_bars(bronze: DataFrame) -> DataFrame:
    """Return the earliest complete version of each bar, before any restatement."""
    return get_latest_bars(bronze.withColumn("age", F.bitwise_not("bar_id")), "age")


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per bar: either a withdrawal or a complete replacement."""
    valid_updates = updates.dropna(subset=list(BAR_KEY)).filter(
        F.col("withdrawn") | is_complete()
    )
    return get_latest_records(
        valid_updates.select(*BAR_KEY, *BAR_VALUES, "withdrawn", "update_id"),
        BAR_KEY,
        "update_id",
    )


def with_sector(
    df: DataFrame, sector_map: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``sector``, null for unmapped tickers.

    The map grows with the market, so there is no broadcast hint: Spark broadcasts it below the
    session threshold and otherwise shuffles by ticker. Call this after deduplication or aggregation
    has removed ticker skew. If ``df`` is already partitioned by bucket, pass its ``num_partitions``
    to preserve that partitioning.
    """
    if num_partitions:
        return df.join(
            repartition_by_bucket(sector_map, num_partitions),
            [PARTITION_KEY_COLUMN, "ticker"],
            "left",
        )
    return df.join(sector_map, "ticker", "left")
