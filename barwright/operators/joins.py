"""As-of joins and skew-resistant join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.windows import expanding_window
from barwright.operators.partitioning import (
    get_shuffle_partitions,
    repartition_for_compute,
)
from barwright.sources.scratch import materialise

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 200_000

# Maximum in-memory size of a lookup that is broadcast to avoid shuffling a much larger table.
MAX_LOOKUP_BYTES = 64 * 2**20
LOOKUP_ROW_BYTES = 100


def as_of_join(
    rows: DataFrame, events: DataFrame, forward: bool = False, strict: bool = False
) -> DataFrame:
    """Join each row to its ticker's latest event on or before the row's date.

    ``forward`` matches the earliest event on or after the date instead; ``strict`` excludes events
    on the date itself. Unmatched rows get nulls. Both inputs must be unique by ticker and date.
    They are unioned and sorted into one series, so the cost is linear and the result stays
    partitioned by ticker.
    """
    event_columns = [name for name in events.columns if name not in ("ticker", "date")]
    timeline = rows.unionByName(
        events.select("ticker", "date", F.struct(*event_columns).alias("_event")),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_event").isNull()
    window = Window.partitionBy("ticker").orderBy(
        F.desc("date") if forward else F.asc("date"),
        is_left_row.desc() if strict else is_left_row.asc(),
    )
    nearest_event = F.last("_event", ignorenulls=True).over(expanding_window(window))
    matched = repartition_for_compute(timeline, "ticker").withColumn(
        "_match", nearest_event
    )
    return matched.filter(is_left_row).select(*rows.columns, "_match.*")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting on ``salt_by`` to spread each key across tasks.

    A lookup row is replicated only for the salt values that occur with its key, so rare keys add
    little overhead. The join is null-safe. ``how`` is ``inner`` or ``left``.
    """
    join_key = F.struct(*keys).alias("_key")
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows))).alias(
        "_salt"
    )
    salted = rows.select("*", join_key, salt)
    salted_lookup = (
        salted.select("_key", "_salt")
        .distinct()
        .join(lookup.select("*", join_key), "_key")
    )
    return salted.join(salted_lookup.drop(*keys), ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a narrow, materialised ``lookup`` with non-null keys.

    Counts the lookup and broadcasts it if it is small; otherwise falls back to a salted join.
    """
    if lookup.count() > MAX_BROADCAST_ROWS:
        return salted_join(rows, lookup, keys, salt_by, how)
    joined = rows.join(F.broadcast(lookup), list(keys), how)
    return joined.select(
        *rows.columns, *[name for name in lookup.columns if name not in keys]
    )


def broadcast_if_small(
    lookup: DataFrame, tickers: int, extra_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint to a per-ticker lookup of ``tickers`` rows if it fits the size limit."""
    can_broadcast = tickers * LOOKUP_ROW_BYTES + extra_bytes <= MAX_LOOKUP_BYTES
    return F.broadcast(lookup) if can_broadcast else lookup


def with_listed_dates(rows: DataFrame, ticker_dates: DataFrame) -> DataFrame:
    """Add ``_dates``, an array of the ticker's dates in the materialised ``ticker_dates``."""
    ticker_count, date_count = ticker_dates.agg(
        F.count_distinct("ticker"), F.count("*")
    ).first()
    date_arrays = ticker_dates.groupBy("ticker").agg(
        F.collect_list("date").alias("_dates")
    )
    return rows.join(
        broadcast_if_small(date_arrays, ticker_count, 4 * date_count), "ticker", "left"
    )


def join_sector_metrics(
    rows: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-ticker ``rows`` to ``metrics`` keyed by sector, or by sector and day.

    Sector keys can be heavily skewed. Counts the metrics and broadcasts them if the table is small;
    otherwise salts the join by ticker. The join is null-safe.
    """
    metrics = materialise(metrics, "sector-figures")
    if metrics.count() > MAX_BROADCAST_ROWS:
        return salted_join(rows, metrics, keys, "ticker")
    renamed = metrics.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(F.broadcast(renamed), join_conditions).drop(
        *[f"_{key}" for key in keys]
    )
