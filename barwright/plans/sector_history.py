"""Maintain each ticker's sector history as an SCD Type 2 table.

The table retains the latest change per ticker and effective date even if it repeats the previous
sector, because a backdated change can later make it a real transition. Readers see only the
validity periods.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.cleaning import get_latest_records
from barwright.operators.sectors import with_validity_periods
from barwright.schemas import DATE, INT, LONG, STRING, fields
from barwright.sources.layer import Layer, Layout

SECTOR_HISTORY_SCHEMA = fields(
    ticker=STRING,
    version=INT,
    sector=STRING,
    valid_from=DATE,
    valid_to=DATE,
    change_id=LONG,
)


def history_layer(spark: SparkSession, path: str) -> Layer:
    """Return the sector history table at ``path``."""
    return Layer(spark, path, SECTOR_HISTORY_SCHEMA, Layout(time=None))


def initialise_history(sector_map: DataFrame, path: str) -> Layer:
    """Write the sector map as each ticker's initial, open-ended period."""
    initial_periods = sector_map.withColumn("version", F.lit(1)).to(
        SECTOR_HISTORY_SCHEMA
    )
    return history_layer(sector_map.sparkSession, path).write(initial_periods)


def merge_sector_changes(history: Layer, changes: DataFrame) -> None:
    """Merge sector changes into the history. The merge is idempotent and order-independent."""
    key_cols = ["ticker", "valid_from"]

    def rebuild_periods(existing: DataFrame, updates: DataFrame) -> DataFrame:
        changed_tickers = updates.select("ticker").distinct()
        affected = existing.join(changed_tickers, "ticker", "left_semi").select(
            updates.columns
        )
        has_start_date = F.col("valid_from").isNotNull()
        # A ticker that is new to the table gets an initial period with a null sector.
        initial_periods = changed_tickers.join(
            affected.filter(~has_start_date), "ticker", "left"
        )
        latest_changes = get_latest_records(
            affected.unionByName(updates).filter(has_start_date), key_cols, "change_id"
        )
        unaffected = existing.join(changed_tickers, "ticker", "left_anti")
        return unaffected.unionByName(
            with_validity_periods(initial_periods.unionByName(latest_changes))
        )

    updates = changes.withColumnRenamed("effective_date", "valid_from")
    history.merge(get_latest_records(updates, key_cols, "change_id"), rebuild_periods)


def read_periods(history: Layer) -> DataFrame:
    """Return one row per ticker and contiguous sector period; ``valid_to`` is exclusive."""
    periods = history.read().filter(F.col("version").isNotNull()).drop("change_id")
    return periods.withColumn("is_current", F.col("valid_to").isNull())
