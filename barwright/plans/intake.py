"""Jobs that ingest bars from sources other than downloads and quarantine invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.config import Settings
from barwright.operators import quality, ticks
from barwright.operators.cleaning import consolidate_bars, with_sector
from barwright.plans.layers import read_sector_map, silver_layer
from barwright.sources.bronze import write_bronze
from barwright.sources.downloads import unpack_downloads
from barwright.sources.price_files import parse_price_files
from barwright.sources.scratch import cached, save
from barwright.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The stored ``bronze`` rows and the stored ``rejected`` files and lines."""

    bronze: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """The stored ``passed`` and ``quarantined`` rows, and the count of ``failures`` per rule."""

    passed: DataFrame
    quarantined: DataFrame
    failures: dict[str, int]


def ingest_price_files(
    files: DataFrame, bronze_path: str, quarantine_path: str
) -> IngestionResult:
    """Ingest CSV exports into bronze, quarantining rejected records with their text and reason."""
    with cached(parse_price_files(files)) as parsed:
        accepted = parsed.filter(F.col("reason").isNull()).select(
            schemas.EXPORTED_BRONZE.names
        )
        rejected = parsed.filter(F.col("reason").isNotNull()).select(
            "file_id", "line_no", "ticker", "reason", "text"
        )
        return IngestionResult(
            write_bronze(accepted, bronze_path), save(rejected, quarantine_path)
        )


def consolidate_silver(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write silver from all downloads, landed bars and CSV exports, without filtering by date."""
    if settings.is_intraday:
        raise ValueError(
            f"these sources are daily bars, but the interval is {settings.interval}"
        )
    download_frames, landed_bars, price_files = (
        read_table(spark, settings.data_dir, name)
        for name in ("download_frames", "daily_bars", "price_files")
    )
    csv_bars = parse_price_files(price_files).filter(F.col("reason").isNull())
    bars = consolidate_bars(unpack_downloads(download_frames), landed_bars, csv_bars)
    layer = silver_layer(spark, settings)
    layer.write(with_sector(bars, read_sector_map(spark, settings)).to(layer.schema))
    return layer.read().drop("update_id")


def validate_bars(
    bronze: DataFrame, calendar: DataFrame, passed_path: str, quarantine_path: str
) -> ValidationResult:
    """Check distinct bronze rows against all rules and write passed and failed rows separately."""
    valid_df, invalid_df = quality.split_by_rules(bronze, calendar)
    passed = save(valid_df, passed_path)
    quarantined = save(invalid_df, quarantine_path)
    counts_by_rule = dict(quality.count_failures_by_rule(quarantined).collect())
    failures = {rule: counts_by_rule.get(rule, 0) for rule in quality.RULES}
    log.info("failures per rule: %s", failures)
    return ValidationResult(passed, quarantined, failures)


def write_feed_bars(feed: DataFrame, path: str) -> DataFrame:
    """Aggregate a trade feed into daily bars, write them and return the stored result."""
    return save(ticks.daily_bars(ticks.valid_ticks(feed)), path)
