"""Build streaming jobs by name, using the configured tables and directories."""

from pyspark.sql import SparkSession

from barwright.config import Settings
from barwright.plans.layers import read_sector_map, read_silver
from barwright.sources.folders import Folder, join_path
from barwright.streaming import bars, feed
from barwright.streaming.runner import StreamJob, read_folder_stream

BAR_JOBS = {"silver": bars.silver_job, "gold": bars.gold_job}
JOB_NAMES = (*BAR_JOBS, "minute-bars", "quotes", "turnover", "alerts", "gaps")


def get_job_folder(settings: Settings, name: str) -> str:
    """Return the directory containing the job's ``table`` and ``checkpoint`` subdirectories."""
    return join_path(settings.jobs_path, "streams", name)


def build_job(
    spark: SparkSession, settings: Settings, name: str, source_dir: str
) -> StreamJob:
    """Build the streaming job ``name``, which reads files arriving in ``source_dir``."""
    path = join_path(get_job_folder(settings, name), "table")
    sector_map = read_sector_map(spark, settings)
    if name in BAR_JOBS:
        bronze = read_folder_stream(spark, source_dir, "daily_bars")
        layout = settings.layout.sized_for(Folder(spark, source_dir).size())
        return BAR_JOBS[name](bronze, sector_map, path, layout)

    trades = read_folder_stream(spark, source_dir, "price_ticks")
    match name:
        case "minute-bars":
            late_path = join_path(get_job_folder(settings, name), "late")
            return feed.interval_bars_job(trades, path, late_path)
        case "quotes":
            return feed.latest_quotes_job(trades, sector_map, path)
        case "turnover":
            return feed.sector_turnover_job(trades, sector_map, path)
        case "alerts":
            return feed.price_alerts_job(
                trades, lambda: read_silver(spark, settings), path
            )
        case "gaps":
            return feed.feed_gaps_job(trades, path)
    raise ValueError(f"the streaming job must be one of {JOB_NAMES}, got {name!r}")
