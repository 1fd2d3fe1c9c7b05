"""The command line: builds the three layers, or runs the job that a mode names."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.config import Settings
from barwright.plans import intake, layers, maintenance, reporting, sector_history
from barwright.queries import catalog
from barwright.reports import adhoc, dashboard, summaries
from barwright.session import build_session
from barwright.sources.folders import Folder, join_path
from barwright.sources.price_files import read_export_folder
from barwright.sources.scratch import scratch_scope
from barwright.sources.tables import read_table
from barwright.streaming import jobs as stream_jobs

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    try:
        settings = Settings.from_file(
            args.config, **({"keep_nan": True} if args.keep_nan else {})
        )
        spark = build_session(settings.spark)
        with scratch_scope(spark):
            args.job(spark, settings, args)
    except (FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _layers(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build bronze, silver and gold from the downloads (the default)."""
    layers.build_layers(spark, settings, args.resume, args.stop_after)


def _silver(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build silver alone, from stored bronze or from another table of raw bars."""
    layers.build_silver(spark, settings, args.source)


def _consolidate(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build silver from download_frames, daily_bars and price_files together."""
    intake.consolidate_silver(spark, settings)


def _gold(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build gold alone, from stored silver."""
    layers.build_gold(spark, settings)


def _import_files(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build bronze from CSV exports: those in a folder, or else the table price_files."""
    if args.folder:
        files = read_export_folder(spark, args.folder)
    else:
        files = read_table(spark, settings.data_dir, "price_files")
    quarantine = join_path(settings.jobs_path, "rejected_lines")
    rejected = intake.ingest_price_files(
        files, settings.bronze_path, quarantine
    ).rejected
    _show_tables({"rejected": rejected.groupBy("reason").count()})


def _validate(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Sort the rows of daily_bars into passed and quarantined ones."""
    intake.validate_bars(
        read_table(spark, settings.data_dir, "daily_bars"),
        read_table(spark, settings.data_dir, "trading_calendar"),
        join_path(settings.jobs_path, "passed_bars"),
        join_path(settings.jobs_path, "quarantined_bars"),
    )


def _update(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Merge bar_updates into stored silver and gold."""
    maintenance.update_layers(
        read_table(spark, settings.data_dir, "bar_updates"), settings
    )


def _backfill(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Rebuild a range of dates in gold from stored silver, or from restated raw bars."""
    if args.source:
        bars = layers.read_bronze_bars(spark, settings, args.source)
    else:
        bars = layers.read_silver(spark, settings).drop("sector")
    sector_map = layers.read_sector_map(spark, settings)
    gold = layers.gold_layer(spark, settings)
    maintenance.backfill_gold(gold, bars, sector_map, args.first, args.last)


def _sector_history(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Merge sector_changes into the sector history, which starts from sector_map."""
    path = join_path(settings.jobs_path, "sector_history")
    if not Folder(spark, path).is_complete():
        sector_history.initialise_history(layers.read_sector_map(spark, settings), path)
    changes = read_table(spark, settings.data_dir, "sector_changes")
    sector_history.merge_sector_changes(
        sector_history.history_layer(spark, path), changes
    )


def _revisions(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Deliver what has changed in gold since an earlier edition."""
    changes = reporting.write_revision_report(spark, settings, args.edition)
    _show_tables({"revisions": changes.groupBy("change").count()})


def _close_totals(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Sum the closes in bronze per ticker."""
    reporting.write_close_totals(spark, settings, args.source)


def _summary(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Deliver the summary tables of gold."""
    _show_tables(reporting.summarise_gold(spark, settings))


def _preview(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Show a few rows of gold, and the first rows of its partitions."""
    gold = layers.gold_layer(spark, settings).read()
    _show_tables(
        {
            "rows": summaries.preview_rows(gold),
            "partitions": summaries.preview_partitions(gold),
        }
    )


def _dashboard(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Deliver the dashboard's tables for one choice of filters."""
    result = reporting.refresh_dashboard(
        spark, settings, args.ticker, args.sector, args.rows
    )
    if result.notice:
        print(result.notice)
    else:
        _show_tables(result.tables)


def _sql(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a read-only query on the table gold."""
    gold = dashboard.filter_gold(
        layers.gold_layer(spark, settings).read(), args.ticker, args.sector
    )
    adhoc.run_query(gold, args.text).rows_or_raise().show(
        adhoc.MAX_ROWS, truncate=False
    )


def _stream(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    job = stream_jobs.build_job(spark, settings, args.name, args.folder)
    checkpoint = join_path(
        stream_jobs.get_job_folder(settings, args.name), "checkpoint"
    )
    if args.catch_up:
        job.catch_up(checkpoint)
    else:
        job.start(checkpoint, processingTime=args.every)
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a ready-made query on the input tables; show its first rows or save all."""
    rows = catalog.get_all_queries()[args.name](spark, settings.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show_tables({args.name: rows})


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, table in tables.items():
        print(name)
        table.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    parser.add_argument("--config", default="barwright.toml", help="the settings file")
    parser.add_argument(
        "--keep-nan", action="store_true", help="let NaN prices into silver"
    )
    parser.set_defaults(job=_layers, resume=False, stop_after="gold")
    modes = parser.add_subparsers(title="modes", metavar="MODE")

    def mode(job: Callable) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = modes.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        return added

    def with_source(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument(
            "--source", help="a Parquet table of raw bars to read instead"
        )
        return added

    def with_filters(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("--ticker", default=dashboard.ALL)
        added.add_argument("--sector", default=dashboard.ALL)
        return added

    build = mode(_layers)
    build.add_argument(
        "--resume", action="store_true", help="skip the layers that are complete"
    )
    build.add_argument(
        "--stop-after", choices=list(layers.LAYER_BUILDERS), default="gold"
    )
    with_source(mode(_silver))
    mode(_consolidate)
    mode(_gold)
    mode(_import_files).add_argument(
        "folder", nargs="?", help="holds <ticker>.csv files"
    )
    mode(_validate)
    mode(_update)
    backfill = with_source(mode(_backfill))
    backfill.add_argument("first", type=dt.date.fromisoformat)
    backfill.add_argument("last", type=dt.date.fromisoformat, help="inclusive")
    mode(_sector_history)
    mode(_revisions).add_argument("edition", help="the folder of the earlier gold")
    with_source(mode(_close_totals))
    mode(_summary)
    mode(_preview)
    with_filters(mode(_dashboard)).add_argument(
        "--rows", type=int, default=dashboard.DEFAULT_ROWS
    )
    with_filters(mode(_sql)).add_argument(
        "text", nargs="?", default=adhoc.SECTOR_VOLATILITY_QUERY
    )
    stream = mode(_stream)
    stream.add_argument("name", choices=stream_jobs.JOB_NAMES)
    stream.add_argument("folder")
    stream.add_argument(
        "--every", default="10 seconds", help="the time between batches"
    )
    stream.add_argument(
        "--catch-up", action="store_true", help="stop when all files are read"
    )
    query = mode(_query)
    query.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--output", help="a new Parquet folder to write")
    return parser
