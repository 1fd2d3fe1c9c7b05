"""Settings for the layer jobs, defined in code or loaded from a TOML file."""

import datetime as dt
import re
import tomllib
from dataclasses import dataclass, field

from barwright.sources.folders import join_path
from barwright.sources.layer import Layout

DOWNLOAD_FORMATS = ("lists", "column_groups")

# A bar interval is a number of minutes, hours, days, weeks or months, in quote provider notation.
INTERVAL_FORMAT = r"[1-9][0-9]*(m|h|d|wk|mo)"


@dataclass(frozen=True)
class Settings:
    """Input paths, output paths and ingestion options for the jobs.

    Attributes:
        data_dir: directory containing the input tables.
        jobs_path: output directory for reports, quarantined rows, streams and job progress.
        download_path: location of the downloads, if not in the ``download_frames`` table.
        download_form: ``lists`` of quotes, or wide frames with ``column_groups`` per ticker.
        end_date: exclusive end of the date range to ingest.
        interval: bar duration, such as ``5m``, ``1h`` or ``1d``. Minute and hour bars keep
            their time of day in all layers.
        tickers: tickers to ingest; all if empty.
        sectors: ticker-to-sector mapping used instead of the ``sector_map`` table.
        keep_nan: whether to allow NaN prices in silver.
        period, ticker_buckets: define the silver and gold partitions that a merge rewrites. By
            default they are derived from the data size.
        spark: Spark configuration for a session started by the CLI.
    """

    data_dir: str
    bronze_path: str
    silver_path: str
    gold_path: str
    jobs_path: str
    download_path: str | None = None
    download_form: str = "lists"
    start_date: dt.date = dt.date(2015, 1, 1)
    end_date: dt.date = dt.date(2025, 1, 1)
    interval: str = "1d"
    tickers: list[str] = field(default_factory=list)
    sectors: dict[str, str] = field(default_factory=dict)
    keep_nan: bool = False
    period: str | None = None
    ticker_buckets: int | None = None
    spark: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (
            isinstance(self.start_date, dt.date) and isinstance(self.end_date, dt.date)
        ):
            raise ValueError(
                "start_date and end_date must be dates, written without quotes"
            )
        if self.start_date >= self.end_date:
            raise ValueError("start_date must lie before end_date")
        if not re.fullmatch(INTERVAL_FORMAT, self.interval):
            raise ValueError(
                f"interval must be like 5m, 1h or 1d, got {self.interval!r}"
            )
        if self.download_form not in DOWNLOAD_FORMATS:
            raise ValueError(f"download_form must be one of {DOWNLOAD_FORMATS}")
        if self.download_form == "column_groups" and not self.download_path:
            raise ValueError("downloads with column groups need a download_path")
        Layout(period=self.period, buckets=self.ticker_buckets)
        # Building a layer overwrites its directory, so no other configured path may be inside it.
        layer_paths = [self.bronze_path, self.silver_path, self.gold_path]
        other_paths = [
            self.jobs_path,
            self.data_dir,
            self.download_path or self.data_dir,
        ]
        folders = [join_path(path, "") for path in (*layer_paths, *other_paths)]
        for layer_path in layer_paths:
            if (
                sum(folder.startswith(join_path(layer_path, "")) for folder in folders)
                > 1
            ):
                raise ValueError(
                    f"the layer folder {layer_path} holds another configured folder"
                )

    @property
    def is_intraday(self) -> bool:
        """Whether bars are shorter than a day, in which case their ``date`` is a timestamp."""
        return self.interval.endswith(("m", "h"))

    @property
    def layout(self) -> Layout:
        """The partition layout of the silver and gold layers."""
        return Layout(period=self.period, buckets=self.ticker_buckets)

    @classmethod
    def under(cls, root: str, data_dir: str, **options) -> "Settings":
        """Create settings with each output path under ``root``, unless set in ``options``."""
        names = ("bronze", "silver", "gold", "jobs")
        default_paths = {f"{name}_path": join_path(root, name) for name in names}
        return cls(data_dir=str(data_dir), **{**default_paths, **options})

    @classmethod
    def from_file(cls, path: str, **overrides) -> "Settings":
        """Load a TOML file keyed by field name; an optional ``root`` sets default output paths."""
        with open(path, "rb") as file:
            config = {**tomllib.load(file), **overrides}
        try:
            return cls.under(**config) if "root" in config else cls(**config)
        except TypeError as error:
            raise ValueError(f"{path} has a missing or unknown key: {error}") from error
