"""UTC time arithmetic that does not depend on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: dt.date) -> Column:
    """Return the timestamp of 00:00 UTC on ``date``."""
    return F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc))


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // dt.timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def interval_start(timestamp: Column | str, duration: dt.timedelta) -> Column:
    """Floor ``timestamp`` to the start of its interval; intervals align to the Unix epoch (UTC)."""
    if to_micros(duration) <= 0:
        raise ValueError(f"the interval must be positive, got {duration}")
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )
