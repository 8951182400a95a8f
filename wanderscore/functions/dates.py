"""Date arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``lit`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp, "month")


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return timestamp + F.make_dt_interval(F.lit(days))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (end - start).cast("interval hour").cast("long")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def run_stamp(run_time: datetime) -> str:
    """Format the run time as ``yyyyMMddHHmmss``, the ID suffix of every row the run publishes."""
    return run_time.strftime("%Y%m%d%H%M%S")


def parse_run_stamp(stamp: Column) -> Column:
    """Parse a ``run_stamp``, returning null unless it is a valid 14-digit timestamp."""
    fields = [
        F.substring(stamp, 1, 4),
        *(F.substring(stamp, pos, 2) for pos in range(5, 15, 2)),
    ]
    timestamp = F.try_make_timestamp_ntz(*(field.try_cast("int") for field in fields))
    # Reject year 0 and second 60, which Spark would otherwise accept.
    return F.when(stamp.rlike(r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"), timestamp)


def next_month(run_time: datetime) -> int:
    """Return the number of the month after ``run_time``, wrapping from December to January."""
    return run_time.month % 12 + 1
