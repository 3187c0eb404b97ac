"""Calendar parts of a timestamp, read in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = ("year", "month", "day", "hour", "dayofweek", "quarter")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``.

    Counted in microseconds from the epoch, so the session's time zone has no
    part in it, not even in the hour that its clocks repeat.
    """
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts.cast("timestamp")), epoch)


def calendar_parts(ts: Column, wall_clock: bool = False) -> dict[str, Column]:
    """``year, month, day, hour, dayofweek, quarter`` as ints (Sunday is 1).

    ``wall_clock`` marks a ``timestamp_ntz`` column, whose parts are read as
    they are.
    """
    wall = ts if wall_clock else utc_wall_clock(ts)
    return {
        "year": F.year(wall),
        "month": F.month(wall),
        "day": F.dayofmonth(wall),
        "hour": F.hour(wall),
        "dayofweek": F.dayofweek(wall),
        "quarter": F.quarter(wall),
    }
