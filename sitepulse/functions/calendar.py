"""Calendar expressions, independent of the session time zone.

Feed timestamps are instants; the jobs report them in UTC. ``utc_*`` helpers
shift an instant so that its rendering in the session zone equals its UTC
wall time, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """Timestamp whose session-zone wall time is the UTC wall time of ``ts``."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.hour(utc_wall(ts))


def iso_dow(d: Column) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday (of a date or UTC wall time)."""
    return ((F.dayofweek(d) + 5) % 7) + 1


def week_start(d: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def date_id(d: Column) -> Column:
    """yyyymmdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """English month name, unpadded."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """English weekday name, unpadded."""
    return F.date_format(d, "EEEE")


def parse_timestamp(text: Column, fmt: str | None = None) -> Column:
    """Timestamp parsed from text, null when it cannot be parsed."""
    return F.try_to_timestamp(text, F.lit(fmt)) if fmt else F.try_to_timestamp(text)
