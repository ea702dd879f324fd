"""Date functions of the clinical model: month distance, reference date and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the calendar dimension.
CALENDAR_START = dt.date(2010, 1, 1)
# The calendar runs this many months past the run date, end excluded.
CALENDAR_MONTHS_AHEAD = 60


def instant(at: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the given date and time.

    It is built from text: a Python datetime passed to Spark as it is becomes a zoned timestamp,
    which shifts when the session's zone is not that of the Python process.
    """
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def month_diff(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``; the day is ignored.

    From 31 January to 1 February is 1 month. Negative when ``end`` is earlier,
    NULL when either side is NULL. Spark's ``months_between`` and
    ``timestampdiff(MONTH, ...)`` count elapsed months instead, which differs.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def reference_date(visit_ts: Column, as_of: dt.date | Column) -> Column:
    """Date of the last visit (time dropped, no zone shift), or ``as_of`` without one."""
    return F.coalesce(visit_ts.cast("date"), as_of if isinstance(as_of, Column) else F.lit(as_of))


def calendar_end(as_of: dt.date) -> dt.date:
    """First day after the calendar: ``as_of`` plus five years (29 February clamps to the 28th)."""
    month = as_of.month - 1 + CALENDAR_MONTHS_AHEAD
    year = as_of.year + month // 12
    month = month % 12 + 1
    last_day = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def calendar_days(as_of: dt.date, start: dt.date = CALENDAR_START) -> int:
    """Number of calendar rows for a run date: ``start`` included, end excluded, never negative."""
    return max((calendar_end(as_of) - start).days, 0)


def date_key(day: Column, start: dt.date = CALENDAR_START) -> Column:
    """Day number counted from 1 at ``start``; equal to a row number over a gapless spine."""
    return (F.datediff(day, F.lit(start)) + 1).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    """Year, month, day, ISO week, weekday (Sunday 0) and English three-letter names."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week_of_year"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.date_format(day, "MMM").alias("month_name"),
        F.date_format(day, "EEE").alias("day_name"),
    ]
