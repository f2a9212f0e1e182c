"""Calendar helpers: date keys and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import CALENDAR_END, CALENDAR_START
from .text import col_of


def ntz(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal that keeps its wall-clock value under
    any session time zone (a Python datetime literal would be shifted)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def yyyymmdd(day: Column) -> Column:
    """Integer ``yyyyMMdd`` of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def date_key(ts: str | Column, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> Column:
    """Key of the calendar day holding ``ts``, or -1 when NULL or off the calendar.

    Equivalent to a left join with dim_date on the computed key, without the
    join: the calendar is a contiguous range of days.
    """
    day = F.to_date(col_of(ts))
    inside = day.between(F.lit(start), F.lit(end))
    return F.when(inside, yyyymmdd(day)).otherwise(F.lit(-1).cast("bigint"))


def year_month(day: str | Column) -> Column:
    return F.date_format(col_of(day), "yyyy-MM")
