"""Calendar expressions for seasonal reports and delivery windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.text import col_of


def week_start_tuesday(d: Column | str) -> Column:
    """Latest Tuesday on or before the date: weeks run Tuesday to Monday."""
    day = col_of(d)
    return F.date_sub(day, F.pmod(F.weekday(day) - F.lit(1), F.lit(7)))


def short_month_day(d: Column | str) -> Column:
    """English short month and two-digit day, e.g. 'Jan 02'."""
    return F.date_format(col_of(d), "MMM dd")


def short_month_name(d: Column | str) -> Column:
    return F.date_format(col_of(d), "MMM")


def month_position(d: Column | str) -> Column:
    """Continuous place in the year: month + (day - 0.5) / days in month - 0.5."""
    day = col_of(d)
    days_in_month = F.dayofmonth(F.last_day(day))
    return F.month(day) + (F.dayofmonth(day) - F.lit(0.5)) / days_in_month - F.lit(0.5)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when the end precedes the start."""
    return F.datediff(col_of(end), col_of(start))
