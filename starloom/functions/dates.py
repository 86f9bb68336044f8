"""Calendar expressions.

Spark has no built-in US week number, so it is derived from the day of the year
and the weekday of 1 January: week 1 holds 1 January and every week starts on a
Sunday, which gives values from 1 to 54.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_us(d: ColumnOrName) -> Column:
    """US week of year: week 1 holds 1 January, weeks start on Sunday (1-54)."""
    d = _c(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def week_iso(d: ColumnOrName) -> Column:
    """ISO-8601 week number (weeks start Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(_c(d))


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_c(d), "MMMM")


def weekday_name(d: ColumnOrName) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_c(d), "EEEE")


def parse_dmy(s: ColumnOrName) -> Column:
    """Day-first text (``4/1/2021`` or ``04/01/2021``) to a date; null when not a real date."""
    return F.try_to_date(_c(s), "d/M/yyyy")
