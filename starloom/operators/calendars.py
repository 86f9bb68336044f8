"""Generated calendars.

Calendars are generated from the bounds of the data with ``sequence`` and
``explode``; their size is the number of days in the span, not the number of
rows, so they stay small whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_name, week_iso, week_us, weekday_name


def _days(bounds: DataFrame) -> DataFrame:
    """One row per day from lo to hi inclusive; nothing when lo > hi or a bound is null."""
    return bounds.where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    ).select(
        "lo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_value")
    )


def _week(d: Column, week: str) -> Column:
    if week == "us":
        return week_us(d)
    if week == "iso":
        return week_iso(d)
    raise ValueError("week must be 'us' or 'iso'")


def _calendar_columns(days: DataFrame, week: str) -> DataFrame:
    d = F.col("date_value")
    return days.select(
        (F.datediff(d, F.col("lo")) + 1).cast("bigint").alias("date_sk"),
        d,
        F.dayofmonth(d).alias("day"),
        _week(d, week).alias("week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def dim_date(staging: DataFrame, date_col: str = "order_date", week: str = "us") -> DataFrame:
    """Gap-free calendar from the least to the greatest ``date_col``; date_sk = days after lo + 1.

    ``week='us'`` numbers weeks from the Sunday-start week holding 1 January;
    ``week='iso'`` uses the ISO week paired with the calendar year.
    """
    bounds = staging.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return _calendar_columns(_days(bounds), week)


def dim_date_fixed(spark: SparkSession, start: dt.date, end: dt.date, week: str = "us") -> DataFrame:
    """The dim_date columns over a given inclusive range."""
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return _calendar_columns(_days(bounds), week)


def dim_date_named(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar with month and weekday names (weekday 1 = Sunday); empty when start > end."""
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return _named(bounds)


def dim_date_named_over(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """The named calendar over the span of a date column."""
    return _named(df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")))


def _named(bounds: DataFrame) -> DataFrame:
    d = F.col("date_value")
    return _days(bounds).select(
        (F.datediff(d, F.col("lo")) + 1).cast("bigint").alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday"),
        weekday_name(d).alias("weekday_name"),
    )


def dim_date_padded(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Reporting calendar padded to whole years, with month names and 'Qtr n' labels."""
    bounds = df.agg(
        F.trunc(F.min(date_col), "year").alias("lo"),
        F.make_date(F.year(F.max(date_col)), F.lit(12), F.lit(31)).alias("hi"),
    )
    d = F.col("date_value")
    quarter_no = ((F.month(d) + 2) / 3).cast("int")
    return _days(bounds).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        month_name(d).alias("month"),
        quarter_no.alias("quarter_no"),
        F.concat(F.lit("Qtr "), quarter_no.cast("string")).alias("quarter"),
        F.dayofmonth(d).alias("day"),
    )


def date_role_join(df: DataFrame, col: str, calendar: DataFrame, prefix: str) -> DataFrame:
    """Attach a calendar to any date or timestamp column of ``df`` (a role such as ship date).

    Time of day is ignored; calendar columns are prefixed so that several roles
    can be attached to one table.  Rows whose date is outside the calendar keep
    null calendar columns.
    """
    cal = calendar.select(*[F.col(c).alias(f"{prefix}_{c}") for c in calendar.columns])
    return df.join(cal, F.to_date(F.col(col)) == F.col(f"{prefix}_date_value"), "left")
