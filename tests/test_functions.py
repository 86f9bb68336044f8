"""Calendar and text expressions against plain-Python definitions, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.dates import month_name, parse_dmy, week_iso, week_us, weekday_name
from starloom.functions.text import natural_key_text, text_length


def _python_us_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    first_sunday_offset = (jan1.weekday() + 1) % 7  # days since the Sunday starting week 1
    return (d.timetuple().tm_yday - 1 + first_sunday_offset) // 7 + 1


def test_weeks_every_day_1990_to_2030(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE'1990-01-01', DATE'2030-12-31', INTERVAL 1 DAY)) AS d"
    ).select("d", week_us("d").alias("us"), week_iso("d").alias("iso"), month_name("d").alias("m"),
             weekday_name("d").alias("w"))
    rows = days.collect()
    assert len(rows) == 14975
    for r in rows:
        assert r["us"] == _python_us_week(r["d"])
        assert r["iso"] == r["d"].isocalendar()[1]
        assert r["m"] == r["d"].strftime("%B") and r["w"] == r["d"].strftime("%A")
    assert max(r["us"] for r in rows) == 54
    assert {r["us"] for r in rows if r["d"] == dt.date(2000, 12, 31)} == {54}


def test_day_first_dates(spark):
    texts = ["4/1/2021", "04/01/2021", "31/02/2021", "29/02/2020", "n/a", "2021-01-04", "1/13/2021", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_dmy("t")).collect()]
    assert got == [dt.date(2021, 1, 4), dt.date(2021, 1, 4), None, dt.date(2020, 2, 29), None, None, None, None]


def test_text_length_and_keys(spark):
    df = spark.createDataFrame([("  ab  ",), ("ab ",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(text_length("s")).collect()] == [4, 3, 0, None]
    row = spark.range(1).select(natural_key_text(F.lit("05001"), F.lit("Northby")).alias("k"),
                                natural_key_text(F.lit(dt.date(2014, 1, 4))).alias("d")).first()
    assert row["k"] == "05001|Northby" and row["d"] == "2014-01-04"
