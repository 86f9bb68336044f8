"""A six-line order extract worked out by hand.

The rows are made up for the tests: a reused product id (rows 1 and 3), a
postal code shared by two cities (rows 1 and 3), a city name in two states
(rows 1 and 5), year-boundary dates for the week rules, a discount that rounds
half up (0.125), zero sales, and a discount of exactly 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import STAGING_FIELDS

D = dt.date
TS = dt.datetime

LINES = [
    (1, "US-2014-000001", D(2014, 1, 4), TS(2014, 1, 8), "Standard Class", "AA-00001", "Ari Alder", "Consumer",
     "United States", "Northby", "Vermont", "05001", "East", "FUR-CH-00000001", "Furniture", "Chairs",
     'Stool, 24" oak', 100.25, 2, 0.0, 20.0),
    (2, "US-2014-000001", D(2014, 1, 4), TS(2014, 1, 8), "Standard Class", "AA-00001", "Ari Alder", "Consumer",
     "United States", "Northby", "Vermont", "05001", "East", "TEC-PH-00000002", "Technology", "Phones",
     "Desk phone", 200.25, 1, 0.2, -30.0),
    (3, "US-2014-000002", D(2014, 1, 5), TS(2014, 1, 5), "Same Day", "BB-00002", "Béa Birch", "Corporate",
     "United States", "Southby", "Vermont", "05001", "East", "FUR-CH-00000001", "Furniture", "Chairs",
     "“Tall” stool", 50.0, 11, 0.125, 5.0),
    (4, "US-2014-000003", D(2014, 12, 29), TS(2015, 1, 2), "Second Class", "AA-00001", "Ari Alder", "Consumer",
     "United States", "Northby", "Vermont", "05001", "East", "FUR-CH-00000001", "Furniture", "Chairs",
     'Stool, 24" oak', 150.0, 3, 0.1, 15.0),
    (5, "US-2016-000004", D(2016, 1, 1), TS(2016, 1, 3), "First Class", "CC-00003", "Cy Cedar", "Home Office",
     "United States", "Northby", "Oregon", "97001", "West", "OFF-PA-00000003", "Office Supplies", "Paper",
     "Note pad", 0.0, 1, 1.0, -4.0),
    (6, "US-2016-000005", D(2016, 12, 31), TS(2017, 1, 4), "Standard Class", "BB-00002", "Béa Birch",
     "Corporate", "United States", "Lakeby", "Georgia", "30001", "South", "TEC-PH-00000002", "Technology",
     "Phones", "Desk phone", 400.0, 2, 0.0, 80.0),
]

SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in STAGING_FIELDS) + ", file_name string, landed_at timestamp_ntz"


def staging(spark: SparkSession, lines=None) -> DataFrame:
    rows = [tuple(r) + ("orders_golden.csv", TS(2017, 1, 5, 2)) for r in (lines or LINES)]
    return spark.createDataFrame(rows, SCHEMA)


def with_change(index: int, **changes) -> list[tuple]:
    """A copy of LINES where the line with row_id ``index`` has some fields replaced."""
    names = [n for n, _ in STAGING_FIELDS]
    out = []
    for r in LINES:
        r = list(r)
        if r[0] == index:
            for k, v in changes.items():
                r[names.index(k)] = v
        out.append(tuple(r))
    return out
