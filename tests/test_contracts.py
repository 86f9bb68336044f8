"""Column contracts: enforcement fails on a broken row; violations name the first broken rule."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.calendars import date_role_join, dim_date_fixed
from starloom.operators.contracts import ColumnRule, enforce, violations

RULES = [
    ColumnRule("customer_id", "string", nullable=False, max_width=8),
    ColumnRule("city", "string", max_width=17),
    ColumnRule("discount", "decimal(3,2)"),
]


def test_violations_and_enforcement(spark):
    # Made-up rows: a missing id, an over-wide city and a discount too wide for decimal(3,2).
    rows = [("AA-00001", "Northby", "0.125"), (None, "Southby", "0.2"), ("BB-00002", "A" * 18, "0.1"),
            ("CC-00003", "Lakeby", "12.5")]
    df = spark.createDataFrame(rows, "customer_id string, city string, discount string")
    bad = {r["customer_id"]: r["reason"] for r in violations(df, RULES).collect()}
    assert bad == {None: "customer_id: null", "BB-00002": "city: wider than 17", "CC-00003": "discount: not a decimal(3,2)"}
    good = enforce(df.where("customer_id = 'AA-00001'"), RULES).first()
    assert str(good["discount"]) == "0.13"
    with pytest.raises(Exception):
        enforce(df, RULES).collect()


def test_date_role_join(spark):
    cal = dim_date_fixed(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    df = spark.createDataFrame([(1, dt.datetime(2016, 3, 5, 14, 30)), (2, dt.datetime(2017, 1, 4))], "id int, ship_date timestamp_ntz")
    out = {r["id"]: (r["ship_year"], r["ship_week"]) for r in date_role_join(df, "ship_date", cal, "ship").collect()}
    assert out == {1: (2016, 10), 2: (None, None)}
