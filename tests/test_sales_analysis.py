"""Customer scores, rolling activity, sales drivers, forecasts and the gap between staging and fact."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from starloom.plans.customer_activity import rolling_activity
from starloom.plans.forecasts import SalesModel, monthly_sales
from starloom.plans.retail import scratch_dir


def test_periods_count_once(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "a", "1", 1.0), (day, "a", "2", 2.0), (day + dt.timedelta(2), "a", "1", None), (day + dt.timedelta(6), "b", None, 4.0)]
    lines = spark.createDataFrame(rows, "order_date date, customer_id string, order_id string, sales double")
    found = [tuple(r)[1:4] for r in sorted(rolling_activity(lines, days=3).collect())]
    assert found == [(1, 2, 3.0), (1, 2, 3.0), (1, 2, 3.0), (1, 1, 0.0), (1, 1, 0.0), (0, 0, 0.0), (1, 0, 4.0)]
    assert rolling_activity(lines.limit(0)).count() == 0


def test_forecast_learns_from_the_past_alone(spark):
    """Sales that double each year with a peak in December are met exactly; later lines change nothing."""
    rows = [
        (dt.date(year, month, 3), region, None, float(2 ** (year - 2020) * (5 if month == 12 else 1) * weight))
        for year in (2020, 2021, 2022, 2023) for month in range(1, 13) for region, weight in (("E", 1), (None, 3))
    ]
    lines = spark.createDataFrame(rows, "order_date date, region string, category string, sales double")
    found = []
    for known in (lines, lines.where("order_date < '2023-01-01'")):
        model = SalesModel(f"{scratch_dir(spark, 'model')}/model")
        model.learn(monthly_sales(known), dt.date(2023, 1, 1))
        found.append({(r["region"], r["month"]): r["forecast_sales"] for r in model.forecast(monthly_sales(lines)).collect()})
        later = model.forecast(monthly_sales(lines), years_ahead=1).collect()
        assert len(later) == 24 and all(math.isclose(r["forecast_sales"], 2 * r["year_ago_sales"]) for r in later)
    assert found[0] == found[1] and len(found[0]) == 24
    assert all(math.isclose(found[0][region, day.replace(day=1)], sales) for day, region, _, sales in rows if day.year == 2023)


def test_forecast_without_history(spark):
    lines = spark.createDataFrame([(dt.date(2024, 1, 3), "E", "x", 1.0)], "order_date date, region string, category string, sales double")
    model = SalesModel(f"{scratch_dir(spark, 'model')}/model")
    model.learn(monthly_sales(lines), dt.date(2024, 1, 1))
    assert model.forecast(monthly_sales(lines)).count() == 0
