"""The star, cubes, measures and checks on a six-line extract with hand-worked answers,
and each check finding the defect seeded for it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import checks, cubes, measures
from starloom.plans.retail import full_reload, scratch_dir
from starloom.sources.store import VersionedStore
from tests import golden


def build(spark, lines=None, **kw):
    store = VersionedStore(spark, scratch_dir(spark, "golden"))
    return full_reload(golden.staging(spark, lines), store, **kw)


@pytest.fixture(scope="module")
def star(spark):
    return build(spark)


def test_cube3_values(star):
    got = {(r[0], r[1]): (r[2], r[3]) for r in cubes.cube3(star).collect()}
    assert got == {
        ("Furniture", 2014): (16, 300.25),
        ("Technology", 2014): (1, 200.25),
        ("Office Supplies", 2016): (1, 0.0),
        ("Technology", 2016): (2, 400.0),
    }
    assert sorted(map(tuple, cubes.cube3_from_cube2(cubes.cube2(star)).collect())) == sorted(
        map(tuple, cubes.cube3(star).collect())
    )


def test_segment_sales_round_half_up(star):
    got = {r[0]: r[1] for r in cubes.customer_segment_sales(star).collect()}
    assert got == {"Consumer": 451.0, "Corporate": 450.0, "Home Office": 0.0}


def test_discount_rounds_half_up(star):
    d = star.fact.where(F.col("row_id") == 3).select("discount").first()[0]
    assert str(d) == "0.13"


def test_measures(star):
    m = measures.measure_totals(star).first().asDict()
    assert m["total_sales"] == 900.5 and m["total_quantity"] == 20 and m["total_profit"] == 86.0
    assert m["order_lines"] == 6 and m["distinct_orders"] == 5
    assert m["avg_discount"] == pytest.approx(1.43 / 6)
    seg = measures.evaluate(star, ("profit_margin",), by=("customer_segment",)).collect()
    assert {r[0]: r[1] for r in seg}["Home Office"] is None


def test_second_state_is_a_duplicate_geography_key(spark):
    star = build(spark, golden.with_change(4, state="Maine"))
    dup = checks.check_duplicate_keys(star).collect()
    assert [(r["check_name"], r["natural_key"]) for r in dup] == [("duplicate_dim_geog", "05001|Northby")]


def test_business_rule_defects(spark):
    lines = golden.with_change(1, quantity=0)
    lines = [r if r[0] != 2 else r[:19] + (1.5,) + r[20:] for r in lines]
    lines = [r if r[0] != 3 else r[:3] + (dt.datetime(2014, 1, 4),) + r[4:] for r in lines]
    star = build(spark, lines)
    assert [r["row_id"] for r in checks.check_positive_qty(star).collect()] == [1]
    assert [r["row_id"] for r in checks.check_discount_range(star).collect()] == [2]
    assert [r["row_id"] for r in checks.check_ship_before_order(star).collect()] == [3]


def test_repeated_line(spark):
    lines = golden.LINES + [golden.LINES[0]]
    assert build(spark, lines).fact.count() == 7
    assert build(spark, lines, distinct=True).fact.count() == 6


def test_reload_is_repeatable(spark):
    store = VersionedStore(spark, scratch_dir(spark, "golden_repeat"))
    a = full_reload(golden.staging(spark), store)
    b = full_reload(golden.staging(spark), store)
    assert a.version != b.version
    for t in a.tables:
        assert sorted(map(tuple, a[t].collect())) == sorted(map(tuple, b[t].collect()))


def test_roll_ups_refuse_distinct_counts(star):
    fine = measures.evaluate(star, ("total_sales", "distinct_orders"), by=("region", "year"))
    with pytest.raises(ValueError):
        cubes.reaggregate(fine, ["region"], counts=("distinct_orders",))
    coarse = {r["region"]: r["total_sales"] for r in cubes.reaggregate(fine, ["region"], money=("total_sales",)).collect()}
    assert coarse == {"East": 500.5, "West": 0.0, "South": 400.0}
