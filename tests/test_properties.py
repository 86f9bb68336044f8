"""Properties on generated extracts: the three routes to yearly category totals agree,
and repeated reloads give identical tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.plans import cubes
from starloom.plans.retail import full_reload, scratch_dir
from starloom.sources.store import VersionedStore
from tests import golden

CATEGORIES = ["Furniture", "Technology", "Office Supplies"]


@st.composite
def clean_extracts(draw):
    """Made-up clean extracts: every natural key has one member, so no line is dropped or repeated."""
    n = draw(st.integers(min_value=1, max_value=25))
    lines = []
    for i in range(n):
        customer = draw(st.integers(0, 4))
        product = draw(st.integers(0, 5))
        day = draw(st.dates(dt.date(2015, 12, 25), dt.date(2017, 1, 8)))
        lines.append(
            (i + 1, f"ORD-{i}", day, dt.datetime.combine(day, dt.time()), ["Same Day", "First Class"][customer % 2],
             f"C-{customer}", f"Name {customer}", ["Consumer", "Corporate"][customer % 2], "Land", f"City {customer}",
             "State", f"{customer:05d}", "East", f"P-{product}", CATEGORIES[product % 3], "Sub", f"Product {product}",
             draw(st.decimals(0, 1000, places=4)).__float__(), draw(st.integers(1, 20)),
             draw(st.sampled_from([0.0, 0.1, 0.2])), draw(st.decimals(-100, 100, places=4)).__float__())
        )
    return lines


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=clean_extracts())
def test_three_routes_agree(spark, lines):
    star = full_reload(golden.staging(spark, lines), VersionedStore(spark, scratch_dir(spark, "routes")))
    via_star = sorted(map(tuple, cubes.cube3(star).collect()))
    via_staging = sorted(map(tuple, cubes.cube3_from_staging(star.staging).collect()))
    via_weeks = sorted(map(tuple, cubes.cube3_from_cube2(cubes.cube2(star)).collect()))
    assert via_star == via_staging == via_weeks
    assert cubes.compare_cube3_routes(star).count() == 0


def test_three_reloads_are_identical(spark):
    store = VersionedStore(spark, scratch_dir(spark, "three_reloads"))
    stars = [full_reload(golden.staging(spark), store) for _ in range(3)]
    for t in stars[0].tables:
        first = sorted(map(tuple, stars[0][t].collect()))
        assert all(sorted(map(tuple, s[t].collect())) == first for s in stars[1:])
