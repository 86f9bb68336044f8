"""Cubes give the same rows when dimensions are too large to broadcast and the fact is
totalled on keys before the joins."""

from __future__ import annotations

import os

import pytest
from starloom.plans.retail import Star, retail_star


@pytest.mark.parametrize("by", [("region", "year"), ("customer_segment",), ("product_category", "ship_mode")])
def test_measures_over_totals_equal_direct(spark, data_dir, by):
    from pyspark.sql import functions as F

    from starloom.plans.measures import evaluate

    star = retail_star(spark, os.path.join(data_dir, "odd"))
    huge = Star(star.staging, star.tables, {d: 10**12 for d in star.rows}, star.version, star.store, star.sizes)
    where = {"product_category": F.col("product_category") != "Furniture"}
    direct = evaluate(star, by=by, where=where).collect()
    totalled = evaluate(huge, by=by, where=where).collect()

    def norm(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    assert norm(totalled) == norm(direct)
