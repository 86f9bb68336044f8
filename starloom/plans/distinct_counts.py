"""Distinct orders, customers and products at every level of a cube, from sketches kept at its finest level.

Exact distinct counts cannot be added up.  The finest cells therefore store mergeable sketches of a
fixed greatest size, and every coarser level is the union of these, without another look at the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.cubes import star_join
from starloom.plans.retail import Star

LEVELS = ["year", "region", "customer_segment", "product_category"]
COUNTED = {"approx_orders": "order_id", "approx_customers": "customer_id", "approx_products": "product_id"}
#: Logarithm of a sketch's buckets: a standard error of 0.8 percent in at most 16 KB.
PRECISION = 14


def finest_counts(star: Star) -> DataFrame:
    """Per year, region, segment and category: ``order_lines`` and one sketch for each counted id."""
    rows = star_join(star, "dim_date", "dim_geog", "dim_customer", "dim_product")
    sketches = [F.hll_sketch_agg(column, PRECISION).alias(name) for name, column in COUNTED.items()]
    return rows.groupBy(*LEVELS).agg(F.count("*").alias("order_lines"), *sketches)


def counts_by_level(finest: DataFrame) -> DataFrame:
    """All 16 combinations of the level columns, each rolled up from the stored cells.

    ``level`` names the columns that a row is grouped by; the others are null.
    """
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in COUNTED]
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS]
    found = finest.cube(*LEVELS).agg(F.concat_ws(", ", *inside).alias("level"), F.sum("order_lines").alias("order_lines"), *estimates)
    return found.select("level", *LEVELS, "order_lines", *COUNTED)
