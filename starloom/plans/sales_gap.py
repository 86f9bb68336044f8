"""Why sales in the fact differ from staging: lookups that lose order lines and lookups that double them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import MONEY
from starloom.operators.facts import Lookup
from starloom.plans.retail import LOOKUPS


def explain_sales_gap(staging: DataFrame, dims: dict[str, DataFrame], lookups: Sequence[Lookup] = LOOKUPS) -> DataFrame:
    """Lost and doubled staging lines per responsible dimensions, with the fact lines and sales they give.

    The dimensions are those built from ``staging``, so a lookup misses only where one of its values
    is null, and only lookup values that several members share have to be joined.
    """
    lines = staging.select("sales", *sorted({source for lookup in lookups for source, _ in lookup.pairs}))
    matches = {}
    for i, lookup in enumerate(sorted(lookups, key=lambda lookup: lookup.dimension)):
        names = [f"_value{i}_{j}" for j in range(len(lookup.pairs))]
        shared = dims[lookup.dimension].groupBy(*[F.col(d).alias(n) for (_, d), n in zip(lookup.pairs, names)])
        shared = shared.agg(F.count("*").alias(f"_members{i}")).where(F.col(f"_members{i}") > 1)
        equal, missing = F.lit(True), F.lit(False)
        for (source, _), name in zip(lookup.pairs, names):
            equal, missing = equal & (F.col(source) == F.col(name)), missing | F.col(source).isNull()
        lines = lines.join(shared, equal, "left").drop(*names)
        matches[lookup.dimension] = F.when(missing, 0).otherwise(F.coalesce(f"_members{i}", F.lit(1)))

    given = F.lit(1).cast("bigint")
    for count in matches.values():
        given = given * count
    named = lambda test: F.concat_ws(", ", *[F.when(test(count), F.lit(name)) for name, count in matches.items()])
    lost = F.col("given") == 0
    lines = lines.select(
        F.col("sales").cast(MONEY).alias("sales"),
        given.alias("given"),
        named(lambda count: count == 0).alias("without"),
        named(lambda count: count > 1).alias("several"),
    ).where("given <> 1")
    groups = lines.groupBy(
        F.when(lost, "lost").otherwise("doubled").alias("effect"),
        F.when(lost, F.col("without")).otherwise(F.col("several")).alias("dimensions"),
    )
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("double")
    return groups.agg(
        F.count("*").alias("staging_lines"),
        F.sum("given").alias("fact_lines"),
        total("sales").alias("staging_sales"),
        total(F.col("sales") * F.col("given").cast("decimal(18,0)")).alias("fact_sales"),
    )


SALES_GAP_SQL = """
WITH lines AS (
  SELECT sales,
    CASE WHEN customer_id IS NULL THEN 0 ELSE (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_extract) d
      WHERE d.customer_id = s.customer_id) END AS c,
    CASE WHEN order_date IS NULL THEN 0 ELSE 1 END AS t,
    (SELECT COUNT(*) FROM (SELECT DISTINCT country, region, state, city, postal_code FROM order_extract) d
      WHERE d.postal_code = s.postal_code AND d.city = s.city) AS g,
    (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_extract) d
      WHERE d.product_id = s.product_id AND d.product_name = s.product_name) AS p,
    CASE WHEN ship_mode IS NULL THEN 0 ELSE 1 END AS m
  FROM order_extract s),
marked AS (
  SELECT sales, c * t * g * p * m AS n,
    concat_ws(', ', CASE WHEN c = 0 THEN 'dim_customer' END, CASE WHEN t = 0 THEN 'dim_date' END, CASE WHEN g = 0 THEN 'dim_geog' END,
              CASE WHEN p = 0 THEN 'dim_product' END, CASE WHEN m = 0 THEN 'dim_ship_mode' END) AS without,
    concat_ws(', ', CASE WHEN c > 1 THEN 'dim_customer' END, CASE WHEN g > 1 THEN 'dim_geog' END,
              CASE WHEN p > 1 THEN 'dim_product' END) AS several
  FROM lines)
SELECT CASE WHEN n = 0 THEN 'lost' ELSE 'doubled' END AS effect, CASE WHEN n = 0 THEN without ELSE several END AS dimensions,
       COUNT(*) AS staging_lines, CAST(SUM(n) AS BIGINT) AS fact_lines,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS staging_sales,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4)) * CAST(n AS INTEGER)), 0) AS DOUBLE) AS fact_sales
FROM marked WHERE n <> 1 GROUP BY ALL"""
