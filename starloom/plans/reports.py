"""Report datasets: the numbers behind each report page.

Each dataset is one DataFrame with a ``breakdown`` (or ``level``) column that
says which grouping a row belongs to.  Where the breakdowns share one joined
fact they are computed in a single pass with grouping sets; ``grouping_id``
labels the rows, so a null attribute value is never confused with a subtotal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import mean_of, money_total, ratio
from starloom.plans.cubes import additive_fact, star_join
from starloom.plans.measures import MEASURES, filtered_fact, measure_source
from starloom.plans.retail import RETAIL_STAR_SQL, Star


def _labelled(rows: DataFrame, sets: list[tuple[str, list[str]]], cols: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate ``rows`` over grouping sets; add ``breakdown`` from each set's label.

    A set without columns is a plain aggregate, which gives its one row even when no row qualifies.
    """
    whole = [name for name, s in sets if not s]
    sets = [(name, s) for name, s in sets if s]
    agg = rows.groupingSets([s for _, s in sets], *cols).agg(F.grouping_id().alias("_g"), *aggs)
    width = len(cols)
    label = None
    for name, s in sets:
        gid = sum(1 << (width - 1 - cols.index(c)) for c in cols if c not in s)
        cond = F.col("_g") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    agg = agg.withColumn("breakdown", label)
    for name in whole:
        nulls = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols]
        total = rows.agg(*aggs).select(*nulls, F.lit(0).cast("long").alias("_g"), "*", F.lit(name).alias("breakdown"))
        agg = agg.unionByName(total)
    return agg


def _member(sets: list[tuple[str, list[str]]]) -> Column:
    out = None
    for name, s in sets:
        if not s:
            continue
        value = F.col(s[0]).cast("string")
        out = F.when(F.col("breakdown") == name, value) if out is None else out.when(F.col("breakdown") == name, value)
    return out


def sales_overview(star: Star, year: int | None = None) -> DataFrame:
    """Overall sales, profit and quantity, and sales by region, category, segment and year."""
    where = {"year": F.col("year") == year} if year is not None else None
    rows, m = measure_source(star, filtered_fact(star, where), ["dim_geog", "dim_product", "dim_customer", "dim_date"])
    sets = [
        ("total", []),
        ("region", ["region"]),
        ("category", ["product_category"]),
        ("segment", ["customer_segment"]),
        ("year", ["year"]),
    ]
    cols = ["region", "product_category", "customer_segment", "year"]
    agg = _labelled(
        rows,
        sets,
        cols,
        [m("total_sales").alias("total_sales"), m("total_profit").alias("total_profit"),
         m("total_quantity").alias("total_quantity")],
    )
    return agg.select("breakdown", _member(sets).alias("member"), "total_sales", "total_profit", "total_quantity")


def executive_summary(
    star: Star,
    region: str | None = None,
    date_from: dt.date = dt.date(2019, 1, 1),
    date_to: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Headline measures with margin, and sales by region, category and ship mode, under filters."""
    where = {"date_value": F.col("date_value").between(F.lit(date_from), F.lit(date_to))}
    if region is not None:
        where["region"] = F.col("region") == region
    rows, m = measure_source(star, filtered_fact(star, where), ["dim_geog", "dim_product", "dim_ship_mode"])
    sets = [("total", []), ("region", ["region"]), ("category", ["product_category"]), ("ship_mode", ["ship_mode"])]
    cols = ["region", "product_category", "ship_mode"]
    names = ["total_sales", "total_profit", "total_quantity", "profit_margin", "distinct_orders"]
    agg = _labelled(rows, sets, cols, [m(n).alias(n) for n in names])
    return agg.select("breakdown", _member(sets).alias("member"), *names)


def customer_volume(star: Star) -> DataFrame:
    """Order and line counts, members per segment and category, orders by category and ship mode.

    The two fact breakdowns come from one grouping-sets pass over the fact;
    member counts are counted on the dimensions.
    """
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    rows = star_join(star, "dim_product", "dim_ship_mode")
    sets = [("total", []), ("category_ship_mode", ["product_category", "ship_mode"])]
    facts = _labelled(
        rows,
        sets,
        ["product_category", "ship_mode"],
        [F.count_distinct("order_id").alias("distinct_orders"), F.count(F.lit(1)).alias("order_lines")],
    ).select(
        "breakdown",
        F.col("product_category").alias("member1"),
        F.col("ship_mode").alias("member2"),
        "distinct_orders",
        "order_lines",
        null_l.alias("members"),
    )
    segment = star["dim_customer"].groupBy("customer_segment").agg(F.count(F.lit(1)).alias("members")).select(
        F.lit("segment").alias("breakdown"), F.col("customer_segment").alias("member1"), null_s.alias("member2"),
        null_l.alias("distinct_orders"), null_l.alias("order_lines"), "members")
    category = star["dim_product"].groupBy("product_category").agg(F.count(F.lit(1)).alias("members")).select(
        F.lit("category").alias("breakdown"), F.col("product_category").alias("member1"), null_s.alias("member2"),
        null_l.alias("distinct_orders"), null_l.alias("order_lines"), "members")
    return facts.unionByName(segment).unionByName(category)


def sales_trends(star: Star) -> DataFrame:
    """Sales and quantity by region, and sales by month."""
    rows, m = measure_source(star, star.fact, ["dim_geog", "dim_date"])
    sets = [("region", ["region"]), ("month", ["year", "month"])]
    cols = ["region", "year", "month"]
    agg = _labelled(rows, sets, cols, [m("total_sales").alias("total_sales"), m("total_quantity").alias("total_quantity")])
    return agg.select("breakdown", "region", "year", "month", "total_sales", "total_quantity")


def product_profitability(star: Star) -> DataFrame:
    """Sales and profit by category and sub-category pair, category subtotals and a grand total."""
    rows, m = measure_source(star, star.fact, ["dim_product"])
    cols = ["product_category", "product_sub_category"]
    sets = [("sub_category", cols), ("category", cols[:1]), ("total", [])]
    agg = _labelled(rows, sets, cols, [m(n).alias(n) for n in ("total_sales", "total_profit", "profit_margin")])
    return agg.select(F.col("breakdown").alias("level"), "product_category", "product_sub_category", "total_sales",
                      "total_profit", "profit_margin")


def regional_performance(star: Star) -> DataFrame:
    """Orders, average discount and margin by region, and by state within region."""
    rows, m = measure_source(star, star.fact, ["dim_geog"])
    names = ["distinct_orders", "avg_discount", "total_sales", "total_profit", "profit_margin"]
    agg = rows.rollup("region", "state").agg(F.grouping_id().alias("_g"), *[m(n).alias(n) for n in names])
    level = F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "region")
    return agg.where(F.col("_g") != 3).select(level.alias("level"), "region", "state", *names)


def shipping_operations(star: Star) -> DataFrame:
    """Orders, quantity, average discount and lines by ship mode."""
    names = ["distinct_orders", "total_quantity", "avg_discount", "order_lines"]
    rows, m = measure_source(star, star.fact, ["dim_ship_mode"])
    return rows.groupBy("ship_mode").agg(*[m(n).alias(n) for n in names])


def shipping_lead_times(star: Star) -> DataFrame:
    """Days from order to shipment per ship mode: lines, average, least and greatest, early shipments."""
    rows = star_join(star, "dim_ship_mode", "dim_date").where(F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "date_value")
    return rows.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("order_lines"),
        mean_of(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        F.count_if(days < 0).alias("shipped_before_order"),
    )


def discount_impact(star: Star) -> DataFrame:
    """Lines, sales, profit and margin at each two-place discount level: the discount-margin trade-off."""
    names = ["order_lines", "total_sales", "total_profit", "profit_margin"]
    return star.fact.groupBy("discount").agg(*[MEASURES[n]().alias(n) for n in names])


def monthly_margin_trend(star: Star) -> DataFrame:
    """Sales, profit and margin per order month, to follow margin over time."""
    names = ["total_sales", "total_profit", "profit_margin"]
    return star_join(star, "dim_date").groupBy("year", "month").agg(*[MEASURES[n]().alias(n) for n in names])


def loss_making_products(star: Star) -> DataFrame:
    """Product members whose total profit is below zero, with their sales, profit and margin.

    The fact is totalled per product key first, so only the per-product totals
    meet the product dimension.
    """
    per_product = star.fact.groupBy("product_sk").agg(
        MEASURES["total_sales"]().alias("total_sales"), MEASURES["total_profit"]().alias("total_profit")
    )
    losers = per_product.where(F.col("total_profit") < 0)
    dims = star["dim_product"]
    return losers.join(dims, "product_sk").select(
        "product_sk", "product_id", "product_name", "product_category", "product_sub_category",
        "total_sales", "total_profit", ratio("total_profit", "total_sales").alias("profit_margin"),
    )


# The four ship modes shown as crosstab columns: (value, column name).
SHIP_MODE_COLUMNS = [
    ("Standard Class", "standard_class"),
    ("Second Class", "second_class"),
    ("First Class", "first_class"),
    ("Same Day", "same_day"),
]


def category_ship_crosstab(star: Star) -> DataFrame:
    """Sales with categories as rows and the four ship modes as columns."""
    dims = ("dim_product", "dim_ship_mode")
    fact, totalled = additive_fact(star, dims)
    total = (lambda sales: F.sum(sales).cast("double")) if totalled else money_total
    return star_join(star, *dims, fact=fact).groupBy("product_category").agg(
        *[total(F.when(F.col("ship_mode") == v, F.col("sales"))).alias(n) for v, n in SHIP_MODE_COLUMNS]
    )


def profitability_deep_dive(star: Star) -> DataFrame:
    """Margin by category, profit against discount by sub-category, and profit by month."""
    rows, m = measure_source(star, star.fact, ["dim_product", "dim_date"])
    sets = [("category", ["product_category"]), ("sub_category", ["product_sub_category"]),
            ("month", ["year", "month"])]
    cols = ["product_category", "product_sub_category", "year", "month"]
    agg = _labelled(rows, sets, cols, [m(n).alias(n) for n in
                                       ("total_profit", "total_sales", "profit_margin", "avg_discount")])
    b = F.col("breakdown")
    return agg.select(
        "breakdown",
        _member(sets[:2]).alias("member"),
        F.when(b == "month", F.col("year")).alias("year"),
        F.when(b == "month", F.col("month")).alias("month"),
        "total_profit",
        F.when(b == "category", F.col("total_sales")).alias("total_sales"),
        F.when(b == "category", F.col("profit_margin")).alias("profit_margin"),
        F.when(b == "sub_category", F.col("avg_discount")).alias("avg_discount"),
    )


_S = "CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE)"
_P = "CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE)"
_Q = "CAST(SUM(f.qty) AS BIGINT)"
_MARGIN = f"CASE WHEN SUM(CAST(f.sales AS DECIMAL(18,4))) <> 0 THEN {_P} / {_S} END"
_AVGD = "CASE WHEN COUNT(f.discount) > 0 THEN CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) END"
_DO = "CAST(COUNT(DISTINCT f.order_id) AS BIGINT)"
_STAR4 = """fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_product p ON f.product_sk = p.product_sk
  JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_date d ON f.order_date_sk = d.date_sk"""

SALES_OVERVIEW_SQL = RETAIL_STAR_SQL + f"""
SELECT 'total' AS breakdown, CAST(NULL AS VARCHAR) AS member, {_S} AS total_sales, {_P} AS total_profit,
       {_Q} AS total_quantity FROM {_STAR4}
UNION ALL SELECT 'region', g.region, {_S}, {_P}, {_Q} FROM {_STAR4} GROUP BY g.region
UNION ALL SELECT 'category', p.product_category, {_S}, {_P}, {_Q} FROM {_STAR4} GROUP BY p.product_category
UNION ALL SELECT 'segment', c.customer_segment, {_S}, {_P}, {_Q} FROM {_STAR4} GROUP BY c.customer_segment
UNION ALL SELECT 'year', CAST(d.year AS VARCHAR), {_S}, {_P}, {_Q} FROM {_STAR4} GROUP BY d.year"""
_EXEC = """fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_product p ON f.product_sk = p.product_sk
  JOIN dim_ship_mode m ON f.ship_mode_sk = m.ship_mode_sk JOIN dim_date d ON f.order_date_sk = d.date_sk
  WHERE d.date_value BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'"""
EXECUTIVE_SUMMARY_SQL = RETAIL_STAR_SQL + f"""
SELECT 'total' AS breakdown, CAST(NULL AS VARCHAR) AS member, {_S} AS total_sales, {_P} AS total_profit,
       {_Q} AS total_quantity, {_MARGIN} AS profit_margin, {_DO} AS distinct_orders FROM {_EXEC}
UNION ALL SELECT 'region', g.region, {_S}, {_P}, {_Q}, {_MARGIN}, {_DO} FROM {_EXEC} GROUP BY g.region
UNION ALL SELECT 'category', p.product_category, {_S}, {_P}, {_Q}, {_MARGIN}, {_DO} FROM {_EXEC}
  GROUP BY p.product_category
UNION ALL SELECT 'ship_mode', m.ship_mode, {_S}, {_P}, {_Q}, {_MARGIN}, {_DO} FROM {_EXEC} GROUP BY m.ship_mode"""
CUSTOMER_VOLUME_SQL = RETAIL_STAR_SQL + f"""
SELECT 'total' AS breakdown, CAST(NULL AS VARCHAR) AS member1, CAST(NULL AS VARCHAR) AS member2,
       {_DO} AS distinct_orders, CAST(COUNT(*) AS BIGINT) AS order_lines, CAST(NULL AS BIGINT) AS members
FROM fact_order_item f
UNION ALL SELECT 'segment', customer_segment, NULL, NULL, NULL, COUNT(*) FROM dim_customer GROUP BY customer_segment
UNION ALL SELECT 'category', product_category, NULL, NULL, NULL, COUNT(*) FROM dim_product GROUP BY product_category
UNION ALL SELECT 'category_ship_mode', p.product_category, m.ship_mode, {_DO}, COUNT(*), NULL
FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_ship_mode m ON f.ship_mode_sk = m.ship_mode_sk GROUP BY p.product_category, m.ship_mode"""
_GD = "fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_date d ON f.order_date_sk = d.date_sk"
SALES_TRENDS_SQL = RETAIL_STAR_SQL + f"""
SELECT 'region' AS breakdown, g.region, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       {_S} AS total_sales, {_Q} AS total_quantity FROM {_GD} GROUP BY g.region
UNION ALL SELECT 'month', NULL, d.year, d.month, {_S}, {_Q} FROM {_GD} GROUP BY d.year, d.month"""
_FP = "fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk"
PRODUCT_PROFITABILITY_SQL = RETAIL_STAR_SQL + f"""
SELECT 'sub_category' AS level, p.product_category, p.product_sub_category, {_S} AS total_sales,
       {_P} AS total_profit, {_MARGIN} AS profit_margin FROM {_FP} GROUP BY p.product_category, p.product_sub_category
UNION ALL SELECT 'category', p.product_category, NULL, {_S}, {_P}, {_MARGIN} FROM {_FP} GROUP BY p.product_category
UNION ALL SELECT 'total', NULL, NULL, {_S}, {_P}, {_MARGIN} FROM {_FP}"""
_FG = "fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk"
REGIONAL_PERFORMANCE_SQL = RETAIL_STAR_SQL + f"""
SELECT 'region' AS level, g.region, CAST(NULL AS VARCHAR) AS state, {_DO} AS distinct_orders, {_AVGD} AS avg_discount,
       {_S} AS total_sales, {_P} AS total_profit, {_MARGIN} AS profit_margin FROM {_FG} GROUP BY g.region
UNION ALL SELECT 'state', g.region, g.state, {_DO}, {_AVGD}, {_S}, {_P}, {_MARGIN} FROM {_FG} GROUP BY g.region, g.state"""
SHIPPING_OPERATIONS_SQL = RETAIL_STAR_SQL + f"""
SELECT m.ship_mode, {_DO} AS distinct_orders, {_Q} AS total_quantity, {_AVGD} AS avg_discount,
       CAST(COUNT(*) AS BIGINT) AS order_lines
FROM fact_order_item f JOIN dim_ship_mode m ON f.ship_mode_sk = m.ship_mode_sk GROUP BY m.ship_mode"""
CATEGORY_SHIP_CROSSTAB_SQL = RETAIL_STAR_SQL + "\nSELECT p.product_category, " + ", ".join(
    f"CAST(SUM(CASE WHEN m.ship_mode = '{v}' THEN CAST(f.sales AS DECIMAL(18,4)) END) AS DOUBLE) AS {n}"
    for v, n in SHIP_MODE_COLUMNS
) + """
FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_ship_mode m ON f.ship_mode_sk = m.ship_mode_sk GROUP BY p.product_category"""
_PD = "fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk JOIN dim_date d ON f.order_date_sk = d.date_sk"
PROFITABILITY_DEEP_DIVE_SQL = RETAIL_STAR_SQL + f"""
SELECT 'category' AS breakdown, p.product_category AS member, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS month, {_P} AS total_profit, {_S} AS total_sales, {_MARGIN} AS profit_margin,
       CAST(NULL AS DOUBLE) AS avg_discount FROM {_PD} GROUP BY p.product_category
UNION ALL SELECT 'sub_category', p.product_sub_category, NULL, NULL, {_P}, NULL, NULL, {_AVGD} FROM {_PD}
  GROUP BY p.product_sub_category
UNION ALL SELECT 'month', NULL, d.year, d.month, {_P}, NULL, NULL, NULL FROM {_PD} GROUP BY d.year, d.month"""
SHIPPING_LEAD_TIMES_SQL = RETAIL_STAR_SQL + """
SELECT m.ship_mode, CAST(COUNT(*) AS BIGINT) AS order_lines,
       CAST(SUM(date_diff('day', d.date_value, f.ship_date)) AS DOUBLE) / COUNT(*) AS avg_days,
       CAST(MIN(date_diff('day', d.date_value, f.ship_date)) AS INTEGER) AS min_days,
       CAST(MAX(date_diff('day', d.date_value, f.ship_date)) AS INTEGER) AS max_days,
       CAST(COUNT(*) FILTER (WHERE f.ship_date < d.date_value) AS BIGINT) AS shipped_before_order
FROM fact_order_item f JOIN dim_ship_mode m ON f.ship_mode_sk = m.ship_mode_sk
JOIN dim_date d ON f.order_date_sk = d.date_sk
WHERE f.ship_date IS NOT NULL GROUP BY m.ship_mode"""
DISCOUNT_IMPACT_SQL = RETAIL_STAR_SQL + f"""
SELECT f.discount, CAST(COUNT(*) AS BIGINT) AS order_lines, {_S} AS total_sales, {_P} AS total_profit,
       {_MARGIN} AS profit_margin
FROM fact_order_item f GROUP BY f.discount"""
MONTHLY_MARGIN_TREND_SQL = RETAIL_STAR_SQL + f"""
SELECT d.year, d.month, {_S} AS total_sales, {_P} AS total_profit, {_MARGIN} AS profit_margin
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk GROUP BY d.year, d.month"""
LOSS_MAKING_PRODUCTS_SQL = RETAIL_STAR_SQL + f"""
SELECT p.product_sk, p.product_id, p.product_name, p.product_category, p.product_sub_category,
       {_S} AS total_sales, {_P} AS total_profit, {_MARGIN} AS profit_margin
FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY p.product_sk, p.product_id, p.product_name, p.product_category, p.product_sub_category
HAVING SUM(CAST(f.profit AS DECIMAL(18,4))) < 0"""
