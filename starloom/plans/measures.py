"""Business measures evaluated under any grouping and filter.

A measure is a named aggregate ``Column``.  ``evaluate`` joins only the
dimensions whose attributes are grouped on; dimensions used only to filter are
reduced to the matching surrogate keys and applied with a semi-join, so
filters on dimension attributes reach the fact without widening it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import exact_sum, mean_of, money_total, ratio
from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast
from starloom.plans.cubes import DIM_FACT_KEY, FACT_KEYS, MEGA_COLUMNS, MEGA_CUBE_SQL, broadcastable, star_join
from starloom.plans.retail import RETAIL_STAR_SQL, Star


def _margin() -> Column:
    return ratio(exact_sum("profit").cast("double"), exact_sum("sales").cast("double"))


# The seven measures of the semantic model, in their published order.
MEASURES: dict[str, Callable[[], Column]] = {
    "total_sales": lambda: money_total("sales"),
    "total_quantity": lambda: F.sum("qty").cast("bigint"),
    "total_profit": lambda: money_total("profit"),
    "profit_margin": _margin,
    "avg_discount": lambda: mean_of("discount"),
    "order_lines": lambda: F.count(F.lit(1)),
    "distinct_orders": lambda: F.count_distinct("order_id"),
}

# Dimension holding each attribute that a report may group or filter on.
ATTRIBUTE_DIMENSION = {
    "ship_mode": "dim_ship_mode",
    "country": "dim_geog",
    "region": "dim_geog",
    "state": "dim_geog",
    "city": "dim_geog",
    "postal_code": "dim_geog",
    "product_id": "dim_product",
    "product_name": "dim_product",
    "product_category": "dim_product",
    "product_sub_category": "dim_product",
    "customer_id": "dim_customer",
    "customer_name": "dim_customer",
    "customer_segment": "dim_customer",
    "date_value": "dim_date",
    "day": "dim_date",
    "week": "dim_date",
    "month": "dim_date",
    "quarter": "dim_date",
    "year": "dim_date",
}


def measure_columns(names: Sequence[str]) -> list[Column]:
    return [MEASURES[n]().alias(n) for n in names]


def filtered_fact(star: Star, where: dict[str, Column] | None = None) -> DataFrame:
    """The fact restricted by conditions on dimension attributes, via semi-joins on keys."""
    fact = star.fact
    by_dim: dict[str, list[Column]] = {}
    for attr, cond in (where or {}).items():
        by_dim.setdefault(ATTRIBUTE_DIMENSION[attr], []).append(cond)
    for dim, conds in by_dim.items():
        fk = DIM_FACT_KEY[dim]
        key = FACT_KEYS[fk][1]
        keep = star[dim]
        for c in conds:
            keep = keep.where(c)
        keep = maybe_broadcast(keep.select(F.col(key).alias(fk)), star.rows.get(dim), DEFAULT_BROADCAST_ROWS)
        fact = fact.join(keep, fk, "left_semi")
    return fact


def evaluate(
    star: Star,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    where: dict[str, Column] | None = None,
) -> DataFrame:
    """Any measures by any dimension attributes, under conditions on attributes."""
    fact = filtered_fact(star, where)
    dims = []
    for attr in by:
        d = ATTRIBUTE_DIMENSION[attr]
        if d not in dims:
            dims.append(d)
    if dims and not all(broadcastable(star, d) for d in dims):
        return _evaluate_totalled(star, fact, dims, measures, by)
    rows = star_join(star, *dims, fact=fact)
    if by:
        return rows.groupBy(*by).agg(*measure_columns(measures))
    return rows.agg(*measure_columns(measures))


# Each measure re-expressed over per-(keys, order) totals.
_FROM_TOTALS: dict[str, Callable[[], Column]] = {
    "total_sales": lambda: F.sum("sales").cast("double"),
    "total_quantity": lambda: F.sum("qty").cast("bigint"),
    "total_profit": lambda: F.sum("profit").cast("double"),
    "profit_margin": lambda: ratio(F.sum("profit").cast("double"), F.sum("sales").cast("double")),
    "avg_discount": lambda: F.when(F.sum("_dn") > 0, F.sum("_dsum").cast("double") / F.sum("_dn")),
    "order_lines": lambda: F.sum("_lines").cast("bigint"),
    "distinct_orders": lambda: F.count_distinct("order_id"),
}


def measure_source(
    star: Star, fact: DataFrame, dims: list[str]
) -> tuple[DataFrame, Callable[[str], Column]]:
    """Rows for measures over ``dims`` and the way to compute each named measure on them.

    When every dimension is broadcast the rows are the joined fact lines.
    Otherwise the fact is first totalled per (dimension keys, order id) and
    the measures are re-expressed over those totals, which keeps them exact.
    """
    if dims and not all(broadcastable(star, d) for d in dims):
        keys = [DIM_FACT_KEY[d] for d in dims]
        totalled = fact.groupBy(*keys, "order_id").agg(
            F.sum("qty").alias("qty"),
            exact_sum("sales").alias("sales"),
            exact_sum("profit").alias("profit"),
            F.sum("discount").alias("_dsum"),
            F.count("discount").alias("_dn"),
            F.count(F.lit(1)).alias("_lines"),
        )
        return star_join(star, *dims, fact=totalled), lambda m: _FROM_TOTALS[m]()
    return star_join(star, *dims, fact=fact), lambda m: MEASURES[m]()


def _evaluate_totalled(star: Star, fact: DataFrame, dims: list[str], measures, by) -> DataFrame:
    """``evaluate`` for dimensions too large to broadcast.

    The fact is first totalled per (dimension keys, order id): sums and counts
    stay exact, and distinct orders are still counted on order ids, while
    only the totals are shuffled into the joins.
    """
    keys = [DIM_FACT_KEY[d] for d in dims]
    totalled = fact.groupBy(*keys, "order_id").agg(
        F.sum("qty").alias("qty"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
        F.sum("discount").alias("_dsum"),
        F.count("discount").alias("_dn"),
        F.count(F.lit(1)).alias("_lines"),
    )
    rows = star_join(star, *dims, fact=totalled)
    return rows.groupBy(*by).agg(*[_FROM_TOTALS[m]().alias(m) for m in measures])


def measure_totals(star: Star) -> DataFrame:
    """The seven measures over the whole fact, as one row."""
    return evaluate(star)


def measures_by_region_year(star: Star, category: str = "Technology") -> DataFrame:
    """All seven measures by region and order year for one product category."""
    return evaluate(star, by=("region", "year"), where={"product_category": F.col("product_category") == category})


_DRILL_MEASURES = ("total_sales", "total_quantity", "total_profit", "order_lines", "distinct_orders")
# grouping_id of each drill level over rollup(year, quarter, month, date_value).
_LEVEL_IDS = {7: "year", 3: "quarter", 1: "month", 0: "day"}


def _level(gid: Column) -> Column:
    out = None
    for g, name in _LEVEL_IDS.items():
        out = F.when(gid == g, F.lit(name)) if out is None else out.when(gid == g, F.lit(name))
    return out


def _drill(rows: DataFrame, d: Column) -> DataFrame:
    parts = rows.select(
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        d.alias("date_value"),
        "sales",
        "qty",
        "profit",
        "order_id",
    )
    agg = parts.rollup("year", "quarter", "month", "date_value").agg(
        F.grouping_id().alias("_g"), *measure_columns(_DRILL_MEASURES)
    )
    return agg.where(F.col("_g") != 15).select(
        _level(F.col("_g")).alias("level"),
        "year",
        "quarter",
        "month",
        F.dayofmonth("date_value").alias("day"),
        "date_value",
        *_DRILL_MEASURES,
    )


def order_date_drill(star: Star) -> DataFrame:
    """Measures at year, quarter, month and day of the order date (no grand total)."""
    rows = star_join(star, "dim_date")
    return _drill(rows, F.col("date_value"))


def ship_date_drill(star: Star) -> DataFrame:
    """Measures at each level of the ship date; the calendar parts come from the ship date itself,
    so ship dates outside the order-date calendar count normally."""
    rows = star.fact.where(F.col("ship_date").isNotNull())
    return _drill(rows, F.col("ship_date"))


def top_bottom_n(star: Star, by: str = "product_sub_category", measure: str = "total_profit", n: int = 5) -> DataFrame:
    """The n greatest and n smallest groups by a measure; ties by group ascending."""
    agg = evaluate(star, (measure,), by=(by,)).where(F.col(measure).isNotNull())
    parts = []
    for direction, order in (
        ("top", [F.col(measure).desc(), F.col(by).asc_nulls_first()]),
        ("bottom", [F.col(measure).asc(), F.col(by).asc_nulls_first()]),
    ):
        picked = agg.orderBy(*order).limit(n)
        parts.append(
            picked.select(
                F.lit(direction).alias("direction"),
                F.row_number().over(Window.orderBy(*order)).alias("position"),
                by,
                measure,
            )
        )
    return parts[0].unionByName(parts[1])


def year_over_year_monthly(star: Star) -> DataFrame:
    """Each (year, month) against the same month one year earlier; gaps are never bridged."""
    monthly = star_join(star, "dim_date").groupBy("year", "month").agg(money_total("sales").alias("total_sales"))
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("total_sales").alias("prior_year_sales")
    )
    out = monthly.join(prior, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "total_sales",
        "prior_year_sales",
        ratio(F.col("total_sales") - F.col("prior_year_sales"), F.col("prior_year_sales")).alias("yoy_change"),
    )


def approx_distinct_orders_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per order month from a HyperLogLog++ sketch.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well inside 5% while the sketch stays a few kilobytes per month.
    """
    return (
        star_join(star, "dim_date")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"))
    )


def paginate(df: DataFrame, order: Sequence[str], offset: int, n: int) -> DataFrame:
    """Rows offset+1 .. offset+n of a unique order, with their 1-based position.

    Spark keeps only the first offset+n rows per partition (a top-k), so the
    whole frame is never sorted in one task.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    page = df.orderBy(*cols).offset(offset).limit(n)
    return page.select(
        (F.row_number().over(Window.orderBy(*cols)) + F.lit(offset)).cast("bigint").alias("position"), *df.columns
    )


def mega_cube_page(mega: DataFrame, offset: int = 1000, n: int = 100) -> DataFrame:
    return paginate(mega.select(*MEGA_COLUMNS), ["date_sk", "geog_sk", "product_sk", "customer_sk"], offset, n)


_M7_SQL = """
       CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(f.qty) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
       CASE WHEN SUM(CAST(f.sales AS DECIMAL(18,4))) <> 0
            THEN CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) / CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE)
       END AS profit_margin,
       CASE WHEN COUNT(f.discount) > 0 THEN CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) END AS avg_discount,
       CAST(COUNT(*) AS BIGINT) AS order_lines,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS distinct_orders"""

MEASURE_TOTALS_SQL = RETAIL_STAR_SQL + f"SELECT {_M7_SQL} FROM fact_order_item f"
MEASURES_BY_REGION_YEAR_SQL = RETAIL_STAR_SQL + f"""
SELECT g.region, d.year, {_M7_SQL}
FROM fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_date d ON f.order_date_sk = d.date_sk
JOIN dim_product p ON f.product_sk = p.product_sk
WHERE p.product_category = 'Technology'
GROUP BY g.region, d.year"""

_DRILL_SQL = """
       CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(f.qty) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
       CAST(COUNT(*) AS BIGINT) AS order_lines,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS distinct_orders"""


def _drill_sql(source: str, date_expr: str) -> str:
    y, q, m = (f"CAST({fn}({date_expr}) AS INTEGER)" for fn in ("year", "quarter", "month"))
    dd = f"CAST(day({date_expr}) AS INTEGER)"
    return f"""
SELECT 'year' AS level, {y} AS year, CAST(NULL AS INTEGER) AS quarter, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS INTEGER) AS day, CAST(NULL AS DATE) AS date_value, {_DRILL_SQL}
FROM {source} GROUP BY {y}
UNION ALL
SELECT 'quarter', {y}, {q}, NULL, NULL, NULL, {_DRILL_SQL} FROM {source} GROUP BY {y}, {q}
UNION ALL
SELECT 'month', {y}, {q}, {m}, NULL, NULL, {_DRILL_SQL} FROM {source} GROUP BY {y}, {q}, {m}
UNION ALL
SELECT 'day', {y}, {q}, {m}, {dd}, {date_expr}, {_DRILL_SQL} FROM {source} GROUP BY {date_expr}"""


ORDER_DATE_DRILL_SQL = RETAIL_STAR_SQL + _drill_sql(
    "fact_order_item f JOIN dim_date dd ON f.order_date_sk = dd.date_sk", "dd.date_value"
)
SHIP_DATE_DRILL_SQL = RETAIL_STAR_SQL + _drill_sql(
    "(SELECT * FROM fact_order_item WHERE ship_date IS NOT NULL) f", "f.ship_date"
)
TOP_BOTTOM_SUBCATEGORIES_SQL = RETAIL_STAR_SQL + """, agg AS (
  SELECT p.product_sub_category, CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit
  FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
  GROUP BY p.product_sub_category HAVING SUM(f.profit) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_profit DESC, product_sub_category NULLS FIRST) AS t,
            row_number() OVER (ORDER BY total_profit ASC, product_sub_category NULLS FIRST) AS b
  FROM agg)
SELECT 'top' AS direction, CAST(t AS INTEGER) AS position, product_sub_category, total_profit FROM ranked WHERE t <= 5
UNION ALL
SELECT 'bottom', CAST(b AS INTEGER), product_sub_category, total_profit FROM ranked WHERE b <= 5"""
YEAR_OVER_YEAR_MONTHLY_SQL = RETAIL_STAR_SQL + """, m AS (
  SELECT d.year, d.month, CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
  FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk GROUP BY d.year, d.month)
SELECT a.year, a.month, a.total_sales, b.total_sales AS prior_year_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) / b.total_sales END AS yoy_change
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month"""
MEGA_CUBE_PAGE_SQL = (
    RETAIL_STAR_SQL
    + ", mega AS ("
    + MEGA_CUBE_SQL[len(RETAIL_STAR_SQL):]
    + """), ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY date_sk, geog_sk, product_sk, customer_sk) AS BIGINT) AS position, *
  FROM mega)
SELECT * FROM ordered WHERE position > 1000 AND position <= 1100"""
)
