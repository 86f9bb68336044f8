"""Cubes: ``GROUP BY`` views of the star at one grain, and the same totals by other routes.

Dimensions are joined on surrogate keys.  Each dimension carries its exact
member count, so it is broadcast only within a checked size; otherwise the
fact is first aggregated on the surrogate keys (dimension keys are unique, so
this is exact) and only the aggregate is shuffled into the join.  Money is
summed exactly (see ``starloom.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.functions.dates import week_iso, week_us
from starloom.functions.money import MONEY, exact_sum, mean_of, money_total, ratio, rounded_total
from starloom.operators.facts import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, maybe_broadcast
from starloom.plans.retail import MULTIPLYING, RETAIL_STAR_SQL, Star

# fact column -> (dimension, dimension key)
FACT_KEYS = {
    "customer_sk": ("dim_customer", "customer_sk"),
    "product_sk": ("dim_product", "product_sk"),
    "ship_mode_sk": ("dim_ship_mode", "ship_mode_sk"),
    "geog_sk": ("dim_geog", "geog_sk"),
    "order_date_sk": ("dim_date", "date_sk"),
}
DIM_FACT_KEY = {d: f for f, (d, _) in FACT_KEYS.items()}


def star_join(star: Star, *dims: str, fact: DataFrame | None = None) -> DataFrame:
    """The fact inner-joined to the named dimensions on their surrogate keys."""
    out = star.fact if fact is None else fact
    for d in dims:
        fk = DIM_FACT_KEY[d]
        key = FACT_KEYS[fk][1]
        side = star[d].withColumnRenamed(key, "_dim_key")
        side = maybe_broadcast(side, star.rows.get(d), DEFAULT_BROADCAST_ROWS, star.sizes.get(d))
        out = out.join(side, out[fk] == side["_dim_key"]).drop("_dim_key")
    return out


def single_lines(star: Star, *dims: str) -> DataFrame:
    """Order lines that do not multiply by the members of ``dims`` yet; ``member_join`` makes up for it.

    All lines of one lookup key have the same members, so they can be totalled under the smallest
    one and the total repeated for each.  A star without ``lines`` gives its fact.
    """
    if star.lines is None:
        return star.fact
    rows, later = star.lines, [DIM_FACT_KEY[d] for d in dims]
    for key in (x.fact_key for x in MULTIPLYING):
        rows = rows.withColumn(key, F.col(key)[0] if key in later else F.explode(key))
    return rows


def member_join(star: Star, rows: DataFrame, dim: str, *attributes: str) -> DataFrame:
    """Rows keyed as in ``single_lines``, once for every member of ``dim`` with its key and attributes."""
    lookup = next(x for x in MULTIPLYING if x.dimension == dim)
    members = star[dim].withColumn("_member", F.struct(lookup.key, *attributes))
    if star.lines is None:
        members = members.select(F.col(lookup.key).alias("_first"), F.array("_member").alias("_members"))
    else:
        members = members.groupBy(*[d for _, d in lookup.pairs])
        members = members.agg(F.min(lookup.key).alias("_first"), F.collect_list("_member").alias("_members"))
    members = maybe_broadcast(members.select("_first", "_members"), star.rows.get(dim), DEFAULT_BROADCAST_ROWS, star.sizes.get(dim))
    joined = rows.join(members, rows[lookup.fact_key] == members["_first"])
    return joined.select(*[rows[c] for c in rows.columns if c != lookup.fact_key], F.inline("_members"))


def totals(qty: str = "qty") -> list:
    """total_qty and exact total_sales."""
    return [F.sum(qty).cast("bigint").alias("total_qty"), money_total("sales").alias("total_sales")]


def broadcastable(star: Star, dim: str) -> bool:
    """Whether a dimension's checked size allows broadcasting it."""
    rows, size = star.rows.get(dim), star.sizes.get(dim)
    return rows is not None and 0 <= rows <= DEFAULT_BROADCAST_ROWS and (size is None or size <= DEFAULT_BROADCAST_BYTES)


def additive_fact(star: Star, dims: tuple[str, ...]) -> tuple[DataFrame, bool]:
    """The fact ready for additive cubes over ``dims``.

    When every dimension is broadcast, the fact is joined as it is.  When one
    is too large, the fact is first totalled on the dimensions' keys (exact,
    since each key is one member), so only per-key totals are shuffled into
    the joins.  Returns the frame and whether it holds per-key totals.
    """
    if all(broadcastable(star, d) for d in dims):
        return star.fact, False
    keys = [DIM_FACT_KEY[d] for d in dims]
    totalled = star.fact.groupBy(*keys).agg(
        F.sum("qty").cast("bigint").alias("qty"), exact_sum("sales").alias("sales")
    )
    return totalled, True


def _totals(totalled: bool) -> list:
    if not totalled:
        return totals()
    return [F.sum("qty").cast("bigint").alias("total_qty"), F.sum("sales").cast("double").alias("total_sales")]


def _sales(totalled: bool):
    return (F.sum("sales") if totalled else exact_sum("sales")).cast("double")


def _additive_rows(star: Star, *dims: str) -> tuple[DataFrame, bool]:
    fact, totalled = additive_fact(star, dims)
    return star_join(star, *dims, fact=fact), totalled


def date_sales(star: Star) -> DataFrame:
    """Totals per order-date key, aggregated on the fact before any join."""
    return star.fact.groupBy("order_date_sk").agg(*totals())


def cube0(star: Star) -> DataFrame:
    """Daily cube: totals per calendar day with its day, week, month, quarter and year."""
    daily = date_sales(star)
    cal = maybe_broadcast(star["dim_date"], star.rows.get("dim_date"), DEFAULT_BROADCAST_ROWS, star.sizes.get("dim_date"))
    return daily.join(cal, daily["order_date_sk"] == cal["date_sk"]).select(
        "date_value", "day", "week", "month", "quarter", "year", "total_qty", "total_sales"
    )


def _cube1(star: Star, *time: str) -> DataFrame:
    """Lines are totalled per customer, place and time before they multiply by the customer's members."""
    rows = member_join(star, single_lines(star, "dim_customer", "dim_geog"), "dim_geog", "region", "state", "city")
    rows = star_join(star, "dim_date", fact=rows).groupBy("customer_sk", "region", "state", "city", *time).agg(*totals())
    rows = member_join(star, rows, "dim_customer", "customer_name")
    return rows.select("customer_sk", "customer_name", "region", "state", "city", *time, "total_qty", "total_sales")


def cube1(star: Star) -> DataFrame:
    """Totals per customer member, region, state, city, year and quarter."""
    return _cube1(star, "year", "quarter")


def cube1_all_years(star: Star) -> DataFrame:
    """cube1 without year: the quarters of all years pool together."""
    return _cube1(star, "quarter")


def _cube2(star: Star, iso: bool) -> DataFrame:
    rows, totalled = _additive_rows(star, "dim_date", "dim_product", "dim_customer", "dim_geog")
    week = week_iso("date_value") if iso else F.col("week")
    return rows.groupBy(
        "year", week.alias("week"), "product_category", "customer_segment", "region"
    ).agg(*_totals(totalled))


def cube2(star: Star) -> DataFrame:
    """Weekly cube by category, segment and region with US weeks."""
    return _cube2(star, iso=False)


def cube2_iso(star: Star) -> DataFrame:
    """cube2 with the ISO week paired with the calendar year of the date."""
    return _cube2(star, iso=True)


def cube3(star: Star) -> DataFrame:
    """Yearly sales and quantity by product category."""
    rows, totalled = _additive_rows(star, "dim_product", "dim_date")
    return rows.groupBy("product_category", "year").agg(*_totals(totalled))


def _segment_sales(star: Star, fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact if fact is None else fact
    per_member = fact.groupBy("customer_sk").agg(exact_sum("sales").alias("_sales"))
    dim = star["dim_customer"].select("customer_sk", "customer_segment")
    joined = dim.join(per_member, "customer_sk", "left")
    return joined.groupBy("customer_segment").agg(
        F.coalesce(F.round(F.sum("_sales"), 0), F.lit(0).cast(MONEY)).cast("double").alias("total_sales")
    )


def customer_segment_sales(star: Star) -> DataFrame:
    """Sales per segment rounded to whole units; segments without sales show 0."""
    return _segment_sales(star)


def customer_segment_sales_over(star: Star, fact: DataFrame, dim_customer: DataFrame | None = None) -> DataFrame:
    """customer_segment_sales over another version of the fact or of the customer dimension."""
    if dim_customer is not None:
        tables = {**star.tables, "dim_customer": dim_customer}
        star = Star(star.staging, tables, star.rows, star.version, star.store, star.sizes)
    return _segment_sales(star, fact)


MEGA_KEYS = [
    "date_sk",
    "year",
    "month",
    "week",
    "geog_sk",
    "region",
    "product_sk",
    "product_category",
    "product_sub_category",
    "customer_sk",
    "customer_segment",
]
MEGA_COLUMNS = MEGA_KEYS + ["total_sales", "total_qty", "total_profit", "avg_discount", "transaction_count"]


def mega_cube(star: Star) -> DataFrame:
    """Sales, quantity, profit, average discount and line count per day, place, product, customer."""
    return weighted_mega_cube(star).select(*MEGA_COLUMNS)


def weighted_mega_cube(star: Star) -> DataFrame:
    """The all-purpose cube with ``discount_count``, the lines that its average discount stands for.

    Order lines are totalled on their four keys first; only the totals multiply by
    members and take their attributes, the customer's last, as customers have the most members.
    """
    lines = single_lines(star, "dim_geog", "dim_product", "dim_customer")
    agg = lines.groupBy("order_date_sk", "geog_sk", "product_sk", "customer_sk").agg(
        money_total("sales").alias("total_sales"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        money_total("profit").alias("total_profit"),
        mean_of("discount").alias("avg_discount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("discount").alias("discount_count"),
    )
    rows = member_join(star, star_join(star, "dim_date", fact=agg), "dim_geog", "region")
    rows = member_join(star, rows, "dim_product", "product_category", "product_sub_category")
    rows = member_join(star, rows, "dim_customer", "customer_segment")
    return rows.withColumnRenamed("order_date_sk", "date_sk").select(*MEGA_COLUMNS, "discount_count")


def mega_cube_monthly(star: Star) -> DataFrame:
    """Monthly totals by region, customer segment and product category."""
    rows, totalled = _additive_rows(star, "dim_date", "dim_geog", "dim_customer", "dim_product")
    return rows.groupBy("year", "month", "region", "customer_segment", "product_category").agg(*_totals(totalled))


def cube1_slice(cube1_rows: DataFrame, regions=("East", "West")) -> DataFrame:
    """cube1 rows of the given regions, customer name shown as name, without re-aggregating."""
    return cube1_rows.where(F.col("region").isin(*regions)).select(
        F.col("customer_name").alias("name"), "region", "state", "city", "quarter", "total_qty", "total_sales"
    )


# Straight from staging, without lookups.


def cube1_from_staging(staging: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return staging.groupBy(
        "customer_id", "customer_name", "region", "state", "city", F.year(d).alias("year"), F.quarter(d).alias("quarter")
    ).agg(*totals(qty="quantity"))


def cube2_from_staging(staging: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return staging.groupBy(
        F.year(d).alias("year"), week_us(d).alias("week"), "category", "segment", "region"
    ).agg(*totals(qty="quantity"))


def cube3_from_staging(staging: DataFrame) -> DataFrame:
    return staging.groupBy("category", F.year("order_date").alias("year")).agg(*totals(qty="quantity"))


# Measures that cannot be rolled up from a coarser cube's values.
NON_ADDITIVE = ("distinct_orders", "approx_orders")


def reaggregate(
    cube: DataFrame,
    keys: list[str],
    counts: tuple[str, ...] = (),
    money: tuple[str, ...] = (),
    weighted: dict[str, str] | None = None,
    ratios: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Roll a stored cube up to coarser ``keys``.

    ``counts`` are summed as integers and ``money`` exactly; each
    ``weighted`` mean is re-weighted by its count column over rows where the
    mean exists; ``ratios`` are recomputed from the rolled-up numerator and
    denominator.  Distinct counts do not add up across groups and are refused.
    """
    weighted, ratios = weighted or {}, ratios or {}
    asked = set(counts) | set(money) | set(weighted)
    refused = sorted(asked & set(NON_ADDITIVE))
    if refused:
        raise ValueError(f"cannot roll up non-additive measures: {refused}")
    aggs = [F.sum(c).cast("bigint").alias(c) for c in counts] + [money_total(c).alias(c) for c in money]
    for mean, weight in weighted.items():
        has = F.col(mean).isNotNull()
        aggs.append(F.sum(F.when(has, (F.col(mean) * F.col(weight)).cast("decimal(30,12)"))).cast("double").alias(f"_w_{mean}"))
        aggs.append(F.sum(F.when(has, F.col(weight))).cast("double").alias(f"_n_{mean}"))
    out = cube.groupBy(*keys).agg(*aggs)
    for mean in weighted:
        out = out.withColumn(mean, ratio(f"_w_{mean}", f"_n_{mean}")).drop(f"_w_{mean}", f"_n_{mean}")
    for name, (num, den) in ratios.items():
        out = out.withColumn(name, ratio(num, den))
    return out


def cube3_from_cube2(cube2_rows: DataFrame) -> DataFrame:
    """cube3 rolled up from the weekly cube; sales re-summed exactly."""
    return reaggregate(cube2_rows, ["product_category", "year"], counts=("total_qty",), money=("total_sales",))


def yearly_from_cube0(cube0_rows: DataFrame) -> DataFrame:
    return cube0_rows.groupBy("year").agg(
        F.sum("total_qty").cast("bigint").alias("yearly_total_qty"),
        rounded_total("total_sales", 2).alias("yearly_total_sales"),
    )


def yearly_from_staging(staging: DataFrame) -> DataFrame:
    return staging.groupBy(F.year("order_date").alias("year")).agg(
        F.sum("quantity").cast("bigint").alias("yearly_total_qty"),
        rounded_total("sales", 2).alias("yearly_total_sales"),
    )


def yearly_after_year(staging: DataFrame, after: int = 2021) -> DataFrame:
    """Yearly totals for order years strictly after ``after``.

    The filter is written as a date bound so that it reaches the Parquet scan.
    """
    bound = F.make_date(F.lit(after + 1), F.lit(1), F.lit(1))
    return (
        staging.where(F.col("order_date") >= bound)
        .groupBy(F.year("order_date").alias("year"))
        .agg(*totals(qty="quantity"))
    )


def orders_on_date(staging: DataFrame, day: str = "2021-03-15") -> DataFrame:
    """Every staged line of one order date (a point filter pushed to the scan)."""
    return staging.where(F.col("order_date") == F.lit(day).cast("date")).select(
        "row_id", "order_id", "customer_id", "product_id", "sales", "quantity", "file_name"
    )


def compare_cube3_routes(star: Star) -> DataFrame:
    """Rows where the star route and the staging route to yearly category totals differ."""

    def exact(df: DataFrame, cat: str, qty: str) -> DataFrame:
        return df.groupBy(F.col(cat).alias("product_category"), F.col("_year").alias("year")).agg(
            F.sum(qty).cast("bigint").alias("total_qty"),
            F.round(exact_sum("sales"), 2).cast(DecimalType(18, 2)).alias("total_sales"),
        )

    star_rows = exact(
        star_join(star, "dim_product", "dim_date").withColumnRenamed("year", "_year"), "product_category", "qty"
    )
    staging_rows = exact(
        star.staging.withColumn("_year", F.year("order_date")), "category", "quantity"
    )
    cols = ["product_category", "year", "total_qty", "total_sales"]
    return (
        star_rows.exceptAll(staging_rows)
        .select(F.lit("star_only").alias("side"), *cols)
        .unionByName(staging_rows.exceptAll(star_rows).select(F.lit("staging_only").alias("side"), *cols))
    )


def _ranked(df: DataFrame, order) -> DataFrame:
    """Number the rows of a small aggregate 1..n; its size is the domain of the grouping."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def sales_by_region(star: Star) -> DataFrame:
    rows, totalled = _additive_rows(star, "dim_geog")
    agg = rows.groupBy("region").agg(_sales(totalled).alias("total_sales"))
    return _ranked(agg, [F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_first()]).select(
        "position", "region", "total_sales"
    )


def sales_by_category(star: Star) -> DataFrame:
    rows, totalled = _additive_rows(star, "dim_product")
    agg = rows.groupBy("product_category").agg(_sales(totalled).alias("total_sales"))
    return _ranked(
        agg, [F.col("total_sales").desc_nulls_last(), F.col("product_category").asc_nulls_first()]
    ).select("position", "product_category", "total_sales")


def sales_by_segment(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Segment sales rounded to whole units; segments without fact rows are left out."""
    rows, totalled = _additive_rows(star, "dim_customer") if fact is None else (star_join(star, "dim_customer", fact=fact), False)
    total = F.sum("sales") if totalled else exact_sum("sales")
    agg = rows.groupBy("customer_segment").agg(F.round(total, 0).cast("double").alias("total_sales"))
    return _ranked(
        agg, [F.col("total_sales").desc_nulls_last(), F.col("customer_segment").asc_nulls_first()]
    ).select("position", "customer_segment", "total_sales")


def sales_by_year_segment(star: Star) -> DataFrame:
    rows, totalled = _additive_rows(star, "dim_date", "dim_customer")
    agg = rows.groupBy("year", "customer_segment").agg(_sales(totalled).alias("total_sales"))
    return _ranked(
        agg,
        [
            F.col("year").asc_nulls_first(),
            F.col("total_sales").desc_nulls_last(),
            F.col("customer_segment").asc_nulls_first(),
        ],
    ).select("position", "year", "customer_segment", "total_sales")


def sales_by_year(star: Star) -> DataFrame:
    rows, totalled = _additive_rows(star, "dim_date")
    return rows.groupBy("year").agg(_sales(totalled).alias("total_sales"))


def top_months(star: Star, n: int = 5) -> DataFrame:
    """The n (year, month) pairs with the greatest sales; ties by year then month."""
    agg = (
        star_join(star, "dim_date")
        .groupBy("year", "month")
        .agg(money_total("sales").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    order = [F.col("total_sales").desc(), F.col("year").asc(), F.col("month").asc()]
    top = agg.orderBy(*order).limit(n)
    return _ranked(top, order).select("position", "year", "month", "total_sales")


# SQL statements of the same results (DuckDB dialect), used as independent checks.

_TOTALS_SQL = "CAST(SUM(qty) AS BIGINT) AS total_qty, CAST(SUM(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales"
_SALES_SQL = "CAST(SUM(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales"
_STAGING_TOTALS_SQL = (
    "CAST(SUM(quantity) AS BIGINT) AS total_qty, CAST(SUM(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales"
)
_US_WEEK_SQL = (
    "CAST(floor((dayofyear(order_date) + dayofweek(CAST(date_trunc('year', order_date) AS DATE)) - 1) / 7) + 1"
    " AS INTEGER)"
)

DATE_SALES_SQL = RETAIL_STAR_SQL + f"SELECT order_date_sk, {_TOTALS_SQL} FROM fact_order_item GROUP BY order_date_sk"
CUBE0_SQL = RETAIL_STAR_SQL + f"""
SELECT d.date_value, d.day, d.week, d.month, d.quarter, d.year, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
GROUP BY d.date_value, d.day, d.week, d.month, d.quarter, d.year"""
CUBE1_SQL = RETAIL_STAR_SQL + f"""
SELECT c.customer_sk, c.customer_name, g.region, g.state, g.city, d.year, d.quarter, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_date d ON f.order_date_sk = d.date_sk
GROUP BY c.customer_sk, c.customer_name, g.region, g.state, g.city, d.year, d.quarter"""
CUBE1_ALL_YEARS_SQL = RETAIL_STAR_SQL + f"""
SELECT c.customer_sk, c.customer_name, g.region, g.state, g.city, d.quarter, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_date d ON f.order_date_sk = d.date_sk
GROUP BY c.customer_sk, c.customer_name, g.region, g.state, g.city, d.quarter"""
CUBE2_SQL = RETAIL_STAR_SQL + f"""
SELECT d.year, d.week, p.product_category, c.customer_segment, g.region, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
JOIN dim_product p ON f.product_sk = p.product_sk JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk
GROUP BY d.year, d.week, p.product_category, c.customer_segment, g.region"""
CUBE2_ISO_SQL = RETAIL_STAR_SQL + f"""
SELECT d.year, CAST(weekofyear(d.date_value) AS INTEGER) AS week, p.product_category, c.customer_segment,
       g.region, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
JOIN dim_product p ON f.product_sk = p.product_sk JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk
GROUP BY d.year, CAST(weekofyear(d.date_value) AS INTEGER), p.product_category, c.customer_segment, g.region"""
CUBE3_SQL = RETAIL_STAR_SQL + f"""
SELECT p.product_category, d.year, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_date d ON f.order_date_sk = d.date_sk
GROUP BY p.product_category, d.year"""
CUSTOMER_SEGMENT_SALES_SQL = RETAIL_STAR_SQL + """
SELECT c.customer_segment,
       CAST(COALESCE(ROUND(SUM(CAST(f.sales AS DECIMAL(18,4))), 0), 0) AS DOUBLE) AS total_sales
FROM dim_customer c LEFT JOIN fact_order_item f ON f.customer_sk = c.customer_sk
GROUP BY c.customer_segment"""
_MEGA_BODY = """
SELECT d.date_sk, d.year, d.month, d.week, g.geog_sk, g.region, p.product_sk, p.product_category,
       p.product_sub_category, c.customer_sk, c.customer_segment,
       CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(f.qty) AS BIGINT) AS total_qty,
       CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
       CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) AS avg_discount,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_product p ON f.product_sk = p.product_sk
JOIN dim_customer c ON f.customer_sk = c.customer_sk
GROUP BY d.date_sk, d.year, d.month, d.week, g.geog_sk, g.region, p.product_sk, p.product_category,
         p.product_sub_category, c.customer_sk, c.customer_segment"""
MEGA_CUBE_SQL = RETAIL_STAR_SQL + _MEGA_BODY
MEGA_CUBE_MONTHLY_SQL = RETAIL_STAR_SQL + f"""
SELECT d.year, d.month, g.region, c.customer_segment, p.product_category, {_TOTALS_SQL}
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
JOIN dim_geog g ON f.geog_sk = g.geog_sk JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY d.year, d.month, g.region, c.customer_segment, p.product_category"""
CUBE1_SLICE_SQL = (
    RETAIL_STAR_SQL
    + ", cube1 AS ("
    + CUBE1_SQL[len(RETAIL_STAR_SQL):]
    + """)
SELECT customer_name AS name, region, state, city, quarter, total_qty, total_sales
FROM cube1 WHERE region IN ('East', 'West')"""
)
CUBE1_FROM_STAGING_SQL = f"""
SELECT customer_id, customer_name, region, state, city, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, {_STAGING_TOTALS_SQL}
FROM order_extract
GROUP BY customer_id, customer_name, region, state, city, year(order_date), quarter(order_date)"""
CUBE2_FROM_STAGING_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, {_US_WEEK_SQL} AS week, category, segment, region,
       {_STAGING_TOTALS_SQL}
FROM order_extract
GROUP BY year(order_date), {_US_WEEK_SQL}, category, segment, region"""
CUBE3_FROM_STAGING_SQL = f"""
SELECT category, CAST(year(order_date) AS INTEGER) AS year, {_STAGING_TOTALS_SQL}
FROM order_extract GROUP BY category, year(order_date)"""
CUBE3_FROM_CUBE2_SQL = (
    RETAIL_STAR_SQL
    + ", cube2 AS ("
    + CUBE2_SQL[len(RETAIL_STAR_SQL):]
    + """)
SELECT product_category, year, CAST(SUM(total_qty) AS BIGINT) AS total_qty,
       CAST(SUM(CAST(total_sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM cube2 GROUP BY product_category, year"""
)
YEARLY_FROM_CUBE0_SQL = (
    RETAIL_STAR_SQL
    + ", cube0 AS ("
    + CUBE0_SQL[len(RETAIL_STAR_SQL):]
    + """)
SELECT year, CAST(SUM(total_qty) AS BIGINT) AS yearly_total_qty,
       CAST(ROUND(SUM(CAST(total_sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS yearly_total_sales
FROM cube0 GROUP BY year"""
)
YEARLY_FROM_STAGING_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(SUM(quantity) AS BIGINT) AS yearly_total_qty,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS yearly_total_sales
FROM order_extract GROUP BY year(order_date)"""
YEARLY_AFTER_YEAR_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, {_STAGING_TOTALS_SQL}
FROM order_extract WHERE year(order_date) > 2021 GROUP BY year(order_date)"""
ORDERS_ON_DATE_SQL = """
SELECT row_id, order_id, customer_id, product_id, sales, quantity, file_name
FROM order_extract WHERE order_date = DATE '2021-03-15'"""
COMPARE_CUBE3_ROUTES_SQL = RETAIL_STAR_SQL + """,
star_rows AS (
  SELECT p.product_category, d.year, CAST(SUM(f.qty) AS BIGINT) AS total_qty,
         CAST(ROUND(SUM(CAST(f.sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS total_sales
  FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
  JOIN dim_date d ON f.order_date_sk = d.date_sk GROUP BY p.product_category, d.year
),
staging_rows AS (
  SELECT category AS product_category, CAST(year(order_date) AS INTEGER) AS year,
         CAST(SUM(quantity) AS BIGINT) AS total_qty,
         CAST(ROUND(SUM(CAST(sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS total_sales
  FROM order_extract GROUP BY category, year(order_date)
)
SELECT 'star_only' AS side, * FROM (SELECT * FROM star_rows EXCEPT ALL SELECT * FROM staging_rows)
UNION ALL
SELECT 'staging_only' AS side, * FROM (SELECT * FROM staging_rows EXCEPT ALL SELECT * FROM star_rows)"""
SALES_BY_REGION_SQL = RETAIL_STAR_SQL + f""", agg AS (
  SELECT g.region, {_SALES_SQL} FROM fact_order_item f JOIN dim_geog g ON f.geog_sk = g.geog_sk GROUP BY g.region)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, region ASC NULLS FIRST) AS INTEGER)
         AS position, region, total_sales FROM agg"""
SALES_BY_CATEGORY_SQL = RETAIL_STAR_SQL + f""", agg AS (
  SELECT p.product_category, {_SALES_SQL} FROM fact_order_item f JOIN dim_product p ON f.product_sk = p.product_sk
  GROUP BY p.product_category)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_category ASC NULLS FIRST) AS INTEGER)
         AS position, product_category, total_sales FROM agg"""
SALES_BY_SEGMENT_SQL = RETAIL_STAR_SQL + """, agg AS (
  SELECT c.customer_segment, CAST(ROUND(SUM(CAST(f.sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_sales
  FROM fact_order_item f JOIN dim_customer c ON f.customer_sk = c.customer_sk GROUP BY c.customer_segment)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_segment ASC NULLS FIRST) AS INTEGER)
         AS position, customer_segment, total_sales FROM agg"""
SALES_BY_YEAR_SEGMENT_SQL = RETAIL_STAR_SQL + f""", agg AS (
  SELECT d.year, c.customer_segment, {_SALES_SQL}
  FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
  JOIN dim_customer c ON f.customer_sk = c.customer_sk GROUP BY d.year, c.customer_segment)
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, total_sales DESC NULLS LAST,
                               customer_segment ASC NULLS FIRST) AS INTEGER) AS position,
       year, customer_segment, total_sales FROM agg"""
SALES_BY_YEAR_SQL = RETAIL_STAR_SQL + f"""
SELECT d.year, {_SALES_SQL} FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk GROUP BY d.year"""
TOP_MONTHS_SQL = RETAIL_STAR_SQL + f""", agg AS (
  SELECT d.year, d.month, {_SALES_SQL} FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk
  GROUP BY d.year, d.month)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, year, month) AS INTEGER) AS position, year, month,
       total_sales
FROM agg WHERE total_sales IS NOT NULL ORDER BY total_sales DESC, year, month LIMIT 5"""
