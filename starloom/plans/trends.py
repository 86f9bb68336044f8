"""How orders develop over time: restated months, shipment backlog, returning customers,
products that sell together, calendars that show gaps, and sales per customer version.

Each job first totals the order lines per day, month, customer or version; only these small
totals are spread over a calendar and summed up along it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import MONEY, exact_sum
from starloom.operators.calendars import dim_date_fixed
from starloom.operators.history import asof_lookup, latest_per_key
from starloom.plans.customers import CURRENT_LINES_SQL, LINE_VERSION_ORDER, SCD2_CUSTOMER_SQL


def _month(c: str) -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


def _months(first: str, last: str) -> Column:
    return F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 MONTH")))


def _current(staging: DataFrame, *columns: str) -> DataFrame:
    """The named columns of every line's latest version."""
    return latest_per_key(staging.select("row_id", *LINE_VERSION_ORDER, *columns), ["row_id"], LINE_VERSION_ORDER)


def _or_zero(c: str, kind: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)


def calendar_with_orders(staging: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` with the order lines landed for it, 0 on days without any."""
    lines = staging.groupBy(F.col("order_date").alias("date_value")).agg(F.count("*").alias("order_lines"))
    days = dim_date_fixed(staging.sparkSession, first_day, last_day)
    return days.join(lines, "date_value", "left").select(*days.columns, _or_zero("order_lines", "bigint"))


def sales_as_reported(staging: DataFrame) -> DataFrame:
    """Sales of each order month as they were known at the end of every later month.

    A line's version counts from the month it landed in until the month in which a newer one did,
    so it adds its sales in the first and takes them back in the second.
    """
    landed = staging.where("landed_at is not null").withColumns(
        {"order_month": _month("order_date"), "landed_month": _month("landed_at")}
    )
    spans = landed.groupBy("order_month").agg(F.min("landed_month").alias("first"), F.max("landed_month").alias("last"))
    # One row per order month, so a single task orders a few hundred rows at most.
    spans = spans.withColumn("last", F.max("last").over(Window.partitionBy())).where("order_month is not null")
    spine = spans.select("order_month", _months("first", "last").alias("as_of_month"))

    known = landed.select("row_id", *LINE_VERSION_ORDER, "landed_month", "order_month", "sales")
    known = latest_per_key(known, ["row_id", "landed_month"], LINE_VERSION_ORDER)
    following = F.lead("landed_month").over(Window.partitionBy("row_id").orderBy("landed_month"))
    known = known.select("landed_month", following.alias("replaced"), "order_month", F.col("sales").cast(MONEY).alias("sales"))
    changes = known.where("order_month is not null").select(
        "order_month",
        F.explode(
            F.array(
                F.struct(F.col("landed_month").alias("as_of_month"), F.lit(1).alias("n"), F.col("sales")),
                F.struct(F.col("replaced").alias("as_of_month"), F.lit(-1).alias("n"), (-F.col("sales")).alias("sales")),
            )
        ).alias("change"),
    )
    changes = changes.select("order_month", "change.*").groupBy("order_month", "as_of_month")
    changes = changes.agg(F.sum("n").alias("n"), F.sum("sales").alias("sales"))
    so_far = Window.partitionBy("order_month").orderBy("as_of_month")
    totals = spine.join(changes, ["order_month", "as_of_month"], "left").select(
        "order_month",
        "as_of_month",
        F.sum("n").over(so_far).alias("order_lines"),
        F.sum("sales").over(so_far).alias("total_sales"),
    )
    return totals.select("order_month", "as_of_month", _or_zero("order_lines", "bigint"), _or_zero("total_sales", "double"))


def ship_backlog_by_day(staging: DataFrame) -> DataFrame:
    """Lines ordered, shipped and still waiting on each day, with the quantity and sales that wait.

    A line waits from its order date to the day before it ships; it enters the totals on the
    first of these days and leaves them on the second.
    """
    lines = _current(staging, "order_date", "ship_date", "quantity", "sales").where("order_date is not null")
    lines = lines.withColumn("ship_day", F.to_date("ship_date"))
    waits = F.coalesce(F.col("ship_day") > F.col("order_date"), F.lit(True))
    sign = F.when(waits, 1).otherwise(0)
    event = lambda day, ordered, shipped, sign: F.struct(
        F.col(day).alias("date_value"),
        F.lit(ordered).alias("ordered"),
        F.lit(shipped).alias("shipped"),
        sign.alias("open"),
        (sign * F.col("quantity")).cast("bigint").alias("quantity"),
        (sign * F.col("sales").cast(MONEY)).cast(MONEY).alias("sales"),
    )
    events = lines.select(F.explode(F.array(event("order_date", 1, 0, sign), event("ship_day", 0, 1, -sign))).alias("event"))
    sums = ["ordered", "shipped", "open", "quantity", "sales"]
    daily = events.select("event.*").groupBy("date_value").agg(*[F.sum(c).alias(c) for c in sums])

    span = daily.agg(F.min(F.when(F.col("ordered") > 0, F.col("date_value"))).alias("lo"), F.max("date_value").alias("hi"))
    days = span.where("lo is not null").select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    # One row per calendar day is ordered here, whatever the number of lines.
    so_far = Window.orderBy("date_value")
    found = days.join(daily, "date_value", "left").select(
        "date_value",
        F.col("ordered").alias("lines_ordered"),
        F.col("shipped").alias("lines_shipped"),
        F.sum("open").over(so_far).alias("open_lines"),
        F.sum("quantity").over(so_far).alias("open_quantity"),
        F.sum("sales").over(so_far).alias("open_sales"),
    )
    counts = ["lines_ordered", "lines_shipped", "open_lines", "open_quantity"]
    return found.select("date_value", *[_or_zero(c, "bigint") for c in counts], _or_zero("open_sales", "double"))


def customer_cohorts(staging: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month."""
    lines = _current(staging, "customer_id", "order_date", "sales").where("customer_id is not null and order_date is not null")
    monthly = lines.groupBy("customer_id", _month("order_date").alias("month")).agg(exact_sum("sales").alias("sales"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = monthly.join(first, "customer_id").groupBy("cohort_month", "month")
    active = active.agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    # One row per cohort and month from here on.
    cohorts = active.withColumn("last", F.max("month").over(Window.partitionBy())).where("month = cohort_month")
    spine = cohorts.select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"), _months("cohort_month", "last").alias("month")
    )
    found = spine.join(active, ["cohort_month", "month"], "left")
    return found.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        "cohort_customers",
        _or_zero("active_customers", "bigint"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_customers")).alias("retention"),
        _or_zero("total_sales", "double"),
    )


def order_baskets(staging: DataFrame) -> DataFrame:
    """Each order with each of its products once; an order without any product has one row with null."""
    lines = _current(staging, "order_id", "product_id").where("order_id is not null")
    return lines.select("order_id", "product_id").distinct()


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products in one order, and how much more often they meet than by chance.

    ``baskets`` comes from ``order_baskets`` and should be a stored table, as it is read three times.
    """
    n_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    baskets = baskets.where("product_id is not null")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = baskets.toDF("order_id", "product_a"), baskets.toDF("order_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count("*").alias("orders_together"))
    pairs = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together") * F.lit(float(n_orders)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def segment_sales_by_version(staging: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales under each dated customer version, with the segment of the version before it."""
    lines = staging.where("customer_id is not null and order_date is not null")
    lines = lines.select("row_id", "customer_id", "order_date", "sales", "profit")
    day = F.col("order_date").cast("timestamp_ntz")
    dated = asof_lookup(
        lines, "customer_id", day, versions, "customer_id", "effective_date", "end_date", "customer_sk",
        "customer_version_sk", version_order="customer_sk",
    )
    totals = dated.groupBy("customer_version_sk").agg(
        F.count("*").alias("order_lines"), exact_sum("sales").alias("total_sales"), exact_sum("profit").alias("total_profit")
    )
    # Keys follow customer and time, so the version before has the key before: no customer is gathered in one task.
    before = versions.select(
        (F.col("customer_sk") + 1).alias("customer_sk"), F.col("customer_id").alias("id_before"), F.col("segment").alias("segment_before")
    )
    same = F.col("id_before").eqNullSafe(F.col("customer_id")) & F.col("has_before")
    rows = versions.join(before.withColumn("has_before", F.lit(True)), "customer_sk", "left")
    rows = rows.withColumnRenamed("customer_sk", "customer_version_sk").join(totals, "customer_version_sk", "left")
    return rows.select(
        "customer_version_sk",
        "customer_id",
        "segment",
        F.when(same, F.col("segment_before")).alias("previous_segment"),
        F.coalesce(same & ~F.col("segment").eqNullSafe(F.col("segment_before")), F.lit(False)).alias("segment_changed"),
        "effective_date",
        "end_date",
        "current_flag",
        _or_zero("order_lines", "bigint"),
        _or_zero("total_sales", "double"),
        _or_zero("total_profit", "double"),
    )


# The same results in SQL (DuckDB dialect) over the landed tables.
CALENDAR_WITH_ORDERS_SQL = """
SELECT CAST(date_diff('day', DATE '2019-01-01', d) + 1 AS BIGINT) AS date_sk, d AS date_value, CAST(day(d) AS INTEGER) AS day,
       CAST(floor((dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) - 1) / 7) + 1 AS INTEGER) AS week,
       CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       (SELECT COUNT(*) FROM order_extract WHERE order_date = d) AS order_lines
FROM (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""
SHIP_DATE_CALENDAR_SQL = """
WITH span AS (SELECT MIN(CAST(ship_date AS DATE)) AS lo, MAX(CAST(ship_date AS DATE)) AS hi FROM order_extract
  WHERE ship_mode IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL
    AND postal_code IS NOT NULL AND city IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span WHERE lo IS NOT NULL)
SELECT d AS date_value, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_no, monthname(d) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter_no, 'Qtr ' || quarter(d) AS quarter, CAST(day(d) AS INTEGER) AS day FROM days"""
SALES_AS_REPORTED_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(landed_at)), date_trunc('month', MAX(landed_at)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM order_extract),
firsts AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS om, CAST(date_trunc('month', MIN(landed_at)) AS DATE) AS lo
  FROM order_extract WHERE order_date IS NOT NULL AND landed_at IS NOT NULL GROUP BY 1),
known AS (
  SELECT m, CAST(date_trunc('month', order_date) AS DATE) AS om, sales FROM (
    SELECT m, order_date, sales, row_number() OVER (PARTITION BY m, row_id ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM months JOIN order_extract ON landed_at < m + INTERVAL 1 MONTH) WHERE rn = 1)
SELECT f.om AS order_month, months.m AS as_of_month, COUNT(k.m) AS order_lines,
       COALESCE(CAST(SUM(CAST(k.sales AS DECIMAL(18,4))) AS DOUBLE), 0) AS total_sales
FROM firsts f JOIN months ON months.m >= f.lo LEFT JOIN known k ON k.m = months.m AND k.om = f.om GROUP BY 1, 2"""
SHIP_BACKLOG_SQL = (
    "WITH lines AS (SELECT *, CAST(ship_date AS DATE) AS ship_day FROM ("
    + CURRENT_LINES_SQL
    + """) WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM (
  SELECT MIN(order_date) AS lo, greatest(MAX(order_date), MAX(ship_day)) AS hi FROM lines) WHERE lo IS NOT NULL)
SELECT d AS date_value, COUNT(*) FILTER (order_date = d) AS lines_ordered, COUNT(*) FILTER (ship_day = d) AS lines_shipped,
       COUNT(*) FILTER (waits) AS open_lines, CAST(COALESCE(SUM(quantity) FILTER (waits), 0) AS BIGINT) AS open_quantity,
       COALESCE(CAST(SUM(CAST(sales AS DECIMAL(18,4))) FILTER (waits) AS DOUBLE), 0) AS open_sales
FROM (SELECT *, order_date <= d AND (ship_day IS NULL OR ship_day > d) AS waits FROM days LEFT JOIN lines ON true)
GROUP BY d"""
)
CUSTOMER_COHORTS_SQL = (
    "WITH lines AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM ("
    + CURRENT_LINES_SQL
    + """) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, MIN(m) AS cohort FROM lines GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY 1),
steps AS (SELECT cohort, n, unnest(generate_series(0, date_diff('month', cohort, (SELECT MAX(m) FROM lines)))) AS k FROM sizes)
SELECT s.cohort AS cohort_month, CAST(k AS INTEGER) AS months_later, n AS cohort_customers,
       COUNT(DISTINCT l.customer_id) AS active_customers, COUNT(DISTINCT l.customer_id) / n AS retention,
       COALESCE(CAST(SUM(CAST(l.sales AS DECIMAL(18,4))) AS DOUBLE), 0) AS total_sales
FROM steps s LEFT JOIN (lines JOIN firsts USING (customer_id)) l
  ON l.cohort = s.cohort AND date_diff('month', s.cohort, l.m) = k GROUP BY 1, 2, 3"""
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH lines AS ("
    + CURRENT_LINES_SQL
    + """), baskets AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
       COUNT(*) * CAST((SELECT COUNT(DISTINCT order_id) FROM lines) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id GROUP BY 1, 2, 4, 5"""
)
SEGMENT_SALES_BY_VERSION_SQL = (
    "WITH versions AS ("
    + SCD2_CUSTOMER_SQL
    + """), marked AS (
  SELECT *, lag(segment) OVER w AS previous_segment, row_number() OVER w > 1 AND segment IS DISTINCT FROM lag(segment) OVER w AS segment_changed
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY customer_sk))
SELECT v.customer_sk AS customer_version_sk, v.customer_id, v.segment, v.previous_segment, v.segment_changed, v.effective_date,
       v.end_date, v.current_flag, COUNT(s.order_date) AS order_lines,
       COALESCE(CAST(SUM(CAST(s.sales AS DECIMAL(18,4))) AS DOUBLE), 0) AS total_sales,
       COALESCE(CAST(SUM(CAST(s.profit AS DECIMAL(18,4))) AS DOUBLE), 0) AS total_profit
FROM marked v LEFT JOIN order_extract s ON v.customer_id = s.customer_id AND v.effective_date <= CAST(s.order_date AS TIMESTAMP)
 AND (v.end_date IS NULL OR v.end_date > CAST(s.order_date AS TIMESTAMP))
GROUP BY ALL"""
)
