"""Who buys, and what moved sales: scores per customer, activity over the last 30 days, and drivers of yearly change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import exact_sum
from starloom.operators.keys import dense_keys
from starloom.plans.customers import CURRENT_LINES_SQL

#: Scores run from 1 to this number.
SCORES = 5


def _limits(values: DataFrame, measures: list[str], scratch: str) -> dict[str, list]:
    """Per measure, the values at which the score rises: a better value than the i-th scores above i.

    All measures are ordered in one distributed sort, of which only these few values are read.
    """
    long = values.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(28,4)").alias("amount")) for m in measures]))
    )
    placed, rows = dense_keys(long, ["measure", "amount"], "place", scratch=scratch)
    size = rows // len(measures)
    steps = [-(-i * size // SCORES) for i in range(1, SCORES)]
    places = [size * block + step for block in range(len(measures)) for step in steps if size]
    found = {r["place"]: r for r in placed.where(F.col("place").isin(places)).collect()}
    limits: dict[str, list] = {m: [] for m in measures}
    for place in places:
        limits[found[place]["measure"]].append(found[place]["amount"])
    return limits


def customer_value_scores(lines: DataFrame, scratch: str) -> DataFrame:
    """Recency, frequency and sales of every customer, each scored from 1 to 5 by the share of customers it beats.

    ``lines`` are current order lines; those without customer or order date do not count.
    """
    bought = lines.where("customer_id is not null and order_date is not null")
    customers = bought.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(exact_sum("sales"), F.lit(0)).alias("total_sales"),
    )
    customers.write.parquet(f"{scratch}/customers")
    customers = lines.sparkSession.read.schema(customers.schema).parquet(f"{scratch}/customers")
    newest = customers.agg(F.max("last_order_date")).first()[0]
    # Later is better, so days are counted below zero for the comparison.
    customers = customers.withColumn("nearness", F.datediff("last_order_date", F.lit(newest)))
    limits = _limits(customers, ["nearness", "orders", "total_sales"], f"{scratch}/places")

    def score(measure: str, name: str):
        passed = [F.when(F.col(measure) > F.lit(limit), 1).otherwise(0) for limit in limits[measure]]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return customers.select(
        "customer_id",
        "last_order_date",
        (-F.col("nearness")).alias("recency_days"),
        "orders",
        F.col("total_sales").cast("double").alias("total_sales"),
        score("nearness", "recency_score"),
        score("orders", "frequency_score"),
        score("total_sales", "monetary_score"),
    )


def _joins_and_leaves(lines: DataFrame, who: str, days: int) -> DataFrame:
    """Per day, how many values of ``who`` become active less those that cease to be.

    A value is active for ``days`` days from each day it orders on.  It joins when no earlier order
    keeps it active, so periods that overlap count once.
    """
    seen = lines.where(F.col(who).isNotNull()).select(who, "order_date").distinct()
    # One row per day and value, so even the largest customer has no more rows than there are days.
    earlier = F.lag("order_date").over(Window.partitionBy(who).orderBy("order_date"))
    seen = seen.select("order_date", F.greatest("order_date", F.date_add(earlier, days)).alias("joins"))
    steps = F.array(
        F.struct(F.col("joins").alias("date_value"), F.lit(1).alias("step")),
        F.struct(F.date_add("order_date", days).alias("date_value"), F.lit(-1).alias("step")),
    )
    return seen.select(F.inline(steps)).groupBy("date_value").agg(F.sum("step").alias(who))


def rolling_activity(lines: DataFrame, days: int = 30) -> DataFrame:
    """Active customers, orders and sales over the last ``days`` days, for every day, beside those 365 days earlier."""
    lines = lines.where("order_date is not null").select("order_date", "customer_id", "order_id", "sales")
    daily = lines.groupBy(F.col("order_date").alias("date_value")).agg(exact_sum("sales").alias("sales"))
    span = daily.agg(F.min("date_value").alias("lo"), F.max("date_value").alias("hi")).where("lo is not null")
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    for part in (daily, _joins_and_leaves(lines, "customer_id", days), _joins_and_leaves(lines, "order_id", days)):
        calendar = calendar.join(part, "date_value", "left")
    # One row per calendar day from here on, whatever the number of lines.
    along = Window.orderBy("date_value")
    active = lambda who: F.coalesce(F.sum(who).over(along), F.lit(0)).cast("bigint")
    found = calendar.select(
        "date_value",
        active("customer_id").alias("active_customers"),
        active("order_id").alias("orders"),
        F.coalesce(F.sum("sales").over(along.rowsBetween(1 - days, 0)), F.lit(0)).cast("double").alias("total_sales"),
    )
    return found.select(
        "*",
        F.lag("active_customers", 365).over(along).alias("year_ago_customers"),
        F.lag("total_sales", 365).over(along).alias("year_ago_sales"),
    )


def sales_change_drivers(lines: DataFrame) -> DataFrame:
    """Each category's change in yearly sales, split into volume, price and products that came or went.

    A product sold in both years changes volume at its old price and price at its new quantity.
    """
    yearly = lines.where("order_date is not null").groupBy(F.year("order_date").alias("year"), "category", "product_id")
    yearly = yearly.agg(F.sum("quantity").alias("q"), F.coalesce(exact_sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("s"))
    none = F.lit(0).cast("decimal(28,4)")
    role = lambda year, q0, s0, q1, s1: F.struct(
        year.alias("year"), q0.alias("q0"), s0.alias("s0"), q1.alias("q1"), s1.alias("s1")
    )
    q, s, zero = F.col("q"), F.col("s"), F.lit(0).cast("bigint")
    roles = F.array(role(F.col("year"), zero, none, q, s), role(F.col("year") + 1, q, s, zero, none))
    pairs = yearly.select("category", "product_id", F.explode(roles).alias("r")).select("category", "product_id", "r.*")
    pairs = pairs.groupBy("year", "category", "product_id").agg(*[F.sum(c).alias(c) for c in ("q0", "s0", "q1", "s1")])
    before, after = F.col("s0").cast("double"), F.col("s1").cast("double")
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    old_price = before / F.col("q0")
    effects = {
        "volume_effect": F.when(both, (F.col("q1") - F.col("q0")) * old_price),
        "price_effect": F.when(both, after - old_price * F.col("q1")),
        "range_effect": F.when(~F.coalesce(both, F.lit(False)), after - before),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    drivers = pairs.groupBy("year", "category").agg(
        F.sum("s0").cast("double").alias("sales_before"),
        F.sum("s1").cast("double").alias("sales_after"),
        *[total(effect).alias(name) for name, effect in effects.items()],
    )
    # A single row.
    span = lines.agg(F.year(F.min("order_date")).alias("_first"), F.year(F.max("order_date")).alias("_last"))
    return drivers.join(F.broadcast(span), (F.col("year") > F.col("_first")) & (F.col("year") <= F.col("_last"))).drop("_first", "_last")


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH bought AS (SELECT * FROM ({CURRENT_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
customers AS (
  SELECT customer_id, MAX(order_date) AS last_order_date,
         CAST((SELECT MAX(order_date) FROM bought) - MAX(order_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT order_id) AS orders, COALESCE(SUM(CAST(sales AS DECIMAL(18,4))), 0) AS total_sales
  FROM bought GROUP BY customer_id)
SELECT customer_id, last_order_date, recency_days, orders, CAST(total_sales AS DOUBLE) AS total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers"""

ROLLING_ACTIVITY_SQL = f"""
WITH lines AS (SELECT * FROM ({CURRENT_LINES_SQL}) WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS date_value FROM lines),
periods AS (
  SELECT date_value, COUNT(DISTINCT customer_id) AS active_customers, COUNT(DISTINCT order_id) AS orders,
         CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_sales
  FROM days LEFT JOIN lines ON order_date BETWEEN date_value - 29 AND date_value GROUP BY date_value)
SELECT p.*, y.active_customers AS year_ago_customers, y.total_sales AS year_ago_sales
FROM periods p LEFT JOIN periods y ON y.date_value = p.date_value - 365"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH lines AS (SELECT *, CAST(year(order_date) AS INTEGER) AS y FROM ({CURRENT_LINES_SQL}) WHERE order_date IS NOT NULL),
sold AS (
  SELECT y, category, product_id, SUM(quantity) AS q, COALESCE(SUM(CAST(sales AS DECIMAL(18,4))), 0)::DOUBLE AS s
  FROM lines GROUP BY ALL),
pairs AS (
  SELECT COALESCE(b.y, a.y + 1) AS year, COALESCE(b.category, a.category) AS category,
         COALESCE(a.q, 0) AS q0, COALESCE(a.s, 0) AS s0, COALESCE(b.q, 0) AS q1, COALESCE(b.s, 0) AS s1
  FROM sold a FULL JOIN sold b
    ON b.y = a.y + 1 AND b.category IS NOT DISTINCT FROM a.category AND b.product_id IS NOT DISTINCT FROM a.product_id)
SELECT year, category, SUM(s0) AS sales_before, SUM(s1) AS sales_after,
       SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * s0 / q0 ELSE 0 END) AS volume_effect,
       SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN (s1 / q1 - s0 / q0) * q1 ELSE 0 END) AS price_effect,
       SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE s1 - s0 END) AS range_effect
FROM pairs WHERE year > (SELECT MIN(y) FROM lines) AND year <= (SELECT MAX(y) FROM lines) GROUP BY year, category"""
