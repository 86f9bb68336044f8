"""Monthly sales forecasts per region and category.

Sales of one region and category are few and uneven, so the model learns what all of them share
(the yearly level, its growth and the shape of the year) from their total, and gives each its part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import exact_sum

GROUP = ["region", "category"]


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Exact sales per region, category and order month; lines without an order date do not count."""
    month = F.trunc("order_date", "month").alias("month")
    sales = F.coalesce(exact_sum("sales"), F.lit(0)).alias("sales")
    return lines.where("order_date is not null").groupBy(*GROUP, month).agg(sales)


class SalesModel:
    """A seasonal model stored under ``path``: expected sales per region, category and month of the year."""

    def __init__(self, path: str):
        self.path = path

    def learn(self, monthly: DataFrame, cutoff: dt.date) -> None:
        """Learn from the months before ``cutoff``, the first day of a month, and store the model.

        Level, growth and season come from the whole years before ``cutoff``, or from what there is if that is less
        than a year.  A region and category without sales in these years is expected to sell nothing.
        """
        back = F.months_between(F.lit(cutoff), "month").cast("int")
        known = monthly.where(F.col("month") < F.lit(cutoff)).withColumn("age", F.floor((back - 1) / 12).cast("int"))
        # One row per year.
        years = {r["age"]: r for r in known.groupBy("age").agg(F.sum("sales").alias("sales"), F.max(back).alias("back")).collect()}
        whole = max(1, max((r["back"] for r in years.values()), default=0) // 12)
        levels = [float(years[age]["sales"]) if age in years else 0.0 for age in range(whole)]
        growth = (levels[0] / levels[-1]) ** (1 / (whole - 1)) if whole > 1 and min(levels) > 0 else 1.0
        total = sum(levels)

        used = F.when(F.col("age") < whole, F.col("sales"))
        part = lambda: F.coalesce(F.sum(used), F.lit(0)).cast("double")
        seasons = known.groupBy(F.month("month").alias("month_of_year")).agg(part().alias("season"))
        parts = known.groupBy(*GROUP).agg(part().alias("part"))
        parts = parts.withColumn("month_of_year", F.explode(F.sequence(F.lit(1), F.lit(12))))
        share = levels[0] * growth / total**2 if total else 0.0
        expected = F.col("part") * F.coalesce("season", F.lit(0.0)) * F.lit(share)
        model = parts.join(seasons, "month_of_year", "left").select(
            *GROUP, "month_of_year", expected.alias("expected"), F.lit(growth).alias("growth"), F.lit(cutoff).alias("cutoff")
        )
        model.coalesce(1).write.mode("errorifexists").parquet(self.path)

    def forecast(self, monthly: DataFrame, years_ahead: int = 0) -> DataFrame:
        """The twelve months that begin ``years_ahead`` years after the cutoff, beside actual sales and those a year before."""
        model = monthly.sparkSession.read.parquet(self.path)
        start = F.add_months("cutoff", 12 * years_ahead)
        month = F.add_months(start, (F.col("month_of_year") - F.month("cutoff") + 12) % 12)
        ahead = (F.col("expected") * F.pow("growth", F.lit(years_ahead))).alias("forecast_sales")
        nothing = F.lit(None).cast("double")
        rows = model.select(*GROUP, month.alias("month"), ahead, nothing.alias("actual_sales"), nothing.alias("year_ago_sales"))
        # Grouping the three kinds of rows together matches null regions and categories as well.
        sales = F.col("sales").cast("double")
        for later, actual, year_ago in ((0, sales, nothing), (12, nothing, sales)):
            rows = rows.unionByName(
                monthly.select(
                    *GROUP,
                    F.add_months("month", later).alias("month"),
                    nothing.alias("forecast_sales"),
                    actual.alias("actual_sales"),
                    year_ago.alias("year_ago_sales"),
                )
            )
        found = rows.groupBy(*GROUP, "month").agg(
            F.max("forecast_sales").alias("forecast_sales"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("actual_sales", "year_ago_sales")],
        )
        return found.where("forecast_sales is not null")
