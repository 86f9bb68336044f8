"""Business-facing names for the star: tables and columns as report users see them.

Key columns are hidden, measures carry display formats, and each exposed
column keeps its display format as column metadata, so BI tools reading the
views can label and format them without a separate model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.calendars import dim_date
from starloom.plans.measures import evaluate
from starloom.plans.retail import RETAIL_STAR_SQL, Star

# Business table names and their columns: (warehouse column, business name, hidden, display format).
BUSINESS_TABLES: dict[str, tuple[str, list[tuple[str, str, bool, str | None]]]] = {
    "fact_order_item": (
        "Sales",
        [
            ("fact_sk", "Fact Key", True, None),
            ("row_id", "Row ID", True, None),
            ("order_id", "Order ID", False, None),
            ("customer_sk", "Customer Key", True, None),
            ("product_sk", "Product Key", True, None),
            ("ship_mode_sk", "Ship Mode Key", True, None),
            ("geog_sk", "Geography Key", True, None),
            ("order_date_sk", "Order Date Key", True, None),
            ("ship_date", "Ship Date", False, "Long Date"),
            ("sales", "Sales Amount", True, None),
            ("qty", "Quantity", True, None),
            ("discount", "Discount", True, None),
            ("profit", "Profit", True, None),
        ],
    ),
    "dim_customer": (
        "Customer",
        [
            ("customer_sk", "Customer Key", True, None),
            ("customer_id", "Customer ID", False, None),
            ("customer_name", "Customer Name", False, None),
            ("customer_segment", "Segment", False, None),
        ],
    ),
    "dim_product": (
        "Product",
        [
            ("product_sk", "Product Key", True, None),
            ("product_id", "Product ID", False, None),
            ("product_name", "Product Name", False, None),
            ("product_category", "Category", False, None),
            ("product_sub_category", "Sub-Category", False, None),
        ],
    ),
    "dim_geog": (
        "Geography",
        [
            ("geog_sk", "Geography Key", True, None),
            ("country", "Country", False, None),
            ("region", "Region", False, None),
            ("state", "State", False, None),
            ("city", "City", False, None),
            ("postal_code", "Postal Code", False, None),
        ],
    ),
    "dim_ship_mode": (
        "Ship Mode",
        [("ship_mode_sk", "Ship Mode Key", True, None), ("ship_mode", "Ship Mode", False, None)],
    ),
    "dim_date": (
        "Date",
        [
            ("date_sk", "Date Key", True, None),
            ("date_value", "Date", False, "Long Date"),
            ("day", "Day", False, None),
            ("week", "Week", False, None),
            ("month", "Month", False, None),
            ("quarter", "Quarter", False, None),
            ("year", "Year", False, None),
        ],
    ),
}

# Business names and display formats of the seven measures.
BUSINESS_MEASURES: dict[str, tuple[str, str]] = {
    "total_sales": ("Total Sales", "$#,##0"),
    "total_quantity": ("Total Quantity", "#,##0"),
    "total_profit": ("Total Profit", "$#,##0"),
    "profit_margin": ("Profit Margin %", "0.0%"),
    "avg_discount": ("Avg Discount", "0.0%"),
    "order_lines": ("Order Lines", "#,##0"),
    "distinct_orders": ("Distinct Orders", "#,##0"),
}


def business_name(table: str) -> str:
    return BUSINESS_TABLES[table][0]


def business_view(star: Star, table: str, include_hidden: bool = False) -> DataFrame:
    """A star table under business column names, hidden keys left out unless asked for."""
    _, columns = BUSINESS_TABLES[table]
    cols = []
    for col, name, hidden, fmt in columns:
        if hidden and not include_hidden:
            continue
        meta = {"format": fmt} if fmt else {}
        cols.append(F.col(col).alias(name, metadata=meta))
    return star[table].select(*cols)


def business_measures(star: Star, measures=tuple(BUSINESS_MEASURES), by=()) -> DataFrame:
    """Measures under their business names, grouped by warehouse attributes."""
    out = evaluate(star, measures, by=by)
    return out.select(
        *by,
        *[
            F.col(m).alias(BUSINESS_MEASURES[m][0], metadata={"format": BUSINESS_MEASURES[m][1]})
            for m in measures
        ],
    )


#: The dates by which sales can be read, with the fact's column for those that have no key of their own.
DATE_ROLES: dict[str, str | None] = {"Order Date": None, "Ship Date": "ship_date"}


class BusinessModel:
    """The star as report users ask it: by business names, with one calendar that plays several roles."""

    def __init__(self, star: Star):
        self.star = star
        self.attributes = {
            f"{name}[{label}]": column
            for table, (name, columns) in BUSINESS_TABLES.items()
            if table != "fact_order_item"
            for column, label, hidden, _ in columns
            if not hidden
        }
        self.measures = {label: name for name, (label, _) in BUSINESS_MEASURES.items()}

    def publish(self) -> list[str]:
        """Register every table, without its hidden columns, as a global view under its business name."""
        for table in BUSINESS_TABLES:
            business_view(self.star, table).createOrReplaceGlobalTempView(f"`{business_name(table)}`")
        return [business_name(table) for table in BUSINESS_TABLES]

    def _by_date(self, role: str) -> Star:
        """The star with the calendar tied to another date; lines without that date fall out."""
        column = DATE_ROLES[role]
        if column is None:
            return self.star
        day = lambda c: F.unix_date(c).cast("long")
        calendar = dim_date(self.star.fact, column).withColumn("date_sk", day("date_value"))
        tables = {"dim_date": calendar, "fact_order_item": self.star.fact.withColumn("order_date_sk", day(column))}
        sizes = {name: size for name, size in self.star.sizes.items() if name != "dim_date"}
        return replace(self.star, tables=self.star.tables | tables, rows=self.star.rows | {"dim_date": calendar.count()}, sizes=sizes, lines=None)

    def evaluate(self, measures: Sequence[str], by: Sequence[str] = (), date_role: str = "Order Date") -> DataFrame:
        """Measures such as 'Total Sales' by attributes such as 'Geography[Region]'; hidden or unknown names raise KeyError."""
        columns, names = [self.attributes[name] for name in by], [self.measures[name] for name in measures]
        found = evaluate(self._by_date(date_role), names, by=columns)
        return found.select(*[F.col(c).alias(n) for c, n in zip([*columns, *names], [*by, *measures])])


def sales_by_order_and_ship_month(star: Star) -> DataFrame:
    """Sales ordered and sales shipped side by side, per month and region."""
    model = BusinessModel(star)
    model.publish()
    by = {"year": "Date[Year]", "month": "Date[Month]", "region": "Geography[Region]"}
    asked = {"sales": "Total Sales", "lines": "Order Lines", "orders": "Distinct Orders"}
    rows = None
    for role, prefix in (("Order Date", "ordered"), ("Ship Date", "shipped")):
        found = model.evaluate(list(asked.values()), list(by.values()), role)
        found = found.toDF(*by, *[f"{prefix}_{name}" for name in asked])
        rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    return rows.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns if c not in by])


SALES_BY_ORDER_AND_SHIP_MONTH_SQL = (
    RETAIL_STAR_SQL
    + """, roles AS (
  SELECT true AS ordered, d.date_value AS day, g.region, f.sales, f.order_id
  FROM fact_lines f JOIN dim_date d ON f.order_date_sk = d.date_sk JOIN dim_geog g USING (geog_sk)
  UNION ALL
  SELECT false, f.ship_date, g.region, f.sales, f.order_id
  FROM fact_lines f JOIN dim_geog g USING (geog_sk) WHERE f.ship_date IS NOT NULL)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, region,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE ordered), 0) AS DOUBLE) AS ordered_sales,
       COUNT(*) FILTER (WHERE ordered) AS ordered_lines, COUNT(DISTINCT order_id) FILTER (WHERE ordered) AS ordered_orders,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE NOT ordered), 0) AS DOUBLE) AS shipped_sales,
       COUNT(*) FILTER (WHERE NOT ordered) AS shipped_lines, COUNT(DISTINCT order_id) FILTER (WHERE NOT ordered) AS shipped_orders
FROM roles GROUP BY ALL"""
)
