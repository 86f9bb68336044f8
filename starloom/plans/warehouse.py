"""Warehouse operations around the star: reloads, publishing to SQL namespaces,
materialized cubes, appended members, versioned updates and date-laid-out facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.facts import conditional_update
from starloom.plans import cubes
from starloom.plans.retail import RETAIL_STAR_SQL, STAR_TABLES, Star, full_reload, loaded_star, reload_star
from starloom.sources.literal import literal_rows
from starloom.sources.store import VersionedStore, new_version_id


def reload_counts(star: Star) -> DataFrame:
    """table_name and row_count of each written star table, counted on the stored tables."""
    parts = [
        star[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_warehouse(spark: SparkSession, input_dir: str) -> Star:
    """Reload the star and store the all-purpose cube in the same committed version, so neither outlives the other.

    Beside the cube's columns the stored table holds ``discount_count``, which roll-ups weigh averages by.
    """
    return reload_star(spark, input_dir, extras={"mega_cube": cubes.weighted_mega_cube})


def stored_mega_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cube of the current star; a star that is missing or was built without one is reloaded with it."""
    star = loaded_star(spark, input_dir)
    if star is None or "mega_cube" not in star.tables:
        star = reload_warehouse(spark, input_dir)
    return star["mega_cube"]


def rollup_mega_cube(mega: DataFrame) -> DataFrame:
    """The stored fine cube rolled up to (region, year).

    Sums re-add the cube's exact totals; avg_discount is weighted by
    the lines that have a discount; the margin is
    recomputed from the rolled-up totals.  Distinct counts do not roll up and
    are not offered.
    """
    out = cubes.reaggregate(
        mega,
        ["region", "year"],
        counts=("total_qty", "transaction_count"),
        money=("total_sales", "total_profit"),
        weighted={"avg_discount": "discount_count"},
        ratios={"profit_margin": ("total_profit", "total_sales")},
    )
    return out.select(
        "region", "year", "total_sales", "total_qty", "total_profit", "transaction_count", "avg_discount",
        "profit_margin",
    )


def append_member(dim_path: str, spark: SparkSession, member: dict, key: str) -> DataFrame:
    """Append one member to a stored dimension with the next key; existing files are untouched."""
    dim = spark.read.parquet(dim_path)
    top = dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    attrs = [c for c in dim.columns if c != key]
    schema = dim.select(key, *attrs).schema
    new = literal_rows(spark, [(top + 1, *[member[a] for a in attrs])], schema)
    new.write.mode("append").parquet(dim_path)
    return spark.read.parquet(dim_path)


def update_fact(fact: DataFrame, store: VersionedStore, condition, assignments: dict) -> DataFrame:
    """Write a conditionally updated fact as a new committed version; the old one stays readable."""
    version = new_version_id()
    out = store.write(version, "fact_order_item", conditional_update(fact, condition, assignments))
    store.commit(version, ["fact_order_item"])
    return out


def write_fact_by_date(fact: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by order year and month, rows sorted by order date in each file.

    Range partitioning on (date key, fact key) spreads a busy month, or even
    a single busy day, over several tasks instead of sending it to one.
    """
    cal = calendar.select(
        F.col("date_sk").alias("order_date_sk"), F.col("year").alias("order_year"), F.col("month").alias("order_month")
    )
    laid = (
        fact.join(F.broadcast(cal), "order_date_sk")
        .repartitionByRange("order_date_sk", "fact_sk")
        .sortWithinPartitions("order_date_sk", "fact_sk")
    )
    laid.select(*fact.columns, "order_year", "order_month").write.mode("errorifexists").partitionBy(
        "order_year", "order_month"
    ).parquet(path)
    return fact.sparkSession.read.parquet(path).select(*fact.columns)


def read_fact_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One order month of a date-laid-out fact; only that month's folder is read."""
    return spark.read.parquet(path).where((F.col("order_year") == year) & (F.col("order_month") == month))


# View bodies in Spark SQL over the published ``dw`` tables.
# Views that show members total the fact before they join the members' names.  Joined first, all lines
# of one customer would have to meet in a single task, since the groups are made by customer as well.
def _view_sql(ns: str) -> dict[str, str]:
    s = "CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE)"
    q = "CAST(SUM(f.qty) AS BIGINT)"
    return {
        "cube0": f"""SELECT d.date_value, d.day, d.week, d.month, d.quarter, d.year, {q} AS total_qty, {s} AS total_sales
FROM {ns}.fact_order_item f JOIN {ns}.dim_date d ON f.order_date_sk = d.date_sk
GROUP BY d.date_value, d.day, d.week, d.month, d.quarter, d.year""",
        "cube1": f"""SELECT t.customer_sk, c.customer_name, t.region, t.state, t.city, t.year, t.quarter,
  t.total_qty, t.total_sales
FROM (SELECT f.customer_sk, g.region, g.state, g.city, d.year, d.quarter, {q} AS total_qty, {s} AS total_sales
  FROM {ns}.fact_order_item f JOIN {ns}.dim_geog g ON f.geog_sk = g.geog_sk
  JOIN {ns}.dim_date d ON f.order_date_sk = d.date_sk
  GROUP BY f.customer_sk, g.region, g.state, g.city, d.year, d.quarter) t
JOIN {ns}.dim_customer c ON t.customer_sk = c.customer_sk""",
        "cube2": f"""SELECT d.year, d.week, p.product_category, c.customer_segment, g.region, {q} AS total_qty,
  {s} AS total_sales
FROM {ns}.fact_order_item f JOIN {ns}.dim_date d ON f.order_date_sk = d.date_sk
JOIN {ns}.dim_product p ON f.product_sk = p.product_sk JOIN {ns}.dim_customer c ON f.customer_sk = c.customer_sk
JOIN {ns}.dim_geog g ON f.geog_sk = g.geog_sk
GROUP BY d.year, d.week, p.product_category, c.customer_segment, g.region""",
        "cube3": f"""SELECT p.product_category, d.year, {q} AS total_qty, {s} AS total_sales
FROM {ns}.fact_order_item f JOIN {ns}.dim_product p ON f.product_sk = p.product_sk
JOIN {ns}.dim_date d ON f.order_date_sk = d.date_sk GROUP BY p.product_category, d.year""",
        "customer_segment_sales": f"""SELECT c.customer_segment,
  CAST(COALESCE(ROUND(SUM(t.sales), 0), 0) AS DOUBLE) AS total_sales
FROM {ns}.dim_customer c LEFT JOIN (SELECT customer_sk, SUM(CAST(sales AS DECIMAL(18,4))) AS sales
  FROM {ns}.fact_order_item GROUP BY customer_sk) t ON t.customer_sk = c.customer_sk
GROUP BY c.customer_segment""",
        "mega_cube": f"""SELECT d.date_sk, d.year, d.month, d.week, g.geog_sk, g.region, p.product_sk, p.product_category,
  p.product_sub_category, c.customer_sk, c.customer_segment, t.total_sales, t.total_qty, t.total_profit,
  t.avg_discount, t.transaction_count
FROM (SELECT f.order_date_sk, f.geog_sk, f.product_sk, f.customer_sk, {s} AS total_sales, {q} AS total_qty,
    CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
    try_divide(CAST(SUM(f.discount) AS DOUBLE), COUNT(f.discount)) AS avg_discount,
    COUNT(*) AS transaction_count
  FROM {ns}.fact_order_item f GROUP BY f.order_date_sk, f.geog_sk, f.product_sk, f.customer_sk) t
JOIN {ns}.dim_date d ON t.order_date_sk = d.date_sk JOIN {ns}.dim_geog g ON t.geog_sk = g.geog_sk
JOIN {ns}.dim_product p ON t.product_sk = p.product_sk JOIN {ns}.dim_customer c ON t.customer_sk = c.customer_sk""",
    }


# What catalog users read about each namespace and table.
STAGING_COMMENT = "Raw landing layer - mirrors the source CSV 1:1."
WAREHOUSE_COMMENT = "Warehouse layer - conformed dimensions, fact and reporting views."
TABLE_COMMENTS = {
    "order_extract": "Raw landing table - one row per source CSV line.",
    "fact_order_item": "Transactional fact - grain: one order line item.",
    "dim_date": "Calendar dimension",
    "dim_customer": "Customer master",
    "dim_product": "Product master",
    "dim_geog": "Geography",
    "dim_ship_mode": "Ship methods",
}


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _drop_object(spark: SparkSession, name: str) -> None:
    """Drop a published table or view of this name, whichever it is."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {_q(name)}")


def publish(
    spark: SparkSession,
    star: Star,
    root: str,
    staging_path: str | None = None,
    staging_ns: str = "staging",
    dw_ns: str = "dw",
    analyze: bool = True,
) -> DataFrame:
    """Publish staging and the star as catalog tables in two namespaces and register the cubes as views.

    With ``analyze`` each table's row count and size are recorded in the
    catalog (``ANALYZE TABLE``), where the optimizer reads them when planning
    queries over the views.

    Tables are external tables over files that are already stored: the star's
    committed version and the staging files at ``staging_path``; nothing is
    copied.  A table with no stored files (a star built in memory) is written
    once under ``root``.  Republishing drops and recreates objects of the same
    name; dropping an external table leaves its files alone.  Returns
    namespace, object_name, object_type and the rows each object yields.
    """
    version = new_version_id()
    objects: list[tuple[str, str, str]] = []
    for ns, comment in ((staging_ns, STAGING_COMMENT), (dw_ns, WAREHOUSE_COMMENT)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(ns)} LOCATION '{root}/{ns}.db'")
        spark.sql(f"COMMENT ON DATABASE {_q(ns)} IS '{comment}'")

    def location(ns: str, name: str, df: DataFrame, stored: str | None) -> str:
        if stored:
            return stored
        path = f"{root}/{ns}.db/{name}/v={version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    stored_star = star.store is not None and star.version is not None
    tables = [(staging_ns, "order_extract", star.staging, staging_path)] + [
        (dw_ns, t, star[t], star.store.table_path(star.version, t) if stored_star else None) for t in STAR_TABLES
    ]
    for ns, name, df, stored in tables:
        path = location(ns, name, df, stored)
        _drop_object(spark, f"{ns}.{name}")
        spark.catalog.createTable(f"{ns}.{name}", path=path, source="parquet", description=TABLE_COMMENTS[name])
        if analyze:
            spark.sql(f"ANALYZE TABLE {_q(ns + '.' + name)} COMPUTE STATISTICS")
        objects.append((ns, name, "table"))
    for name, body in _view_sql(dw_ns).items():
        _drop_object(spark, f"{dw_ns}.{name}")
        spark.sql(f"CREATE VIEW {_q(dw_ns + '.' + name)} AS {body}")
        objects.append((dw_ns, name, "view"))
    parts = [
        spark.table(f"{ns}.{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(ns).alias("namespace"), F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for ns, name, kind in objects
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_comments(spark: SparkSession, staging_ns: str = "staging", dw_ns: str = "dw") -> DataFrame:
    """The comments of the published namespaces and tables, read back from the catalog."""
    rows = []
    for ns in (staging_ns, dw_ns):
        rows.append((ns, ns, "namespace", spark.catalog.getDatabase(ns).description))
        tables = [t for t in TABLE_COMMENTS if (t == "order_extract") == (ns == staging_ns)]
        rows += [(ns, t, "table", spark.catalog.getTable(f"{ns}.{t}").description) for t in tables]
    columns = ("namespace", "object_name", "object_type", "comment")
    return literal_rows(spark, rows, StructType([StructField(c, StringType()) for c in columns]))


def build_from_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The whole job: raw extract lines to staging and quarantine, the star, views and checks.

    Returns object_name and row_count for staging, quarantine and the six star tables.
    """
    from starloom.plans.checks import quality_suite
    from starloom.sources.extract_files import land

    staging, rejected = land(lines, f"{root}/staging", f"{root}/quarantine")
    star = full_reload(staging, VersionedStore(spark, f"{root}/star"))
    publish(spark, star, f"{root}/catalog", staging_path=f"{root}/staging")
    quality_suite(star).write.mode("errorifexists").parquet(f"{root}/quality_suite")
    objects = {"staging": staging, "quarantine": rejected, **{t: star[t] for t in STAR_TABLES}}
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
        for name, df in objects.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FULL_RELOAD_WAREHOUSE_SQL = RETAIL_STAR_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in STAR_TABLES
)
PUBLISH_WAREHOUSE_SQL = (
    RETAIL_STAR_SQL
    + ", "
    + ", ".join(
        f"v_{n} AS ({sql[len(RETAIL_STAR_SQL):]})"
        for n, sql in (
            ("cube0", cubes.CUBE0_SQL),
            ("cube1", cubes.CUBE1_SQL),
            ("cube2", cubes.CUBE2_SQL),
            ("cube3", cubes.CUBE3_SQL),
            ("customer_segment_sales", cubes.CUSTOMER_SEGMENT_SALES_SQL),
            ("mega_cube", cubes.MEGA_CUBE_SQL),
        )
    )
    + "\nSELECT 'staging' AS namespace, 'order_extract' AS object_name, 'table' AS object_type, "
    + "CAST(COUNT(*) AS BIGINT) AS row_count FROM order_extract\n"
    + "\n".join(f"UNION ALL SELECT 'dw', '{t}', 'table', COUNT(*) FROM {t}" for t in STAR_TABLES)
    + "\n"
    + "\n".join(
        f"UNION ALL SELECT 'dw', '{v}', 'view', COUNT(*) FROM v_{v}"
        for v in ("cube0", "cube1", "cube2", "cube3", "customer_segment_sales", "mega_cube")
    )
)
MATERIALIZE_MEGA_CUBE_SQL = cubes.MEGA_CUBE_SQL
ROLLUP_MEGA_CUBE_SQL = RETAIL_STAR_SQL + """
SELECT g.region, d.year, CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(SUM(f.qty) AS BIGINT) AS total_qty, CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
       CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CASE WHEN COUNT(f.discount) > 0 THEN CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) END AS avg_discount,
       CASE WHEN SUM(CAST(f.sales AS DECIMAL(18,4))) <> 0 THEN CAST(SUM(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE)
         / CAST(SUM(CAST(f.sales AS DECIMAL(18,4))) AS DOUBLE) END AS profit_margin
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk JOIN dim_geog g ON f.geog_sk = g.geog_sk
JOIN dim_product p ON f.product_sk = p.product_sk JOIN dim_customer c ON f.customer_sk = c.customer_sk
GROUP BY g.region, d.year"""
APPEND_CUSTOMER_MEMBER_SQL = RETAIL_STAR_SQL + """
SELECT * FROM dim_customer
UNION ALL
SELECT (SELECT COALESCE(MAX(customer_sk), 0) + 1 FROM dim_customer), 'ZZ-99999999', 'New Account', 'Small Business'"""
UPDATE_LARGE_QUANTITY_SALES_SQL = RETAIL_STAR_SQL + """
SELECT c.customer_segment,
       CAST(COALESCE(ROUND(SUM(CAST(CASE WHEN f.qty > 10 THEN f.sales * 100 ELSE f.sales END AS DECIMAL(18,4))), 0), 0)
            AS DOUBLE) AS total_sales
FROM dim_customer c LEFT JOIN fact_order_item f ON f.customer_sk = c.customer_sk
GROUP BY c.customer_segment"""
WRITE_FACT_BY_DATE_SQL = RETAIL_STAR_SQL + "SELECT * FROM fact_order_item"
DIM_DATE_PADDED_SQL = """
WITH b AS (SELECT make_date(year(MIN(order_date)), 1, 1) AS lo, make_date(year(MAX(order_date)), 12, 31) AS hi
           FROM order_extract),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_value FROM b WHERE lo IS NOT NULL)
SELECT date_value, CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month_no,
       monthname(date_value) AS month, CAST((month(date_value) + 2) // 3 AS INTEGER) AS quarter_no,
       'Qtr ' || CAST((month(date_value) + 2) // 3 AS VARCHAR) AS quarter, CAST(day(date_value) AS INTEGER) AS day
FROM d"""
DIM_DATE_NAMED_SQL = """
WITH b AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM order_extract),
d AS (SELECT lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_value FROM b WHERE lo IS NOT NULL)
SELECT CAST(date_diff('day', lo, date_value) + 1 AS BIGINT) AS date_sk, date_value,
       CAST(year(date_value) AS INTEGER) AS year, CAST(quarter(date_value) AS INTEGER) AS quarter,
       CAST(month(date_value) AS INTEGER) AS month, monthname(date_value) AS month_name,
       CAST(day(date_value) AS INTEGER) AS day, CAST(dayofweek(date_value) + 1 AS INTEGER) AS weekday,
       dayname(date_value) AS weekday_name
FROM d"""
PUBLISHED_COMMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ns}' AS namespace, '{name}' AS object_name, '{kind}' AS object_type, '{comment}' AS comment"
    for ns, name, kind, comment in [
        ("staging", "staging", "namespace", STAGING_COMMENT),
        ("dw", "dw", "namespace", WAREHOUSE_COMMENT),
        *[("staging" if t == "order_extract" else "dw", t, "table", c) for t, c in TABLE_COMMENTS.items()],
    ]
)
