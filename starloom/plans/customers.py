"""Customer history: current order lines, type 1 and type 2 customer dimensions,
the customer version of each order line, and sales by current segment."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import money_total
from starloom.operators.history import asof_lookup, latest_per_key, scd2_versions
from starloom.sources.tables import input_key, read_table

# Order of versions of one order line: later landing wins, then the greater file name.
LINE_VERSION_ORDER = ["landed_at", "file_name"]
# Attributes whose change opens a new customer version.
TRACKED = ["customer_name", "segment", "city", "state", "postal_code", "region"]


def current_lines(staging: DataFrame) -> DataFrame:
    """One row per row_id: the version with the greatest landed_at, then file_name."""
    return latest_per_key(staging, ["row_id"], LINE_VERSION_ORDER)


_VERSIONS: dict[tuple[str, str], DataFrame] = {}
_LOCK = threading.Lock()


def stored_versions(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """The type 2 customer dimension over ``<input_dir>/customer_updates``, written once per application."""
    key = (spark.sparkContext.applicationId, input_key(input_dir))
    with _LOCK:
        versions = _VERSIONS.get(key)
        if versions is None:
            path = f"{root}/dim_customer_versions"
            scd2_customer(read_table(spark, input_dir, "customer_updates")).write.mode("errorifexists").parquet(path)
            versions = spark.read.parquet(path)
            _VERSIONS[key] = versions
        return versions


def scd2_customer(updates: DataFrame) -> DataFrame:
    """Dated customer versions: one per real change of a tracked attribute."""
    out = scd2_versions(updates, "customer_id", TRACKED, "changed_at", "change_id", sk="customer_sk")
    return out.select(
        "customer_sk", "customer_id", *TRACKED, "effective_date", "end_date", "current_flag", "change_id"
    )


def fact_customer_versions(staging: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order line (non-null customer and date) with the customer version valid on its order date."""
    lines = staging.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "row_id", "file_name", "customer_id", "order_date"
    )
    return asof_lookup(
        lines,
        "customer_id",
        F.col("order_date").cast("timestamp_ntz"),
        versions,
        "customer_id",
        "effective_date",
        "end_date",
        "customer_sk",
        "customer_version_sk",
        version_order="customer_sk",
    )


def segment_sales_as_of_order(staging: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales by the segment each customer had on the order date (type 2 history).

    Lines whose customer has no version on that day count under a null segment.
    """
    lines = staging.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "row_id", "customer_id", "order_date", "sales"
    )
    dated = asof_lookup(
        lines,
        "customer_id",
        F.col("order_date").cast("timestamp_ntz"),
        versions,
        "customer_id",
        "effective_date",
        "end_date",
        "customer_sk",
        "customer_version_sk",
        version_order="customer_sk",
    )
    per_version = dated.groupBy("customer_version_sk").agg(
        F.sum(F.col("sales").cast("decimal(18,4)")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    segments = versions.select(F.col("customer_sk").alias("customer_version_sk"), "segment")
    joined = per_version.join(segments, "customer_version_sk", "left")
    return joined.groupBy("segment").agg(
        money_total("_s").alias("total_sales"), F.sum("_n").cast("bigint").alias("order_lines")
    )


def customer_current_segment_sales(lines: DataFrame, scd1: DataFrame) -> DataFrame:
    """Sales of current order lines under each customer's current segment.

    Lines are first totalled per customer (partial aggregation absorbs a large
    account), then each customer total takes its segment.
    """
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(F.col("sales").cast("decimal(18,4)")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    joined = per_customer.join(scd1.select("customer_id", "customer_segment"), "customer_id")
    return joined.groupBy("customer_segment").agg(
        money_total("_s").alias("total_sales"), F.sum("_n").cast("bigint").alias("order_lines")
    )


CURRENT_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, file_name DESC) AS rn
  FROM order_extract) WHERE rn = 1"""
SCD1_CUSTOMER_SQL = """
WITH base AS (
  SELECT * FROM (SELECT customer_id, customer_name, segment,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                       row_id DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
    FROM order_extract WHERE customer_id IS NOT NULL) WHERE rn = 1),
chg AS (
  SELECT * FROM (SELECT customer_id, customer_name, segment,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM customer_updates) WHERE rn = 1),
merged AS (
  SELECT COALESCE(b.customer_id, c.customer_id) AS customer_id,
         COALESCE(c.customer_name, b.customer_name) AS customer_name,
         COALESCE(c.segment, b.segment) AS customer_segment
  FROM base b FULL JOIN chg c ON b.customer_id = c.customer_id),
dim AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id, customer_name NULLS FIRST, customer_segment NULLS FIRST)
         AS customer_sk
  FROM (SELECT DISTINCT customer_id, customer_name, segment AS customer_segment FROM order_extract
        WHERE customer_id IS NOT NULL)),
keys AS (SELECT customer_id, MIN(customer_sk) AS customer_sk FROM dim GROUP BY customer_id),
top AS (SELECT COALESCE(MAX(customer_sk), 0) AS m FROM dim)
SELECT CAST(COALESCE(k.customer_sk,
         (SELECT m FROM top) + row_number() OVER (PARTITION BY k.customer_sk IS NULL ORDER BY m.customer_id))
       AS BIGINT) AS customer_sk,
       m.customer_id, m.customer_name, m.customer_segment
FROM merged m LEFT JOIN keys k ON m.customer_id = k.customer_id"""
SCD2_CUSTOMER_SQL = """
WITH ordered AS (
  SELECT *, lag(struct_pack(customer_name, segment, city, state, postal_code, region))
              OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS prev
  FROM customer_updates),
opened AS (
  SELECT * FROM ordered
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(customer_name, segment, city, state, postal_code, region))
SELECT CAST(row_number() OVER (ORDER BY customer_id, changed_at, change_id) AS BIGINT) AS customer_sk,
       customer_id, customer_name, segment, city, state, postal_code, region,
       changed_at AS effective_date,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS end_date,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) IS NULL AS current_flag,
       change_id
FROM opened"""
FACT_CUSTOMER_VERSIONS_SQL = (
    "WITH versions AS ("
    + SCD2_CUSTOMER_SQL
    + """)
SELECT s.row_id, s.file_name, s.customer_id, s.order_date, v.customer_sk AS customer_version_sk
FROM order_extract s LEFT JOIN versions v
  ON v.customer_id = s.customer_id AND v.effective_date <= CAST(s.order_date AS TIMESTAMP)
 AND (v.end_date IS NULL OR v.end_date > CAST(s.order_date AS TIMESTAMP))
WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL"""
)
SEGMENT_SALES_AS_OF_ORDER_SQL = (
    "WITH versions AS ("
    + SCD2_CUSTOMER_SQL
    + """)
SELECT v.segment, CAST(SUM(CAST(s.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, CAST(COUNT(*) AS BIGINT) AS order_lines
FROM order_extract s LEFT JOIN versions v
  ON v.customer_id = s.customer_id AND v.effective_date <= CAST(s.order_date AS TIMESTAMP)
 AND (v.end_date IS NULL OR v.end_date > CAST(s.order_date AS TIMESTAMP))
WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
GROUP BY v.segment"""
)
CUSTOMER_CURRENT_SEGMENT_SALES_SQL = (
    "WITH lines AS ("
    + CURRENT_LINES_SQL
    + "), scd1 AS ("
    + SCD1_CUSTOMER_SQL
    + """)
SELECT c.customer_segment, CAST(SUM(CAST(l.sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS order_lines
FROM lines l JOIN scd1 c ON l.customer_id = c.customer_id GROUP BY c.customer_segment"""
)
