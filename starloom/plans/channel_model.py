"""The second, snowflake sales model over channel sales.

Channels and regions get dense surrogate keys; each country member carries its
region's key (the snowflake); customers and products keep their source keys.
The fact looks up channel and country keys and keeps the natural customer and
product ids.  The same dimension and key operators as the retail star build
it, with no change to them.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import DimensionSpec, build_dimension
from starloom.operators.facts import Lookup, measured_bytes, swap_keys
from starloom.operators.keys import dense_keys
from starloom.plans.retail import Star, store_for
from starloom.sources.store import new_version_id
from starloom.sources.tables import input_key, read_table

DIM_SALES_CHANNEL = DimensionSpec(
    name="dim_sales_channel",
    key="channel_sk",
    columns=(("channel_name", "sales_channel"),),
    lookup=(("channel_name", "sales_channel"),),
    order=("channel_name",),
    required=("sales_channel",),
)
DIM_SALES_REGION = DimensionSpec(
    name="dim_sales_region",
    key="region_sk",
    columns=(("region_name", "region"),),
    lookup=(("region_name", "region"),),
    order=("region_name",),
    required=("region",),
)
DIM_SALES_CUSTOMER = DimensionSpec(
    name="dim_sales_customer",
    key=None,
    columns=(("customer_id", "cust_id"), ("customer_name", "cust_name")),
    lookup=(("customer_id", "cust_id"),),
    order=("customer_id", "customer_name"),
)
DIM_SALES_PRODUCT = DimensionSpec(
    name="dim_sales_product",
    key=None,
    columns=(
        ("product_id", "product_id"),
        ("product_name", "product_sold"),
        ("product_type", "product_type"),
        ("unit_price", "unit_price"),
    ),
    lookup=(("product_id", "product_id"),),
    order=("product_id", "product_name", "product_type", "unit_price"),
)

SALES_LOOKUPS = (
    Lookup("dim_sales_channel", "channel_sk", "channel_sk", (("sales_channel", "channel_name"),)),
    Lookup("dim_sales_country", "country_sk", "country_sk", (("country", "country_name"),)),
)
SALES_TABLES = (
    "dim_sales_channel",
    "dim_sales_region",
    "dim_sales_country",
    "dim_sales_customer",
    "dim_sales_product",
    "fact_channel_sale",
)


def dim_sales_country(sales: DataFrame, regions: DataFrame, scratch: str) -> tuple[DataFrame, int]:
    """Countries under their region (snowflake): one member per distinct (country, region)."""
    pairs = sales.where(F.col("region").isNotNull()).select(
        F.col("country").alias("country_name"), F.col("region").alias("region_name")
    ).distinct()
    with_parent = pairs.join(regions, "region_name").select("country_name", "region_sk")
    keyed, n = dense_keys(with_parent, ["country_name", "region_sk"], "country_sk", scratch=scratch)
    return keyed.select("country_sk", "country_name", "region_sk"), n


def fact_channel_sale(
    sales: DataFrame, dims: dict[str, DataFrame], rows: dict[str, int], scratch: str, sizes: dict[str, int] | None = None
):
    keyed = swap_keys(sales, dims, SALES_LOOKUPS, rows, dim_sizes=sizes)
    lines = keyed.select(
        "row_id", "date_sold", "units_sold", "channel_sk", F.col("cust_id").alias("customer_id"), "product_id",
        "country_sk",
    )
    order = ["date_sold", "row_id", "country_sk", "units_sold", "channel_sk", "customer_id", "product_id"]
    return dense_keys(lines, order, "fact_sk", scratch=scratch)


def build_sales_model(sales: DataFrame, store) -> Star:
    """Write the five dimensions and the fact as one committed version."""
    version = new_version_id()
    scratch = f"{store.root}/v={version}/_scratch"
    tables, rows = {}, {}

    def write(name: str, df: DataFrame) -> None:
        tables[name] = store.write(version, name, df)

    def keyed(spec: DimensionSpec):
        dim, n = build_dimension(sales, spec, scratch=f"{scratch}/{spec.name}")
        return spec.name, store.write(version, spec.name, dim), n

    def natural(spec: DimensionSpec):
        dim, _ = build_dimension(sales, spec)
        return spec.name, store.write(version, spec.name, dim), None

    # The four independent dimensions are built side by side; countries need regions.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(keyed, DIM_SALES_CHANNEL), pool.submit(keyed, DIM_SALES_REGION),
                   pool.submit(natural, DIM_SALES_CUSTOMER), pool.submit(natural, DIM_SALES_PRODUCT)]
        for f in futures:
            name, df, n = f.result()
            tables[name] = df
            if n is not None:
                rows[name] = n
    country, rows["dim_sales_country"] = dim_sales_country(sales, tables["dim_sales_region"], f"{scratch}/country")
    write("dim_sales_country", country)
    sizes = {name: measured_bytes(tables[name]) for name in ("dim_sales_channel", "dim_sales_country")}
    fact, rows["fact_channel_sale"] = fact_channel_sale(sales, tables, rows, f"{scratch}/fact", sizes)
    write("fact_channel_sale", fact)
    store.commit(version, list(tables))
    return Star(sales, tables, rows, version, store)


_MODELS: dict[tuple[str, str], Star] = {}
_LOCK = threading.Lock()


def sales_model(spark: SparkSession, input_dir: str) -> Star:
    """The second model over ``<input_dir>/channel_sales.parquet``, built once per application."""
    key = (spark.sparkContext.applicationId, input_key(input_dir))
    with _LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = build_sales_model(read_table(spark, input_dir, "channel_sales"), store_for(spark, input_dir, "sales"))
            _MODELS[key] = model
        return model


def product_sold_mismatch(sales: DataFrame) -> DataFrame:
    """Rows whose product_sold text differs from product_id (nulls never differ)."""
    return sales.where(F.col("product_sold") != F.col("product_id"))


def channel_units_by_region(model: Star) -> DataFrame:
    """Units and sale lines per region and channel through the snowflake."""
    fact = model["fact_channel_sale"]
    country = model["dim_sales_country"]
    region = model["dim_sales_region"]
    channel = model["dim_sales_channel"]
    rows = (
        fact.join(country.select("country_sk", "region_sk"), "country_sk")
        .join(region, "region_sk")
        .join(channel, "channel_sk")
    )
    return rows.groupBy("region_name", "channel_name").agg(
        F.sum("units_sold").cast("bigint").alias("total_units"), F.count(F.lit(1)).alias("sale_lines")
    )


SALES_MODEL_SQL = """
WITH dim_sales_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY channel_name) AS BIGINT) AS channel_sk, channel_name
  FROM (SELECT DISTINCT sales_channel AS channel_name FROM channel_sales WHERE sales_channel IS NOT NULL)
),
dim_sales_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region_name) AS BIGINT) AS region_sk, region_name
  FROM (SELECT DISTINCT region AS region_name FROM channel_sales WHERE region IS NOT NULL)
),
dim_sales_country AS (
  SELECT CAST(row_number() OVER (ORDER BY p.country_name NULLS FIRST, r.region_sk) AS BIGINT) AS country_sk,
         p.country_name, r.region_sk
  FROM (SELECT DISTINCT country AS country_name, region AS region_name FROM channel_sales WHERE region IS NOT NULL) p
  JOIN dim_sales_region r ON p.region_name = r.region_name
),
dim_sales_customer AS (
  SELECT DISTINCT cust_id AS customer_id, cust_name AS customer_name FROM channel_sales
),
dim_sales_product AS (
  SELECT DISTINCT product_id, product_sold AS product_name, product_type, unit_price FROM channel_sales
),
fact_lines AS (
  SELECT s.row_id, s.date_sold, s.units_sold, c.channel_sk, s.cust_id AS customer_id, s.product_id, k.country_sk
  FROM channel_sales s JOIN dim_sales_channel c ON s.sales_channel = c.channel_name
  JOIN dim_sales_country k ON s.country = k.country_name
),
fact_channel_sale AS (
  SELECT CAST(row_number() OVER (ORDER BY date_sold, row_id, country_sk, units_sold NULLS FIRST, channel_sk,
                                 customer_id, product_id) AS BIGINT) AS fact_sk, *
  FROM fact_lines
)
"""
DIM_SALES_CHANNEL_SQL = SALES_MODEL_SQL + "SELECT * FROM dim_sales_channel"
DIM_SALES_REGION_SQL = SALES_MODEL_SQL + "SELECT * FROM dim_sales_region"
DIM_SALES_COUNTRY_SQL = SALES_MODEL_SQL + "SELECT * FROM dim_sales_country"
DIM_SALES_CUSTOMER_SQL = SALES_MODEL_SQL + "SELECT * FROM dim_sales_customer"
DIM_SALES_PRODUCT_SQL = SALES_MODEL_SQL + "SELECT * FROM dim_sales_product"
FACT_CHANNEL_SALE_SQL = SALES_MODEL_SQL + "SELECT * FROM fact_channel_sale"
PRODUCT_SOLD_MISMATCH_SQL = "SELECT * FROM channel_sales WHERE product_sold <> product_id"
CHANNEL_UNITS_BY_REGION_SQL = SALES_MODEL_SQL + """
SELECT r.region_name, c.channel_name, CAST(SUM(f.units_sold) AS BIGINT) AS total_units,
       CAST(COUNT(*) AS BIGINT) AS sale_lines
FROM fact_channel_sale f JOIN dim_sales_country k ON f.country_sk = k.country_sk
JOIN dim_sales_region r ON k.region_sk = r.region_sk JOIN dim_sales_channel c ON f.channel_sk = c.channel_sk
GROUP BY r.region_name, c.channel_name"""
