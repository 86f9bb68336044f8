"""What corrections did to order lines, and how the lines' measures spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.differences import row_differences
from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast
from starloom.plans.customers import LINE_VERSION_ORDER, current_lines

SHARES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def first_lines(staging: DataFrame) -> DataFrame:
    """One row per row_id: the version that landed first."""
    order = Window.partitionBy("row_id").orderBy(*LINE_VERSION_ORDER)
    return staging.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def repeated_lines(staging: DataFrame, path: str) -> DataFrame:
    """The lines whose row_id was delivered more than once, stored at ``path``.

    No other line can have changed, and only these few are shuffled with all their columns.
    """
    ids = staging.groupBy("row_id").count().where("count > 1").select("row_id")
    ids.write.parquet(f"{path}/ids")
    ids = staging.sparkSession.read.schema(ids.schema).parquet(f"{path}/ids")
    lines = staging.join(maybe_broadcast(ids, ids.count(), DEFAULT_BROADCAST_ROWS), "row_id", "left_semi")
    lines.write.parquet(f"{path}/lines")
    return staging.sparkSession.read.schema(lines.schema).parquet(f"{path}/lines").select(*staging.columns)


def compare_line_versions(staging: DataFrame, scratch: str) -> DataFrame:
    """Lines whose latest version differs from the first delivered one, with the changed columns and amounts."""
    staging = repeated_lines(staging, f"{scratch}/repeated")
    found = row_differences(first_lines(staging), current_lines(staging), "row_id", scratch, LINE_VERSION_ORDER)
    change = lambda c: (F.coalesce(f"after.{c}", F.lit(0.0)) - F.coalesce(f"before.{c}", F.lit(0.0))).alias(f"{c}_change")
    return found.select(
        "row_id",
        "changed_columns",
        F.col("before.file_name").alias("first_file"),
        F.col("after.file_name").alias("latest_file"),
        change("sales"),
        change("profit"),
    ).where("changed_columns <> ''")


def order_line_spread(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Values of sales, profit and discount below which given shares of each sub-category's lines lie.

    ``lines`` counts the usable values; nulls and NaN are not usable.  A value's share is right
    within 1 / ``accuracy``, from sketches that Spark merges, so a large sub-category is never gathered.
    """
    measures = lines.select("sub_category", "sales", "profit", "discount").unpivot(
        "sub_category", ["sales", "profit", "discount"], "measure", "amount"
    )
    usable = measures.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    sketch = F.percentile_approx("amount", list(SHARES), accuracy)
    spread = usable.groupBy("sub_category", "measure").agg(F.count("*").alias("lines"), sketch.alias("values"))
    pairs = F.arrays_zip(F.array(*map(F.lit, SHARES)).alias("share"), F.col("values").alias("value"))
    return spread.select("sub_category", "measure", "lines", F.inline(pairs).alias("share", "value")).select(
        "sub_category", "measure", "share", "lines", "value"
    )


_COMPARED = [
    "category", "city", "country", "customer_id", "customer_name", "discount", "order_date", "order_id", "postal_code",
    "product_id", "product_name", "profit", "quantity", "region", "sales", "segment", "ship_date", "ship_mode", "state",
    "sub_category",
]
LINE_CHANGES_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at, file_name) AS up,
         row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, file_name DESC) AS down
  FROM order_extract)
SELECT * FROM (
  SELECT a.row_id,
         concat_ws(', ', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}) AS changed_columns,
         a.file_name AS first_file, b.file_name AS latest_file,
         COALESCE(b.sales, 0) - COALESCE(a.sales, 0) AS sales_change,
         COALESCE(b.profit, 0) - COALESCE(a.profit, 0) AS profit_change
  FROM versions a JOIN versions b ON a.row_id = b.row_id WHERE a.up = 1 AND b.down = 1)
WHERE changed_columns <> ''"""
