"""A stored monthly sales cube that is kept current from newly landed lines alone.

A new line adds to its cell; a line that is sent again first leaves the cell of its former version.
Both are signed changes, totalled per cell and added to the stored totals, so a load costs what it
brings and not what the cube holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.loads import CurrentLines
from starloom.sources.buckets import BucketedTable
from starloom.sources.store import new_version_id

CELL = ["year", "month", "region", "customer_segment", "product_category"]
TOTALS = ["lines", "qty", "sales", "profit"]
_MONEY = T.DecimalType(38, 4)
CUBE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        *(T.StructField(name, T.StringType()) for name in CELL[2:]),
        T.StructField("lines", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("sales", _MONEY),
        T.StructField("profit", _MONEY),
    ]
)


def _signed(lines: DataFrame, sign: int) -> DataFrame:
    """Each line's cell and what it adds to it."""
    money = lambda c: (F.col(c).cast("decimal(18,4)") * sign).cast(_MONEY).alias(c)
    return lines.select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "region",
        F.col("segment").alias("customer_segment"),
        F.col("category").alias("product_category"),
        F.lit(sign).cast("long").alias("lines"),
        (F.col("quantity").cast("long") * sign).alias("qty"),
        money("sales"),
        money("profit"),
    )


def _summed(rows: DataFrame, totals: list[str]) -> DataFrame:
    kind = lambda name: CUBE_SCHEMA[name.removesuffix("_before")].dataType
    return rows.groupBy(*CELL).agg(*[F.coalesce(F.sum(t), F.lit(0)).cast(kind(t)).alias(t) for t in totals])


class StandingCube:
    """Totals per month, region, segment and category under ``root``, stored in buckets of months."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = CurrentLines(spark, f"{self.root}/lines")
        self.table = BucketedTable(spark, f"{self.root}/cube", CUBE_SCHEMA, ["year", "month"], buckets)

    def load(self, landed: DataFrame) -> DataFrame:
        """Take in the lines landed after the stored mark; returns each touched cell before and after.

        The lines' table keeps the mark and the audit.  A cell left without lines goes.
        """
        mark, first = self.lines.mark(), self.lines.store.current_version() is None
        fresh = landed if mark is None else landed.where(F.col("landed_at") > F.lit(mark))
        ids = fresh.select("row_id").distinct()
        former = None if first else self.lines.current()
        changes = _signed(self.lines.load(landed).join(ids, "row_id", "left_semi"), 1)
        if former is not None:
            changes = changes.unionByName(_signed(former.join(ids, "row_id", "left_semi"), -1))
        changes = self._kept(_summed(changes, TOTALS), "changes")

        touched = self.table.touched_by(changes)
        cells = self.table.read(touched)
        before = [f"{t}_before" for t in TOTALS]
        none = lambda names: {name: F.lit(None).cast(CUBE_SCHEMA[name.removesuffix("_before")].dataType) for name in names}
        both = changes.withColumns(none(before)).withColumn("_new", F.lit(True)).unionByName(
            cells.withColumnsRenamed(dict(zip(TOTALS, before))).withColumns(none(TOTALS)).withColumn("_new", F.lit(False))
        )
        totals = both.groupBy(*CELL).agg(F.max("_new").alias("_new"), *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in [*TOTALS, *before]])
        after = [(F.col(t) + F.col(f"{t}_before")).cast(CUBE_SCHEMA[t].dataType).alias(t) for t in TOTALS]
        merged = self._kept(totals.select(*CELL, "_new", *before, *after), "merged")
        if touched:
            self.table.replace(touched, merged.where("lines > 0").select(*CUBE_SCHEMA.names))
        shown = []
        for total in TOTALS:
            kind = "bigint" if total in ("lines", "qty") else "double"
            shown += [F.col(f"{total}_before").cast(kind), F.col(total).cast(kind).alias(f"{total}_after")]
        return merged.where("_new").select(*CELL, *shown)

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/loads/{name}-{new_version_id()}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


#: The cells that lines landed after the start of December 2024 touch, before and after these lines.
CHANGED_CELLS_SQL = """
WITH cells AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m FROM order_extract),
latest AS (
  SELECT *, true AS later FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, file_name DESC) AS rn FROM cells) WHERE rn = 1
  UNION ALL
  SELECT *, false FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM cells WHERE landed_at <= TIMESTAMP '2024-12-01') WHERE rn = 1),
fresh AS (SELECT DISTINCT row_id FROM order_extract WHERE landed_at > TIMESTAMP '2024-12-01')
SELECT y AS year, m AS month, region, segment AS customer_segment, category AS product_category,
       COUNT(*) FILTER (WHERE NOT later) AS lines_before, COUNT(*) FILTER (WHERE later) AS lines_after,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE NOT later), 0) AS BIGINT) AS qty_before,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE later), 0) AS BIGINT) AS qty_after,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE NOT later), 0) AS DOUBLE) AS sales_before,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE later), 0) AS DOUBLE) AS sales_after,
       CAST(COALESCE(SUM(CAST(profit AS DECIMAL(18,4))) FILTER (WHERE NOT later), 0) AS DOUBLE) AS profit_before,
       CAST(COALESCE(SUM(CAST(profit AS DECIMAL(18,4))) FILTER (WHERE later), 0) AS DOUBLE) AS profit_after
FROM latest LEFT JOIN fresh ON latest.row_id = fresh.row_id
GROUP BY ALL HAVING COUNT(fresh.row_id) > 0"""
