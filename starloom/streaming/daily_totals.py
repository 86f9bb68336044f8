"""Daily order totals kept current while landed files stream in.

A stateful streaming aggregation keeps one running total per order date, so
lines that land months after their order date still update that old day.
No watermark is set: nothing is dropped as late, and the state is bounded by
the number of calendar days, not by the number of lines.  Each micro-batch's
changed days are merged into a versioned daily table; the batch log makes a
replayed batch a no-op and the checkpoint makes a restart resume without
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.money import MONEY
from starloom.operators.history import latest_per_key
from starloom.sources.literal import literal_rows
from starloom.streaming.batches import BatchLog

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("total_qty", T.LongType()),
        T.StructField("_sales", T.DecimalType(28, 4)),
        T.StructField("order_lines", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def daily_batch_writer(spark: SparkSession, root: str):
    log = BatchLog(spark, root)

    def handle(changed: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        previous = _latest_daily(spark, log)
        update = changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*DAILY_SCHEMA.names)
        # Aggregation state is cumulative, so the latest batch's value of a day is its total.
        merged = latest_per_key(previous.unionByName(update), ["order_date"], ["batch_id"])
        path = log.new_path("daily", batch_id)
        merged.write.parquet(path)
        log.commit(batch_id, {"daily": path})

    return handle


def run_daily_totals(
    spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_batch: int = 512
) -> DataFrame:
    """Stream the landed order lines in ``landing`` into daily totals; return the current totals."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    totals = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum(F.col("sales").cast(MONEY)).alias("_sales"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(daily_batch_writer(spark, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, root)


def _latest_daily(spark: SparkSession, log: BatchLog) -> DataFrame:
    """The daily table written by the latest committed batch (one row per day)."""
    paths = log.paths("daily")
    if not paths:
        return literal_rows(spark, [], DAILY_SCHEMA)
    latest = max(paths, key=lambda p: int(p.rsplit("batch=", 1)[1].split("-", 1)[0]))
    return spark.read.schema(DAILY_SCHEMA).parquet(latest)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed daily totals."""
    daily = _latest_daily(spark, BatchLog(spark, root))
    return daily.select(
        "order_date", "total_qty", F.col("_sales").cast("double").alias("total_sales"), "order_lines"
    )


DAILY_TOTALS_SQL = """
SELECT order_date, CAST(SUM(quantity) AS BIGINT) AS total_qty,
       CAST(SUM(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, CAST(COUNT(*) AS BIGINT) AS order_lines
FROM order_extract WHERE order_date IS NOT NULL GROUP BY order_date"""
