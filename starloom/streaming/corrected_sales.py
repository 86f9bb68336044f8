"""Monthly sales per region kept current while files stream in, each order line counted once.

The stream's state remembers the versions of every line.  A newer version takes the older
one's figures out of their month and region and adds its own, so a batch costs what it brings,
however many came before.  Nothing is dropped as late.  The state is as large as the table of
current lines and is kept on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.streaming.batches import BatchLog, state_on_disk

_CELL = "order_month date, region string"
_FIGURES = ["order_lines", "total_qty", "total_sales"]
_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("cell", T.StringType()),
        T.StructField("order_lines", T.LongType()),
        T.StructField("total_qty", T.LongType()),
        T.StructField("total_sales", T.DecimalType(38, 0)),
    ]
)


def _versions(lines: DataFrame) -> DataFrame:
    """Each row as a version of its line: sortable text, its cell as JSON, and figures without nulls (sales in ten-thousandths)."""
    return lines.select(
        "row_id",
        F.concat(F.date_format("landed_at", "yyyyMMddHHmmssSSSSSS"), F.lit(" "), "file_name").alias("version"),
        F.to_json(F.struct(F.trunc("order_date", "month").alias("order_month"), "region")).alias("cell"),
        F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("qty"),
        F.coalesce((F.col("sales").cast("decimal(18,4)") * 10_000).cast("long"), F.lit(0)).alias("sales"),
    )


def _changes(versions: DataFrame) -> DataFrame:
    """What each batch changes: the former versions' figures leave, the newest ones join.

    The state holds a line's versions with the time of their batch, which a repeated batch keeps, so
    the versions known before are those of another time.
    """
    now = F.current_timestamp()
    kept = versions.withColumn("arrived", now).groupBy("row_id").agg(
        F.collect_set(F.struct("version", "cell", "qty", "sales", "arrived")).alias("versions")
    )
    kept = kept.select(
        F.array_max("versions").alias("newest"),
        F.array_max(F.filter("versions", lambda v: v["arrived"] != now)).alias("former"),
    )
    same = F.lit(True)
    for name in ("version", "cell", "qty", "sales"):
        same &= F.col(f"newest.{name}").eqNullSafe(F.col(f"former.{name}"))

    def signed(side: str, sign: int) -> Column:
        figures = [F.lit(sign).cast("long"), sign * F.col(f"{side}.qty"), sign * F.col(f"{side}.sales")]
        return F.struct(F.col(f"{side}.cell").alias("cell"), *[f.alias(n) for f, n in zip(figures, _FIGURES)])

    joined, left = signed("newest", 1), signed("former", -1)
    return kept.where(~same).select(F.inline(F.when(F.col("former").isNull(), F.array(joined)).otherwise(F.array(left, joined))))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in _TOTALS_SCHEMA[1:]])


def run_corrected_sales(
    spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_batch: int = 512
) -> DataFrame:
    """Stream the order lines landed in ``landing`` into the totals under ``root``; return the current totals.

    Columns: ``order_month``, ``region``, ``order_lines``, ``total_qty``, ``total_sales``.  A null month
    or region is a value of its own.  Started again, the stream goes on where it stopped.
    """
    log = BatchLog(spark, root)

    def handle(changes: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        path = log.new_path("totals", batch_id)
        totals = log.latest("totals", _TOTALS_SCHEMA).unionByName(changes)
        _summed(totals).where("order_lines <> 0").write.parquet(path)
        log.commit(batch_id, {"totals": path})

    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    changes = _changes(_versions(lines))
    with state_on_disk(spark):
        query = (
            changes.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    cell = F.from_json("cell", _CELL)
    return log.latest("totals", _TOTALS_SCHEMA).select(
        cell["order_month"].alias("order_month"),
        cell["region"].alias("region"),
        "order_lines",
        "total_qty",
        (F.col("total_sales").cast("decimal(38,4)") / 10_000).cast("double").alias("total_sales"),
    )


CORRECTED_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, region, COUNT(*) AS order_lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_qty,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_sales
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, file_name DESC) AS rn FROM order_extract)
WHERE rn = 1 GROUP BY ALL"""
