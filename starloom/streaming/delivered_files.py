"""Extract files taken in as they are delivered; a file sent again replaces its earlier rows.

Each delivery is a file of its own in the landing folder, under a folder that names it:
``<delivery id>_<landing time in microseconds>/<file name>``.  A restartable stream parses every
delivery once.  Which delivery of a file counts is decided when the rows are read, so the
order in which deliveries are taken in does not matter, and a withdrawn one gives way to the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.functions.money import exact_sum
from starloom.sources.extract_files import parse_lines
from starloom.sources.files import numbered_lines
from starloom.sources.literal import literal_rows
from starloom.sources.tables import STAGING_FIELDS
from starloom.streaming.batches import BatchLog

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_PLACE = r"/(\d+)_(\d+)/([^/]+)$"
_DELIVERY = [T.StructField("file_name", T.StringType()), T.StructField("delivery_id", T.LongType())]
DELIVERIES_SCHEMA = T.StructType([*_DELIVERY, T.StructField("landed", T.LongType())])
PARSED_SCHEMA = T.StructType(
    [
        *_DELIVERY,
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
        *(T.StructField(n, t) for n, t in STAGING_FIELDS),
        T.StructField("reason", T.StringType()),
    ]
)


class DeliveredFiles:
    """The staging table of delivered extract files, with its quarantine, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, self.root)

    def load(self, landing: str, files_per_batch: int = 1000) -> None:
        """Take in every delivery under ``landing`` that is not loaded yet, then stop."""
        stream = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        stream = stream.option("pathGlobFilter", "*.[ct]sv").option("maxFilesPerTrigger", files_per_batch)
        query = (
            stream.load(f"{landing.rstrip('/')}/*")
            .select("path")
            .writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.committed(batch_id):
            return
        part = lambda i: F.regexp_extract("path", _PLACE, i)
        delivery = part(1).cast("long").alias("delivery_id")
        files = batch.select("path", part(3).alias("file_name"), delivery, part(2).cast("long").alias("landed"))
        # Names alone, and no more of them than a batch takes in; the files themselves are read by many tasks.
        files = files.join(self.deliveries().select("delivery_id"), "delivery_id", "left_anti").collect()
        if not files:
            return
        paths = {t: self.log.new_path(t, batch_id) for t in ("parsed", "deliveries")}
        lines = numbered_lines(self.spark, [file["path"] for file in files]).withColumn("delivery_id", delivery)
        parse_lines(lines, ["delivery_id"]).write.parquet(paths["parsed"])
        taken = [tuple(file[name] for name in DELIVERIES_SCHEMA.names) for file in files]
        literal_rows(self.spark, taken, DELIVERIES_SCHEMA).coalesce(1).write.parquet(paths["deliveries"])
        self.log.commit(batch_id, paths)

    def deliveries(self) -> DataFrame:
        """Every delivery taken in."""
        return self.log.read("deliveries", DELIVERIES_SCHEMA)

    def withdrawn(self) -> DataFrame:
        """Ids of the deliveries taken back out, one row each."""
        schema = T.StructType([T.StructField("delivery_id", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/withdrawn").distinct()
        except AnalysisException:
            return literal_rows(self.spark, [], schema)

    def withdraw(self, deliveries: DataFrame) -> None:
        """Take the deliveries with these ``delivery_id``s back out; one that lands later is left out as well."""
        fresh = deliveries.select(F.col("delivery_id").cast("long")).where("delivery_id is not null").distinct()
        fresh = fresh.join(self.withdrawn(), "delivery_id", "left_anti")
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(f"{self.root}/withdrawn")

    def standing(self) -> DataFrame:
        """The deliveries that have not been withdrawn."""
        return self.deliveries().join(self.withdrawn(), "delivery_id", "left_anti")

    def resent(self) -> DataFrame:
        """Every delivery but the first of each file."""
        order = Window.partitionBy("file_name").orderBy("landed", "delivery_id")
        return self.deliveries().withColumn("_place", F.row_number().over(order)).where("_place > 1").drop("_place")

    def daily_loads(self) -> DataFrame:
        """What one load per landing day does to an empty staging table, with one row per day.

        Of a file delivered several times in a day only the last delivery is loaded.  It replaces the
        file's rows of earlier days.
        """
        good = F.col("reason").isNull()
        sizes = self.log.read("parsed", PARSED_SCHEMA).groupBy("delivery_id").agg(
            F.count_if(good).alias("loaded"), F.count_if(~good).alias("rejected"), exact_sum(F.when(good, F.col("sales"))).alias("sales")
        )
        # One row per delivery from here on.
        landed_at = F.timestamp_micros("landed").cast("timestamp_ntz")
        files = self.deliveries().withColumns({"landed_at": landed_at, "load_date": landed_at.cast("date")})
        last = Window.partitionBy("file_name", "load_date").orderBy(F.desc("landed"), F.desc("delivery_id"))
        files = files.withColumn("_place", F.row_number().over(last)).where("_place = 1")
        files = files.join(sizes, "delivery_id", "left").fillna(0, ["loaded", "rejected", "sales"])
        earlier = Window.partitionBy("file_name").orderBy("load_date")
        replaced = lambda c: F.coalesce(F.lag(c).over(earlier), F.lit(0))
        files = files.withColumns({"replaced": replaced("loaded"), "change": F.col("sales") - replaced("sales")})
        days = files.groupBy("load_date").agg(
            F.count("*").alias("files"),
            F.sum("loaded").alias("rows_loaded"),
            F.sum("rejected").alias("rows_rejected"),
            F.sum("replaced").alias("rows_replaced"),
            F.sum("change").alias("change"),
            F.max("landed_at").alias("landed_at"),
        )
        so_far = Window.orderBy("load_date")
        return days.select(
            "load_date",
            "files",
            "rows_loaded",
            "rows_rejected",
            "rows_replaced",
            F.sum(F.col("rows_loaded") - F.col("rows_replaced")).over(so_far).alias("staging_rows"),
            F.sum("change").over(so_far).cast("double").alias("staging_sales"),
            F.max("landed_at").over(so_far).alias("high_water_mark"),
        )

    def _latest(self) -> DataFrame:
        last = self.standing().groupBy("file_name").agg(F.max(F.struct("landed", "delivery_id")).alias("last"))
        last = last.select("file_name", F.col("last.delivery_id").alias("delivery_id"))
        return self.log.read("parsed", PARSED_SCHEMA).join(last, ["file_name", "delivery_id"], "left_semi")

    def staged(self) -> DataFrame:
        """Typed rows of each file's last delivery."""
        rows = self._latest().where("reason is null")
        return rows.select("file_name", "line_no", "delivery_id", *(n for n, _ in STAGING_FIELDS))

    def rejected(self) -> DataFrame:
        """Lines of each file's last delivery that cannot become rows, with the first reason."""
        rows = self._latest().where("reason is not null")
        return rows.select("file_name", "line_no", "delivery_id", "line_text", "reason")
