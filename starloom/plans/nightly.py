"""The nightly job: new deliveries into the standing warehouse, then star, cube and checks in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.functions.money import money_total
from starloom.plans.checks import quality_suite
from starloom.plans.cubes import weighted_mega_cube
from starloom.plans.retail import STAR_TABLES, Star, full_reload
from starloom.sources.store import VersionedStore
from starloom.streaming.delivered_files import DeliveredFiles


class NightlyWarehouse:
    """A warehouse under ``root`` that is refreshed from delivered extract files.

    Each refresh parses only deliveries that it has not seen.  Staging, quarantine, star, cube and
    check results become visible together; until then, and after a failure, the previous ones stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = DeliveredFiles(spark, f"{self.root}/files")
        self.store = VersionedStore(spark, f"{self.root}/warehouse")

    def refresh(self, landing: str) -> DataFrame:
        """Take in what has landed and return each object's size before and after.

        Columns: ``object_name``, ``rows_before``, ``rows_after``, ``sales_before``, ``sales_after``.  Without new
        deliveries nothing is written.  Before the first refresh every object is empty.
        """
        before = self.store.current_version()
        self.files.load(landing)
        self._renew()
        after = self.store.read("sizes").toDF("object_name", "rows_after", "sales_after")
        if before is None:
            earlier = after.select("object_name", F.lit(0).cast("long").alias("rows_before"), F.lit(None).cast("double").alias("sales_before"))
        else:
            earlier = self.store.read("sizes", before).toDF("object_name", "rows_before", "sales_before")
        found = earlier.join(after, "object_name")
        return found.select("object_name", "rows_before", "rows_after", "sales_before", "sales_after")

    def backfill(self, landing: str) -> DataFrame:
        """Build the warehouse from all past deliveries and record them as one load per landing day.

        Every file is parsed once, and star and cube are built once, from the staging table that the last
        load leaves.  Days recorded earlier are not recorded again.  Run it when a day's deliveries are complete.
        """
        self.refresh(landing)
        path, found = f"{self.root}/daily_loads", self.files.daily_loads()
        try:
            found = found.join(self.spark.read.schema(found.schema).parquet(path).select("load_date"), "load_date", "left_anti")
        except AnalysisException:
            pass  # The first backfill.
        found.coalesce(1).write.mode("append").parquet(path)
        return self.spark.read.schema(found.schema).parquet(path)

    def withdraw(self, deliveries: DataFrame) -> DataFrame:
        """Leave the warehouse as if the given deliveries had never landed; returns each affected file before and after.

        ``deliveries`` holds a column ``delivery_id``.  Each file shows its last remaining delivery again, with the
        lines that this one had in quarantine.  The warehouse must have been refreshed before.
        """
        ids = deliveries.select(F.col("delivery_id").cast("long")).distinct()
        affected = self.files.deliveries().join(ids, "delivery_id", "left_semi")
        affected = affected.groupBy("file_name").agg(F.count("*").alias("withdrawn_deliveries"))
        before = self.store.current_version()
        self.files.withdraw(ids)
        self._renew()
        last = self.files.standing().groupBy("file_name").agg(F.max(F.struct("landed", "delivery_id")).alias("last"))
        found = affected.join(last.select("file_name", F.col("last.delivery_id").alias("restored_delivery_id")), "file_name", "left")
        for when, version in (("before", before), ("after", self.store.current_version())):
            size = self.store.read("staging", version).groupBy("file_name")
            size = size.agg(F.count("*").alias(f"rows_{when}"), money_total("sales").alias(f"sales_{when}"))
            found = found.join(size, "file_name", "left").fillna(0, [f"rows_{when}", f"sales_{when}"])
        sizes = ["rows_before", "rows_after", "sales_before", "sales_after"]
        return found.select("file_name", "withdrawn_deliveries", "restored_delivery_id", *sizes)

    def _renew(self) -> None:
        """Build a new version of everything if the deliveries that count are others than those of the current one."""
        current = self.store.current_version()
        if current is None or self._taken_in(current).exceptAll(self._taken_in()).count():
            full_reload(
                self.files.staged(),
                self.store,
                extras={
                    "staging": lambda star: star.staging,
                    "quarantine": lambda star: self.files.rejected(),
                    "mega_cube": weighted_mega_cube,
                    "quality_suite": quality_suite,
                    "load_audit": lambda star: self._taken_in(),
                    "sizes": self._sizes,
                },
            )

    def _taken_in(self, version: str | None = None) -> DataFrame:
        """The load's audit record: deliveries and withdrawals so far, and the landing time up to which deliveries reach (the mark)."""
        if version is not None:
            return self.store.read("load_audit", version)
        # Both only grow, so equal counts mean the same deliveries.
        out = self.files.withdrawn().withColumn("out", F.lit(True))
        return self.files.deliveries().join(out, "delivery_id", "left").agg(
            F.count("*").alias("deliveries"), F.count("out").alias("withdrawn"), F.timestamp_micros(F.max("landed")).alias("mark")
        )

    def _sizes(self, star: Star) -> DataFrame:
        sales = {"staging": "sales", "fact_order_item": "sales", "mega_cube": "total_sales"}
        found = None
        for name in ("staging", "quarantine", *STAR_TABLES, "mega_cube"):
            total = money_total(sales[name]) if name in sales else F.lit(None).cast("double")
            size = star[name].agg(F.count("*").alias("row_count"), total.alias("sales"))
            size = size.select(F.lit(name).alias("object_name"), "row_count", "sales")
            found = size if found is None else found.unionByName(size)
        return found
