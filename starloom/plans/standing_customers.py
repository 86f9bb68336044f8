"""The standing type 1 customer dimension: one row per customer, changed where it is stored.

Customers lie in buckets by id.  A batch of changes rewrites only the buckets of the customers in it,
and no surrogate key ever changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.history import latest_per_key
from starloom.operators.keys import dense_keys
from starloom.sources.buckets import BucketedTable
from starloom.sources.store import new_version_id

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_sk", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
    ]
)


class StandingCustomers:
    """Latest known name and segment of every customer, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = BucketedTable(spark, f"{self.root}/customers", CUSTOMER_SCHEMA, ["customer_id"], buckets)

    def initialize(self, staging: DataFrame, dim_customer: DataFrame) -> None:
        """Fill the table with the customers of ``dim_customer`` as their latest order lines name them.

        The latest line has the greatest order date (null counts as oldest), landing time, row id and
        file name.  Of several keys of one customer the least stays.
        """
        order = ["order_date", "landed_at", "row_id", "file_name"]
        lines = staging.where("customer_id is not null").select("customer_id", *order, "customer_name", "segment")
        lines = latest_per_key(lines, ["customer_id"], order).withColumnRenamed("segment", "customer_segment")
        keys = dim_customer.groupBy("customer_id").agg(F.min("customer_sk").alias("customer_sk"))
        # A key that is not kept is not given again either.
        dim_customer.agg(F.max("customer_sk").alias("customer_sk")).write.parquet(f"{self.root}/given_keys")
        self.table.replace(list(range(self.table.buckets)), lines.join(keys, "customer_id"))

    def merge(self, updates: DataFrame) -> list[int]:
        """Apply each customer's latest change in ``updates``; returns the buckets that were rewritten.

        A null in the change leaves the stored value.  Unknown customers are added, with the next keys in
        the order of their ids.
        """
        path = f"{self.root}/changes/{new_version_id()}"
        order = ["changed_at", "change_id"]
        changes = latest_per_key(updates.select("customer_id", *order, "customer_name", "segment"), ["customer_id"], order)
        changes = changes.select("customer_id", F.col("customer_name").alias("_name"), F.col("segment").alias("_segment"))
        changes.write.parquet(f"{path}/latest")
        changes = self.spark.read.schema(changes.schema).parquet(f"{path}/latest")
        touched = self.table.touched_by(changes)
        if not touched:
            return []
        stored = self.table.read(touched)
        given = self.spark.read.schema("customer_sk long").parquet(f"{self.root}/given_keys")
        top = given.union(self.table.read().select("customer_sk")).agg(F.max("customer_sk")).first()[0] or 0
        added = changes.join(stored, "customer_id", "left_anti")
        added, _ = dense_keys(added, ["customer_id"], "customer_sk", start=top + 1, scratch=f"{path}/added")
        added = added.select("customer_sk", "customer_id", F.col("_name").alias("customer_name"), F.col("_segment").alias("customer_segment"))
        changed = stored.join(changes, "customer_id", "left").select(
            "customer_sk",
            "customer_id",
            F.coalesce("_name", "customer_name").alias("customer_name"),
            F.coalesce("_segment", "customer_segment").alias("customer_segment"),
        )
        self.table.replace(touched, changed.unionByName(added))
        return touched

    def read(self) -> DataFrame:
        return self.table.read()
