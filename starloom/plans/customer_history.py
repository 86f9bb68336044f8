"""The standing type 2 customer dimension: each batch of changes is merged into the stored versions.

The versions lie in buckets by customer.  A merge reads the current version of the customers that
changed, ends those that a real change replaces, appends the new versions, and rewrites only the
buckets of these customers; all keys given out before stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import dense_keys
from starloom.plans.customers import SCD2_CUSTOMER_SQL, TRACKED, scd2_customer
from starloom.plans.loads import LoadLog
from starloom.sources.buckets import BucketedTable
from starloom.sources.store import new_version_id

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("customer_sk", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        *(T.StructField(name, T.StringType()) for name in TRACKED),
        T.StructField("effective_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("current_flag", T.BooleanType()),
        T.StructField("change_id", T.LongType()),
    ]
)


class CustomerHistory(LoadLog):
    """Dated customer versions under ``root``, with the mark up to which changes are merged and one audit record per load."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64, clock: Callable[[], dt.datetime] = dt.datetime.now):
        super().__init__(spark, root, clock)
        self.table = BucketedTable(spark, f"{self.root}/versions", VERSIONS_SCHEMA, ["customer_id"], buckets)

    def load(self, updates: DataFrame) -> DataFrame:
        """Merge the changes made after the stored mark and return all versions with what this load did to them.

        ``merge_action`` is 'added', 'expired' (a stored version that got an end) or 'kept'.  A change
        that alters no tracked value adds nothing.  Without new changes only the audit grows.
        """
        before, load_id = self.mark(), new_version_id()
        fresh = updates if before is None else updates.where(F.col("changed_at") > F.lit(before))
        found = fresh.agg(F.count("*").alias("n"), F.max("changed_at").alias("mark")).first()
        stored = self.table.read()
        top = stored.agg(F.max("customer_sk")).first()[0] or 0
        ended = None
        if found["n"]:
            ended = self._merge(stored, fresh, top, f"{self.root}/loads/{load_id}")
            self._record_mark(found["mark"])
        self._record_load(load_id, found["n"], 0, before, found["mark"] or before)
        action = F.when(F.col("customer_sk") > top, "added")
        if ended is None:
            return self.table.read().withColumn("merge_action", F.lit("kept"))
        versions = self.table.read().join(ended.select("change_id", F.lit("expired").alias("_ended")), "change_id", "left")
        return versions.select(*VERSIONS_SCHEMA.names, F.coalesce(action, "_ended", F.lit("kept")).alias("merge_action"))

    def _merge(self, stored: DataFrame, fresh: DataFrame, top: int, scratch: str) -> DataFrame:
        """Write the merged buckets; returns the stored versions that ended, with their end."""

        def kept(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{scratch}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

        current = stored.where("current_flag").join(fresh.select("customer_id").distinct(), "customer_id", "left_semi")
        current = kept(current, "current")
        # The current version opens each customer's chain of changes, so only what differs from it counts.
        columns = ["customer_id", *TRACKED, "changed_at", "change_id"]
        chain = current.withColumnRenamed("effective_date", "changed_at").select(*columns).unionByName(fresh.select(*columns))
        versions = kept(scd2_customer(chain), "versions")
        ended = versions.join(current, "change_id", "left_semi").where("not current_flag")
        ended = kept(ended.select("change_id", F.col("end_date").alias("_end")), "ended")
        added = versions.join(current, "change_id", "left_anti").drop("customer_sk")
        order = ["customer_id", "effective_date", "change_id"]
        added, n = dense_keys(added, order, "customer_sk", start=top + 1, scratch=f"{scratch}/keys")
        if n:
            touched = self.table.touched_by(added)
            rows = self.table.read(touched).join(ended, "change_id", "left")
            rows = rows.withColumn("end_date", F.coalesce("end_date", "_end")).withColumn("current_flag", F.col("end_date").isNull())
            self.table.replace(touched, rows.select(*VERSIONS_SCHEMA.names).unionByName(added.select(*VERSIONS_SCHEMA.names)))
        return ended


#: The versions after changes up to the start of 2024 were stored and the later ones merged.
MERGED_HISTORY_SQL = (
    "WITH versions AS ("
    + SCD2_CUSTOMER_SQL
    + """),
dated AS (SELECT *, effective_date > TIMESTAMP '2024-01-01' AS later FROM versions)
SELECT CAST(row_number() OVER (ORDER BY later, customer_id, effective_date, change_id) AS BIGINT) AS customer_sk,
       * EXCLUDE (customer_sk, later),
       CASE WHEN later THEN 'added' WHEN end_date > TIMESTAMP '2024-01-01' THEN 'expired' ELSE 'kept' END AS merge_action
FROM dated"""
)
