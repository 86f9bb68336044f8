"""Loads that keep a current-lines table: full upsert, incremental loads with a
high-water mark, and the per-file load audit.

A load of the current-lines table writes only its new lines, and a small list of the stored
lines that they replace; both become visible with one commit.  Stored lines are never written
again.  The high-water mark and the audit records are small append-only tables next to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.operators.history import latest_per_key
from starloom.plans.customers import LINE_VERSION_ORDER
from starloom.sources.literal import literal_rows
from starloom.sources.store import VersionedStore, new_version_id

# Columns that must be non-null for a landed line to pass every dimension lookup.
LOOKUP_COLUMNS = ["order_date", "ship_mode", "customer_id", "product_id", "product_name", "postal_code", "city"]

_MARK_SCHEMA = T.StructType(
    [T.StructField("mark", T.TimestampNTZType(), False), T.StructField("recorded_at", T.TimestampNTZType(), False)]
)
_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("rows_rejected", T.LongType(), False),
        T.StructField("mark_before", T.TimestampNTZType(), True),
        T.StructField("mark_after", T.TimestampNTZType(), True),
        T.StructField("recorded_at", T.TimestampNTZType(), False),
    ]
)


class LoadLog:
    """The high-water mark and the audit records of a table that is loaded in steps, under ``root``.

    ``clock`` gives the time written on mark and audit records; pass a fixed
    function to make repeated loads write identical records.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] = dt.datetime.now):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock

    @property
    def mark_path(self) -> str:
        return f"{self.root}/_mark"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def mark(self) -> dt.datetime | None:
        try:
            return self.spark.read.schema(_MARK_SCHEMA).parquet(self.mark_path).agg(F.max("mark")).first()[0]
        except AnalysisException:
            return None

    def _record_mark(self, mark: dt.datetime) -> None:
        literal_rows(self.spark, [(mark, self.clock())], _MARK_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.mark_path)

    def _record_load(self, load_id: str, read: int, rejected: int, before: dt.datetime | None, after: dt.datetime | None) -> None:
        row = (load_id, read, read - rejected, rejected, before, after, self.clock())
        literal_rows(self.spark, [row], _AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def audit(self) -> DataFrame:
        """One record per load."""
        return self.spark.read.schema(_AUDIT_SCHEMA).parquet(self.audit_path)


class CurrentLines(LoadLog):
    """A current-lines table (one row per row_id) with its mark and audit tables."""

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] = dt.datetime.now):
        super().__init__(spark, root, clock)
        self.store = VersionedStore(spark, f"{self.root}/current_lines")

    def _standing(self) -> DataFrame:
        """Every current line with ``_load``, the load that brought it."""
        lines = self.spark.read.parquet(*self.store.paths("lines"))
        replaced = self.store.paths("replaced")
        if not replaced:
            return lines
        return lines.join(self.spark.read.parquet(*replaced), ["row_id", "_load"], "left_anti").select(*lines.columns)

    def current(self) -> DataFrame:
        return self._standing().drop("_load")

    def _add(self, load_id: str, landed: DataFrame) -> None:
        """Store the latest version of each landed line; stored versions of these lines count no longer."""
        stored = None if self.store.current_version() is None else self._standing().select("row_id", "_load")
        latest = latest_per_key(landed, ["row_id"], LINE_VERSION_ORDER)
        added = self.store.write(load_id, "lines", latest.withColumn("_load", F.lit(load_id)))
        if stored is None:
            self.store.commit(load_id, ["lines"])
            return
        self.store.write(load_id, "replaced", stored.join(added.select("row_id"), "row_id", "left_semi"))
        self.store.commit(load_id, ["lines", "replaced"])

    def initialize(self, landed: DataFrame, mark: dt.datetime) -> DataFrame:
        """First load: the current lines of everything landed at or before ``mark``."""
        self._add(new_version_id(), landed.where(F.col("landed_at") <= F.lit(mark)))
        self._record_mark(mark)
        return self.current()

    def load(self, landed: DataFrame) -> DataFrame:
        """Add the lines landed after the stored mark, advance the mark and audit the load.

        Such a line is newer than any stored version of it.  A load that finds no new lines writes only
        its audit record; the table and the mark stay as they are.
        """
        before = self.mark()
        fresh = landed if before is None else landed.where(F.col("landed_at") > F.lit(before))
        stats = fresh.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_any_null(LOOKUP_COLUMNS)).alias("bad"),
            F.max("landed_at").alias("top"),
        ).first()
        load_id = new_version_id()
        after = before
        if stats["n"] or self.store.current_version() is None:
            self._add(load_id, fresh)
        if stats["top"] is not None:
            after = stats["top"]
            self._record_mark(after)
        self._record_load(load_id, stats["n"], stats["bad"], before, after)
        return self.current()


def _any_null(cols: list[str]):
    cond = None
    for c in cols:
        x = F.col(c).isNull()
        cond = x if cond is None else cond | x
    return cond


def upsert_lines(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Merge every landed line into an empty current-lines table and return the stored result."""
    table = CurrentLines(spark, root)
    return table.load(landed)


def load_audit(landed: DataFrame) -> DataFrame:
    """Per landed file: landing time, lines read, loaded and rejected, and the resulting mark."""
    per_file = landed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(_any_null(LOOKUP_COLUMNS)).alias("rows_rejected"),
    )
    # The mark after a file is the greatest landing time so far, which is the file's own.
    return per_file.select(
        "file_name",
        "landed_at",
        "rows_read",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"),
        "rows_rejected",
        F.col("landed_at").alias("high_water_mark"),
    )


def record_file_loads(landed: DataFrame, path: str) -> DataFrame:
    """Append the records of files that the audit table at ``path`` does not know yet; returns the whole table."""
    spark, found = landed.sparkSession, load_audit(landed)
    try:
        found = found.join(spark.read.parquet(path).select("file_name"), "file_name", "left_anti")
    except AnalysisException:
        pass  # The first load.
    found.write.mode("append").parquet(path)
    return spark.read.parquet(path)


LOAD_AUDIT_SQL = """
SELECT file_name, MAX(landed_at) AS landed_at, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE order_date IS NULL OR ship_mode IS NULL OR customer_id IS NULL
            OR product_id IS NULL OR product_name IS NULL OR postal_code IS NULL OR city IS NULL) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL OR ship_mode IS NULL OR customer_id IS NULL
            OR product_id IS NULL OR product_name IS NULL OR postal_code IS NULL OR city IS NULL) AS BIGINT)
         AS rows_rejected,
       MAX(landed_at) AS high_water_mark
FROM order_extract GROUP BY file_name"""
