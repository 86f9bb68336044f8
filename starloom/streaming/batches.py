"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

Each micro-batch writes its output into new folders of its own and then
appends one commit record naming them.  A batch id that is already committed
is skipped, so a replayed batch changes nothing; output of a batch that died
before committing is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.sources.literal import literal_rows

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, so that it may outgrow the executors' memory.

    A stream copies the session's settings when it starts, so the former setting returns afterwards.
    """
    former = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, former)


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def path(self) -> str:
        return f"{self.root}/_batches"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        except AnalysisException:
            return None

    def committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: int, paths: dict[str, str]) -> None:
        now = dt.datetime.now()
        rows = [(batch_id, t, p, now) for t, p in paths.items()]
        literal_rows(self.spark, rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def paths(self, table: str) -> list[str]:
        log = self._log()
        if log is None:
            return []
        return [r["path"] for r in log.where(F.col("table") == table).select("path").distinct().collect()]

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Every committed batch output of ``table`` (one path per batch)."""
        paths = self.paths(table)
        if not paths:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, table: str, schema: T.StructType) -> DataFrame:
        """What the latest committed batch wrote of ``table``."""
        log = self._log()
        last = None if log is None else log.where(F.col("table") == table).agg(F.max_by("path", "batch_id")).first()[0]
        return literal_rows(self.spark, [], schema) if last is None else self.spark.read.schema(schema).parquet(last)
