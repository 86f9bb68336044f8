"""Versioned table storage in the cluster's shared checkpoint folder.

Parquet has no transactions, so a reload writes every table of a load into a
new version directory and then appends one commit record.  Readers resolve the
latest committed version once, so a load that fails midway leaves the previous
version readable.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.sources.literal import literal_rows

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "starloom writes its tables under spark.checkpoint.dir; set it to a folder "
            "that every executor can reach"
        )
    return d.rstrip("/")


def new_version_id() -> str:
    """Sortable, unique version name."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:10]}"


class VersionedStore:
    """Groups of tables written together and published with one commit record."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def write(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted version and return it read back from storage."""
        path = self.table_path(version, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, version: str, names: list[str]) -> None:
        """Publish a version: from now on readers resolve to it."""
        self._commit(version, names)

    def _commit(self, version: str, names: list[str]) -> None:
        row = [(version, datetime.now(), names)]
        literal_rows(self.spark, row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )

    def current_version(self) -> str | None:
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def paths(self, name: str) -> list[str]:
        """Where each committed version that has a table ``name`` keeps it, oldest first."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return []
        versions = commits.where(F.array_contains("tables", name)).select("version").distinct().collect()
        return [self.table_path(v, name) for v in sorted(r["version"] for r in versions)]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.table_path(version, name))
