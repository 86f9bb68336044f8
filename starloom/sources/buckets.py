"""A stored table dealt into buckets by key, so that a merge rewrites only the buckets it touches.

Every change writes the touched buckets into a new folder and then appends one record that names
them.  A bucket's newest record tells where its rows are; all other buckets stay in the files they
were written to.  Nothing is overwritten, so a failed change leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.sources.literal import literal_rows
from starloom.sources.store import new_version_id

_PLACES_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("filled", T.BooleanType(), False),
    ]
)


class BucketedTable:
    """Rows of ``schema`` under ``root``, dealt by the hash of the columns ``key`` into ``buckets`` folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def places(self) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        try:
            records = self.spark.read.schema(_PLACES_SCHEMA).parquet(f"{self.root}/_places")
        except AnalysisException:
            return {}
        last = records.groupBy("bucket").agg(F.max(F.struct("version", "filled")).alias("last"))
        return {
            r["bucket"]: f"{self.root}/v={r['last']['version']}/_bucket={r['bucket']}"
            for r in last.where("last.filled").collect()
        }

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        places = self.places()
        paths = [places[b] for b in (sorted(places) if buckets is None else buckets) if b in places]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys in ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def replace(self, buckets: list[int], rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows of ``buckets``; they must belong there."""
        version = new_version_id()
        path = f"{self.root}/v={version}"
        dealt = rows.select(*self.schema.names, self.bucket().alias("_bucket"))
        # Small buckets share a task, and a bucket with a very frequent key is split over several.
        dealt.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        written = self.spark.read.schema(dealt.schema).parquet(path)
        filled = {r[0] for r in written.select("_bucket").distinct().collect()}
        records = [(b, version, b in filled) for b in buckets]
        literal_rows(self.spark, records, _PLACES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_places")
