"""A stored table laid out for lookups by any of several columns.

The distinct values of each column are cut into ranges of equal number, and a row lies in the folder
of its ranges.  A lookup finds the range of its value in a small stored list of bounds, so Spark's
partition pruning opens only one range's folders, whichever column is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys

#: Ranges per column of a small table; the folders are as many as their product.
LEAST_RANGES = 5
ROWS_PER_FOLDER = 1_000_000


def _range_name(column: str) -> str:
    return f"_{column}_range"


class LookupTable:
    """Rows under ``root`` that are looked up by one of ``columns`` at a time."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = list(columns)

    def write(self, rows: DataFrame, ranges: int | None = None) -> None:
        """Store ``rows``, each once, into a new table.

        ``ranges`` per column follow from the number of rows unless given.  No file holds more than
        a hundredth of the rows, even if most of them share one value.  Null values lie in the first range.
        """
        rows.write.parquet(f"{self.root}/input")
        rows = self.spark.read.schema(rows.schema).parquet(f"{self.root}/input")
        n = rows.count()
        ranges = ranges or max(LEAST_RANGES, round((n / ROWS_PER_FOLDER) ** (1 / len(self.columns))))
        dealt = rows
        for column in self.columns:
            values = rows.select(column).where(F.col(column).isNotNull()).distinct()
            ranked, distinct = dense_keys(values, [column], "rank", start=0, scratch=f"{self.root}/keys/{column}")
            ranked.write.parquet(f"{self.root}/values/{column}")
            starts = sorted({distinct * i // ranges for i in range(1, ranges)} - {0})
            bounds = self._values(column).where(F.col("rank").isin(starts)).select(column)
            bounds.coalesce(1).write.parquet(f"{self.root}/bounds/{column}")
            dealt = dealt.withColumn(_range_name(column), self._range(column, F.col(column)))
        names = [_range_name(column) for column in self.columns]
        # Small folders share a task, and a folder with very frequent values is split over several.
        dealt = dealt.hint("rebalance", *names).write.option("maxRecordsPerFile", max(1, n // 100))
        dealt.partitionBy(*names).parquet(f"{self.root}/rows")

    def _values(self, column: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/values/{column}")

    def _range(self, column: str, value: Column) -> Column:
        """How many of the column's bounds are not above ``value``."""
        bounds = self.spark.read.parquet(f"{self.root}/bounds/{column}").collect()
        return reduce(lambda total, row: total + F.coalesce((value >= F.lit(row[0])).cast("int"), F.lit(0)), bounds, F.lit(0))

    def _stored(self) -> DataFrame:
        # An empty table has no file that could tell its columns.
        schema = self.spark.read.parquet(f"{self.root}/input").schema
        for column in self.columns:
            schema = schema.add(_range_name(column), "integer")
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows")

    def read(self) -> DataFrame:
        """All rows."""
        return self._stored().drop(*[_range_name(column) for column in self.columns])

    def lookup(self, column: str, value: object) -> DataFrame:
        """The rows with ``value`` in ``column``; only the folders of its range are opened."""
        found = self._stored().where(F.col(_range_name(column)) == self._range(column, F.lit(value)))
        return found.where(F.col(column) == F.lit(value)).drop(*[_range_name(name) for name in self.columns])

    def file_shares(self) -> DataFrame:
        """How much of the table a lookup opens.

        One row per column: ``column_name``, ``distinct_values``, ``files`` of the table, and ``file_share``, the mean
        share of files whose least and greatest value enclose a value of the column (null without values).
        """
        edges = [f(column).alias(f"{name}_{column}") for column in self.columns for name, f in (("least", F.min), ("most", F.max))]
        files = self._stored().groupBy(F.input_file_name().alias("file")).agg(*edges)
        files.write.parquet(f"{self.root}/files")
        files = self.spark.read.schema(files.schema).parquet(f"{self.root}/files")
        shares = []
        for column in self.columns:
            values = self._values(column)
            # A file encloses as many values as lie between the ranks of its edges.
            ranked = files
            for name in ("least", "most"):
                ranks = values.select(F.col(column).alias(f"{name}_{column}"), F.col("rank").alias(name))
                ranked = ranked.join(ranks, f"{name}_{column}", "left")
            opened = ranked.agg(F.count("*").alias("files"), F.sum(F.col("most") - F.col("least") + 1).alias("opened"))
            distinct = values.agg(F.count("*").alias("distinct_values"))
            share = F.try_divide(F.col("opened").cast("double"), F.col("distinct_values") * F.col("files"))
            # Both sides are single rows.
            both = distinct.withColumn("one", F.lit(1)).join(opened.withColumn("one", F.lit(1)), "one")
            shares.append(both.select(F.lit(column).alias("column_name"), "distinct_values", "files", share.alias("file_share")))
        return reduce(DataFrame.unionByName, shares)
