"""Delimited extract files read from storage.

Files are read as lines of bytes, so Windows-1252 text is never decoded by the platform default,
and a large file is split over many tasks.  Lines are numbered in two steps: the lines of every
byte range are counted first, then each range starts after those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.extract_files import land, loaded_rows, parse_lines


def numbered_lines(spark: SparkSession, paths: str | list[str], pattern: str = "*.[ct]sv") -> DataFrame:
    """``path``, ``file_name``, ``line_no`` (from 1) and ``line`` for every line of the matching files.

    A line ends at a line feed, with the carriage return just before it; a final line feed opens no further line.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(paths)
    # Storage splits files alike whenever this plan runs, so positions are the same in both passes.
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_position"),
        F.col("value").cast("binary").alias("line"),
    )
    ranges = lines.groupBy("path", "_start").agg(
        F.min("_position").alias("_first"),
        F.count("*").alias("_lines"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    whole = Window.partitionBy("path")
    earlier = whole.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # Counted with a line feed each, the lines of a file without a final one exceed its size by that one
    # byte; a byte order mark of three bytes is not part of any line.
    excess = F.sum("_bytes").over(whole) - F.col("_size")
    ranges = ranges.select(
        "path",
        "_start",
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.when(excess.isin(1, -2), F.sum("_lines").over(whole)).alias("_open_line"),
    )
    numbered = lines.join(ranges, ["path", "_start"]).withColumn("line_no", F.col("_position") + F.col("_shift"))
    ended = ~F.col("line_no").eqNullSafe(F.col("_open_line")) & F.expr("substring(line, -1, 1) = X'0D'")
    line = F.when(ended, F.expr("substring(line, 1, octet_length(line) - 1)")).otherwise(F.col("line"))
    return numbered.select("path", "file_name", "line_no", line.alias("line"))


def extract_lines_from_files(spark: SparkSession, path: str, pattern: str = "*.[ct]sv") -> DataFrame:
    """(file_name, line_no, line) for every line of the matching files under ``path``."""
    return numbered_lines(spark, path, pattern).drop("path")


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging rows of the comma-separated extract files under ``path``."""
    return loaded_rows(parse_lines(extract_lines_from_files(spark, path, "*.csv")))


def load_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging rows of the tab-delimited extract files under ``path``."""
    return loaded_rows(parse_lines(extract_lines_from_files(spark, path, "*.tsv")))


def land_files(spark: SparkSession, path: str, staging_path: str, quarantine_path: str):
    """Parse every extract file under ``path`` once; write staging and the quarantine."""
    return land(extract_lines_from_files(spark, path), staging_path, quarantine_path)
