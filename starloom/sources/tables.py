"""Reading the landed tables and the typed staging schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 typed fields of an order extract, in file order.
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.TimestampNTZType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("region", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("discount", T.DoubleType()),
    ("profit", T.DoubleType()),
]
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

# Landing metadata carried by order_extract next to the 21 extract fields.
LANDING_COLUMNS = ["file_name", "landed_at"]


def input_key(directory: str) -> str:
    """A stable name for an input folder: URIs as given, local paths made absolute."""
    directory = directory.rstrip("/")
    return directory if "://" in directory or directory.startswith("file:") else os.path.abspath(directory)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one landed table ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def order_extract(spark: SparkSession, directory: str) -> DataFrame:
    """The landed order lines: the 21 extract fields plus file_name and landed_at."""
    return read_table(spark, directory, "order_extract")
