"""Small tables of literal rows built on the JVM side.

``createDataFrame`` from Python objects ships pickled rows through Python
workers; these helpers express the rows as literal expressions instead, so
bookkeeping tables (key offsets, commit records) cost no Python process.
They are meant for a handful of rows, such as one per partition or per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal(value, dtype: T.DataType) -> Column:
    """A literal of the given type; rows and dicts become structs, lists become arrays."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        get = value.asDict() if hasattr(value, "asDict") else dict(value)
        return F.struct(*[literal(get.get(f.name), f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.array(*[literal(v, dtype.elementType) for v in value]).cast(dtype)
    if isinstance(value, (dt.datetime, dt.date)):
        # Written as text so that no session or machine time zone shifts the value.
        text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
        return F.lit(text).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) with the given schema."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows
    ]
    out = spark.range(1).select(F.inline(F.array(*structs)))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
