"""Profiles of staging and warehouse tables: text lengths, value domains, schemas and statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import text_length
from starloom.operators.keys import dense_keys
from starloom.sources.literal import literal_rows


def profile_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min and max text length (trailing spaces ignored) per column, from one aggregate pass."""
    aggs = []
    for c in columns:
        n = text_length(c)
        aggs += [F.min(n).alias(f"{c}__min"), F.max(n).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").cast("int").alias("min_length"),
                F.col(f"{c}__max").cast("int").alias("max_length"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(pairs))


def profile_domain(df: DataFrame, column: str, scratch: str | None = None) -> DataFrame:
    """Distinct non-null values of a column with their row counts, numbered in binary order."""
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("value_rows")
    )
    keyed, _ = dense_keys(values, ["value"], "position", scratch=scratch)
    return keyed.select(F.col("position").cast("int").alias("position"), "value", "value_rows")


def profile_ship_times(df: DataFrame, column: str = "ship_date") -> DataFrame:
    """Distinct times of day (HH:mm:ss) of a timestamp column with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.date_format(column, "HH:mm:ss").alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("value_rows"))
    )


def describe_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, ordinal, column_name, data_type (Spark SQL type names) for each table."""
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return literal_rows(spark, rows, schema)


def _as_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def _distinct_text(c: str, dtype: T.DataType):
    """A text form with one value per distinct value of the column (-0.0 and 0.0 are one value)."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    return col.cast("string")


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, null and exact distinct counts, min and max as text, per table column.

    Counts, minima and maxima come from one aggregate per table.  Distinct
    counts come from one narrow pass over (table, column, value) pairs, grouped
    twice; partial aggregation removes repeated values before each shuffle.
    """
    basics, pairs = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            aggs += [
                F.count_if(F.col(f.name).isNull()).cast("bigint").alias(f"n{i}"),
                F.min(f.name).alias(f"lo{i}"),
                F.max(f.name).alias(f"hi{i}"),
            ]
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n{i}").alias("null_count"),
                    _as_text(f"lo{i}", f.dataType).alias("min_value"),
                    _as_text(f"hi{i}", f.dataType).alias("max_value"),
                )
                for i, f in enumerate(fields)
            ]
        )
        basics.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"), F.inline(entries))
        )
        values = F.array(
            *[F.struct(F.lit(f.name).alias("c"), _distinct_text(f.name, f.dataType).alias("v")) for f in fields]
        )
        pairs.append(df.select(F.lit(name).alias("table_name"), F.inline(values)).where(F.col("v").isNotNull()))
    base = basics[0]
    for b in basics[1:]:
        base = base.unionByName(b)
    every = pairs[0]
    for p in pairs[1:]:
        every = every.unionByName(p)
    distinct = (
        every.select("table_name", "c", "v")
        .distinct()
        .groupBy("table_name", F.col("c").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    out = base.join(distinct, ["table_name", "column_name"], "left").withColumn(
        "distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint")
    )
    return out.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value"
    )
