"""Comparing two versions of a table: checksums first, whole rows only where these differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of keys compared by checksum first; their number bounds what is broadcast.
GROUPS = 4096


def _checksums(df: DataFrame, key: str, columns: Sequence[str], sign: int) -> DataFrame:
    """Each row's key, group and signed checksum; a null counts by its column, as hashing skips it."""
    checksum = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    return df.select(
        F.col(key).alias("_key"),
        F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group"),
        F.lit(sign).cast("long").alias("_rows"),
        (checksum * sign).cast("decimal(38,0)").alias("_sum"),
    )


def row_differences(before: DataFrame, after: DataFrame, key: str, scratch: str, ignored: Sequence[str] = ()) -> DataFrame:
    """The keys whose rows differ between ``before`` and ``after``, which both hold a key once at most.

    Columns: ``key``, ``changed_columns`` (names in alphabetical order, joined by ', '), and both rows
    as structs ``before`` and ``after``, null where the table lacks the key.  Null equals null, and
    ``ignored`` columns are not compared.  Checksums (64 bits) are summed per group of keys, then per
    key in groups that differ, and only the keys found are joined; equal tables are never joined.
    ``scratch`` is a new folder for the checksums.
    """
    spark = before.sparkSession
    columns = sorted(c for c in before.columns if c != key and c not in ignored)
    sums = _checksums(before, key, columns, -1).unionByName(_checksums(after, key, columns, 1))
    sums.write.parquet(f"{scratch}/checksums")
    sums = spark.read.schema(sums.schema).parquet(f"{scratch}/checksums")

    def differing(rows: DataFrame, by: str) -> DataFrame:
        totals = rows.groupBy(by).agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
        return totals.where("_rows <> 0 or _sum <> 0").select(by)

    groups = [r[0] for r in differing(sums, "_group").collect()]
    compared = F.concat_ws(", ", *[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns])
    as_struct = lambda df, name: df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(name))
    if not groups:
        none = as_struct(before.limit(0), "before").withColumn("after", F.col("before"))
        return none.select(key, compared.alias("changed_columns"), "before", "after")
    if len(groups) < GROUPS:
        sums = sums.where(F.col("_group").isin(groups))
    keys = differing(sums, "_key").withColumnRenamed("_key", key)
    keys.write.parquet(f"{scratch}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{scratch}/keys")
    old, new = (as_struct(df.join(keys, key, "left_semi"), name) for df, name in ((before, "before"), (after, "after")))
    return old.join(new, key, "full").select(key, compared.alias("changed_columns"), "before", "after")
