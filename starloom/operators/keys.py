"""Dense, ordered surrogate keys computed in parallel.

A global ``row_number()`` without a partition runs in one task.  Instead the
rows are range-partitioned on the order columns and sorted inside each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
The tagged rows are written once to a scratch table in the shared folder,
because range bounds are sampled and could differ if the plan were evaluated
again.  Row counts per partition, summed over the partitions before, give each
partition its starting offset in a small stored table with one row per
partition, and key = offset + position + start.  Rows with equal order values always land
in the same partition, so the keys do not depend on how the input was split.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.store import shared_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_TASK_ROWS = 300_000


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _stored_offsets(counts: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``_sl_part``, ``_sl_rows`` and ``_sl_off``, the rows in the partitions before; and the rows of all."""
    before = Window.orderBy("_sl_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_sl_off", F.coalesce(F.sum("_sl_rows").over(before), F.lit(0)))
    counts.write.mode("errorifexists").parquet(path)
    offsets = counts.sparkSession.read.schema(counts.schema).parquet(path)
    return offsets, offsets.agg(F.coalesce(F.sum("_sl_rows"), F.lit(0))).first()[0]


def dense_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    scratch: str | None = None,
    stored: bool = False,
) -> tuple[DataFrame, int]:
    """Add a BIGINT column ``name`` numbering rows start, start+1, ... in ``order_by`` order.

    Returns the keyed frame (first column ``name``) and its exact row count.
    ``order_by`` entries are column names (ascending, nulls first) or sort
    expressions.  Rows that tie on every order column get consecutive keys in an
    unspecified order.  ``scratch`` is a new folder for intermediate rows; by
    default one is made under the session's shared checkpoint folder.  Pass
    ``stored=True`` when ``df`` is already a read of stored rows.
    """
    spark = df.sparkSession
    order = _order_columns(order_by)
    cols = df.columns
    scratch = scratch or f"{shared_root(spark)}/starloom_keys/{uuid.uuid4().hex}"
    if not stored:
        df.write.mode("errorifexists").parquet(f"{scratch}/input")
        df = spark.read.parquet(f"{scratch}/input")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_sl_pos", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(f"{scratch}/tagged")
    )
    tagged = spark.read.parquet(f"{scratch}/tagged")
    part = F.shiftright(F.col("_sl_pos"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_sl_part")).agg(F.count(F.lit(1)).alias("_sl_rows"))
    offsets, total = _stored_offsets(counts, f"{scratch}/offsets")
    key = (
        F.col("_sl_off") + F.col("_sl_pos").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(start)
    ).cast("bigint")
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_sl_part")).select(
        key.alias(name), *[F.col(c) for c in cols]
    )
    return keyed, total


def combination_keys(
    df: DataFrame, lists: Sequence[str], order_by: Sequence[str], together: int, name: str, scratch: str, start: int = 1
) -> tuple[DataFrame, int]:
    """One row per combination of the entries of the array columns ``lists``, numbered as by ``dense_keys``.

    ``df`` must be a read of stored rows.  They are shuffled before they multiply, by the first
    ``together`` columns of ``order_by``, which must not be lists; rows that agree on these share a task.
    How many rows a partition will give follows from the arrays' sizes, so that the many rows are made
    only once, when the result is written, and a task sorts about ``_TASK_ROWS`` however many there are.
    """
    spark = df.sparkSession
    size = F.lit(1).cast("bigint")
    for c in lists:
        size = size * F.size(c)
    parts = (df.agg(F.sum(size)).first()[0] or 0) // _TASK_ROWS + 1
    dealt = df.repartitionByRange(parts, *_order_columns(order_by[:together])).withColumn("_sl_part", F.spark_partition_id())
    dealt.write.mode("errorifexists").parquet(f"{scratch}/dealt")
    dealt = spark.read.schema(dealt.schema).parquet(f"{scratch}/dealt")
    counts = dealt.groupBy("_sl_part").agg(F.sum(size).alias("_sl_rows"))
    offsets, total = _stored_offsets(counts, f"{scratch}/offsets")
    rows = dealt.repartitionById(parts, F.col("_sl_part"))
    for c in lists:
        rows = rows.withColumn(c, F.explode(c))
    rows = rows.sortWithinPartitions(*_order_columns(order_by)).withColumn("_sl_pos", F.monotonically_increasing_id())
    key = F.col("_sl_off") + F.col("_sl_pos").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(start)
    keyed = rows.join(F.broadcast(offsets), "_sl_part").select(key.cast("bigint").alias(name), *df.columns)
    return keyed, total
